"""Writer registration: lets several jobs write to the same tables and rejects any whose IDs could collide."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from feedgate.config.model import ConfigError
from feedgate.storage import AppendOnlyLog

# Every job's batch IDs start at zero. In a sink they are offset by this amount per previously registered writer.
BATCHES_PER_WRITER = 10**12


def _overlaps(left: list | None, right: list | None) -> bool:
    if left is None or right is None:
        return left != [] and right != []
    return not set(left).isdisjoint(right)


@dataclass(frozen=True)
class WriterIdentity:
    """A job's identity in a sink: its ID source and the topics and partitions it reads (``None`` means all)."""

    job_id: str
    id_source: str
    topics: list[str] | None
    partitions: list[int] | None

    def check_against(self, registry: AppendOnlyLog) -> list[WriterIdentity]:
        """Return a sink's registered writers. Raise :class:`ConfigError` if this writer could reuse their IDs."""
        writers = [WriterIdentity(**entry) for entry in registry.entries()]
        for other in writers:
            if other.id_source != self.id_source:
                raise ConfigError(
                    f"{registry} lists ids from {other.id_source}; those of {self.id_source} could clash"
                )
            has_overlap = _overlaps(self.topics, other.topics) and _overlaps(
                self.partitions, other.partitions
            )
            if other.job_id != self.job_id and has_overlap:
                raise ConfigError(
                    f"{registry} lists another job, or one whose progress is gone, for these partitions"
                )
        return writers

    def enrol(self, registries: Sequence[AppendOnlyLog]) -> list[int]:
        """Check all sinks for conflicts, then register with each. Return this writer's first batch ID per sink."""
        for registry in registries:
            self.check_against(registry)
        return list(map(self._first_batch, registries))

    def _first_batch(self, registry: AppendOnlyLog) -> int:
        while self not in (writers := self.check_against(registry)):
            registry.try_to_add(len(writers), asdict(self))
        return [writer.job_id for writer in writers].index(
            self.job_id
        ) * BATCHES_PER_WRITER
