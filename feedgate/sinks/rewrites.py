"""Crash-safe replacement of table files. An interrupted rewrite neither loses nor duplicates data."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from feedgate.session import run_concurrently
from feedgate.sinks.batches import BATCH_COLUMN, written_by_value
from feedgate.sinks.logs import BatchLog
from feedgate.sinks.warehouse import LOG_DATE_COLUMN, TARGET_COLUMN, ParquetWarehouse
from feedgate.storage import SharedPath


class Rewrite:
    """A change to the tables under ``root``, staged in ``folder`` before any table is modified."""

    def __init__(self, root: SharedPath, folder: SharedPath):
        self.root, self.folder = root, folder
        self._retired: dict[str, list[str]] = {}

    def _table(self, location: SharedPath) -> str:
        table = str(location).removeprefix(f"{self.root}/")
        self._retired.setdefault(table, [])
        return table

    def retire(self, location: SharedPath, paths: Iterable[str]) -> None:
        """Mark files or directories for removal from a table or log. ``paths`` are relative to ``location``."""
        self._retired[self._table(location)].extend(paths)

    def add(self, warehouse: ParquetWarehouse, df: DataFrame) -> None:
        """Stage new files for tables that share a schema.

        Rows are partitioned by ``TARGET_COLUMN``, ``BATCH_COLUMN`` and ``LOG_DATE_COLUMN``.
        """
        with written_by_value(
            df, self.folder, TARGET_COLUMN, BATCH_COLUMN, LOG_DATE_COLUMN
        ) as partitions:
            for table_name, partition in partitions.items():
                partition.move_to(
                    self.folder / "new" / self._table(warehouse.location(table_name))
                )

    def add_to_log(self, log: BatchLog, df: DataFrame) -> None:
        """Stage new files for ``log``, partitioned by ``BATCH_COLUMN`` and the log's key."""
        with written_by_value(
            df, self.folder, BATCH_COLUMN, log.key, file_format=log.file_format
        ) as partitions:
            for partition in partitions.values():
                partition.move_to(
                    self.folder / "new" / self._table(log.folder) / partition.name
                )

    def save(self) -> None:
        (self.folder / "retired.json").write_bytes(json.dumps(self._retired).encode())

    def carry_out(self) -> None:
        """Apply the saved change to each table. Idempotent: every step is a rename that is skipped if already done."""
        if not (self.folder / "done").exists():
            retired_by_table = json.loads((self.folder / "retired.json").read_bytes())
            run_concurrently(
                self.root.spark,
                (partial(self._swap, *item) for item in retired_by_table.items()),
            )
            (self.folder / "done").publish_bytes(b"")

    def _swap(self, table: str, retired_paths: list[str]) -> None:
        for path in retired_paths:
            if not (backup_path := self.folder / "replaced" / table / path).exists():
                (self.root / table / path).move_to(backup_path)
        _move_into(self.folder / "new" / table, self.root / table)


def _move_into(source_dir: SharedPath, target_dir: SharedPath) -> None:
    for child in source_dir.children():
        if (target_dir / child.name).exists():
            _move_into(child, target_dir / child.name)
        else:
            child.rename_to(target_dir / child.name)


class RewriteManager:
    """Runs numbered rewrites of the tables under ``root``, one at a time. Checkers may keep appending concurrently.

    Files removed by a rewrite are retained in its ``replaced`` directory until their owner expires them. A query
    that runs while a table's files are being renamed may fail or miss the rows being moved. ``kind`` is the
    ``Rewrite`` class used to apply each rewrite.
    """

    def __init__(self, root: SharedPath, kind: type[Rewrite] = Rewrite):
        self.root = root
        self.folder = root / "rewrites"
        self.kind = kind

    def finish_interrupted(self) -> SharedPath | None:
        """Resume the latest rewrite and return its directory, or return None if there is nothing to resume."""
        for latest_dir in self.folder.children()[-1:]:
            if not (latest_dir / "done").exists():
                self.kind(self.root, latest_dir).carry_out()
                return latest_dir
        return None

    def run(self, prepare: Callable[[Rewrite], None]) -> SharedPath:
        """Stage a rewrite with ``prepare``, apply it and return its directory. A staging failure changes nothing."""
        self.finish_interrupted()

        def stage_rewrite(staging_dir: SharedPath) -> None:
            rewrite = self.kind(self.root, staging_dir)
            prepare(rewrite)
            rewrite.save()
            if rewrite_dir.exists():
                raise FileExistsError(
                    f"another rewrite of {self.root} has run meanwhile"
                )

        rewrite_dir = (
            self.folder
            / f"{max((int(child.name) + 1 for child in self.folder.children()), default=0):08}"
        )
        rewrite_dir.publish(stage_rewrite)
        self.kind(self.root, rewrite_dir).carry_out()
        return rewrite_dir
