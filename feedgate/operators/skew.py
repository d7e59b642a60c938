"""Skew-resistant joins, group aggregates and ordered windows.

One table accounts for half of a typical feed and a single source row can account for a tenth of it,
so no job may shuffle all rows of a key to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from feedgate.session import get_shuffle_partitions
from feedgate.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.feedgate.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# A lookup that is too large to broadcast is replicated once per salt, so cap the number of salts.
MAX_LOOKUP_COPIES = 64


def _salt(spread_by: str, num_salts: int) -> Column:
    return pmod(xxhash64(spread_by), lit(num_salts))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"other_{key}" for key in keys}
    predicates = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    ).drop(*right_aliases.values())


def total_bytes_agg() -> Column:
    """Return an aggregate that estimates a DataFrame's uncompressed size in bytes."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


@dataclass(frozen=True)
class LookupTable:
    """A lookup table of known size for joining to large, skewed DataFrames.

    It is broadcast if it fits within ``spark.feedgate.broadcastLimitBytes``. Otherwise the join
    is salted, so that a hot key is still distributed across many tasks.
    """

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def measured(cls, rows: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Build a lookup table by materializing ``rows`` and measuring their size."""
        materialized_df = materialize(rows, "lookup")
        return cls(
            materialized_df, keys, materialized_df.agg(total_bytes_agg()).first()[0]
        )

    def _is_small(self, facts: DataFrame) -> bool:
        limit = int(
            facts.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return self.size_bytes <= limit

    def matching(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Semi-join ``facts`` to this table, which may be equally large. ``facts`` may be read twice.

        Unlike :meth:`attach`, this replicates a key only to the salt buckets in which it occurs.
        """
        if self._is_small(facts):
            return self.attach(facts, spread_by, "left_semi")
        lookup_keys_df = (
            self.rows.select(*self.keys).distinct().withColumn("is_known", lit(True))
        )
        return (
            left_join_salted(facts, lookup_keys_df, self.keys, spread_by)
            .filter("is_known")
            .drop("is_known")
        )

    def attach(
        self,
        facts: DataFrame,
        spread_by: str,
        how: str = "left",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join this table to ``facts``. The salting column ``spread_by`` should vary within a hot key."""
        if self._is_small(facts):
            return join_on(facts, broadcast(self.rows), self.keys, how, condition)
        num_salts = min(get_shuffle_partitions(facts.sparkSession), MAX_LOOKUP_COPIES)
        replicated_df = self.rows.withColumn(
            "salt", explode(sequence(lit(0).cast("bigint"), lit(num_salts - 1)))
        )
        salted_df = facts.withColumn("salt", _salt(spread_by, num_salts))
        return join_on(
            salted_df, replicated_df.hint("merge"), [*self.keys, "salt"], how, condition
        ).drop("salt")


def left_join_salted(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join skewed ``facts`` to a ``dimension`` that is unique by ``keys`` but grows with the data.

    A dimension row is replicated only to the salt buckets in which its key occurs. ``facts`` is read twice.
    """
    salted_df = facts.withColumn(
        "salt", _salt(spread_by, get_shuffle_partitions(facts.sparkSession))
    )
    replicated_df = join_on(
        salted_df.select(*keys, "salt").distinct(), dimension, keys, "inner"
    )
    return join_on(salted_df, replicated_df, [*keys, "salt"], "left").drop("salt")


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> PartialAggregate:
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def count(cls) -> PartialAggregate:
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column | str) -> PartialAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column | str) -> PartialAggregate:
        return cls(value, F.max, greatest)


def _compute_partial_aggregates(
    rows: DataFrame, keys: Sequence[str], aggs: Mapping[str, PartialAggregate]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **totals: PartialAggregate
) -> DataFrame:
    """Add aggregates over each row's whole group, like an unordered window.

    Groups are salted by ``spread_by``, so the final aggregation merges only one partial result per salt.
    ``rows`` is read twice and should be cheap to read.
    """
    salted_df = rows.withColumn(
        "salt", _salt(spread_by, get_shuffle_partitions(rows.sparkSession))
    )
    group_window = Window.partitionBy(*keys)
    partials_df = _compute_partial_aggregates(salted_df, [*keys, "salt"], totals)
    totals_df = partials_df.withColumns(
        {name: agg.aggregate(name).over(group_window) for name, agg in totals.items()}
    )
    return join_on(salted_df, totals_df, [*keys, "salt"], "inner").drop("salt")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    earlier: Mapping[str, PartialAggregate] | None = None,
    later: Mapping[str, PartialAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding (``earlier``) or following (``later``) rows of each group.

    For a struct that starts with the ``order`` columns, the maximum over preceding rows equals ``lag`` and
    the minimum over following rows equals ``lead``. ``order`` must be unique within a group.

    Rows are range-partitioned into evenly sized slices, so a hot group can span several. The window
    runs per slice, and its result is combined with the carry-over from the group's other slices.
    Range partitioning samples ``rows``, which should be materialized or come from a shuffle.
    """
    earlier, later = earlier or {}, later or {}
    aggs = {**earlier, **later}

    def build_window(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        direction = asc if name in earlier else desc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "slice_no", spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, "slices")
    slice_keys = [*keys, "slice_no"]
    carry_df = (
        _compute_partial_aggregates(sliced_df, slice_keys, aggs)
        .withColumns(
            {
                name: agg.aggregate(name).over(build_window(name, keys, ["slice_no"]))
                for name, agg in aggs.items()
            }
            | {"slice_count": F.count("*").over(Window.partitionBy(*keys))}
        )
        .filter(col("slice_count") > 1)
    )
    running_cols = {
        name: agg.combine(
            agg.aggregate(agg.value).over(build_window(name, slice_keys, order)),
            col(name),
        )
        for name, agg in aggs.items()
    }
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    joined_df = join_on(sliced_df, broadcast(carry_df), slice_keys, "left")
    repartitioned_df = joined_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "slice_no"
    )
    return repartitioned_df.withColumns(running_cols).drop("slice_no", "slice_count")


def with_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forward as-of join each probe to the first strictly later event with the same key, avoiding a range join.

    Both inputs have ``keys``, a time ``at`` and a tie-breaker ``id``. Returns the probes with a
    ``next_event`` struct of ``at`` and ``id``, which is null if there is no later event.
    """
    timeline_df = probes.withColumn("is_probe", lit(True)).unionByName(
        events.select(*keys, "at", "id", lit(False).alias("is_probe")),
        allowMissingColumns=True,
    )
    event = when(~col("is_probe"), struct("at", "id"))
    matched_df = with_running_aggregates(
        timeline_df,
        keys,
        ["at", "is_probe", "id"],
        later={"next_event": PartialAggregate.min(event)},
    )
    return matched_df.filter("is_probe").drop("is_probe")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``line_no``.

    Spark limits each group to ``count`` rows per map task before the shuffle, for
    counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("line_no", row_number).filter(col("line_no") <= count)
