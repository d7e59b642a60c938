"""Approximate feed statistics from mergeable sketches, in one pass and with no shuffle that grows with message count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    to_json,
    when,
)

from feedgate.functions.numbers import to_finite_number
from feedgate.functions.times import millis_between
from feedgate.operators.envelope import (
    FIELD_KEY_COLUMNS,
    ROW_KEY_COLUMNS,
    get_keyed_changes,
)
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.skew import PartialAggregate
from feedgate.operators.verdicts import filter_rule_checked

# Sketch sizes. They give about 0.8% standard error on distinct counts, 0.07% rank error, and
# a per-key count error of at most 0.05% of all messages.
HLL_LOG_BUCKETS = 14
KLL_SKETCH_SIZE = 4096
MAX_TRACKED_KEYS = 4096

LATE_THRESHOLD_MS = 3_600_000

# Merge sketches in two stages so that a single task does not receive all the sketches of a hot key.
TASKS_PER_MERGE = 512


def _merge_group() -> Column:
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def _approx_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    ranks: Mapping[str, float],
    sql_type: str,
    **extra_aggs: PartialAggregate,
) -> DataFrame:
    """Compute ``value_count``, the approximate ``value`` at each rank and the exact ``extra_aggs`` per group."""

    def call_kll(operation: str, *args: Column | str) -> Column:
        return call_function(f"kll_{operation}_{sql_type}", *args)

    partial_sketches = (
        df.withColumn("part", _merge_group())
        .groupBy(*group_keys, "part")
        .agg(
            call_kll("sketch_agg", "value", lit(KLL_SKETCH_SIZE)).alias("sketch"),
            *(agg.aggregate(agg.value).alias(name) for name, agg in extra_aggs.items()),
        )
    )
    merged = partial_sketches.groupBy(*group_keys).agg(
        call_kll("merge_agg", "sketch", lit(KLL_SKETCH_SIZE)).alias("sketch"),
        *(agg.aggregate(name).alias(name) for name, agg in extra_aggs.items()),
    )
    estimates = (
        call_kll("sketch_get_quantile", "sketch", lit(rank)).alias(name)
        for name, rank in ranks.items()
    )
    return merged.select(
        *group_keys,
        call_kll("sketch_get_n", "sketch").alias("value_count"),
        *extra_aggs,
        *estimates,
    )


def field_quantiles(changes: DataFrame, rulebook: RuleBook) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of the finite values of each field with a range rule."""
    with_rules = rulebook.only("range").attach(changes.filter("structure_ok"))
    fields = with_rules.select(
        "table_name", "after", explode("rules.field_name").alias("field_name")
    )
    numbers = fields.select(
        *FIELD_KEY_COLUMNS,
        to_finite_number(col("after")[col("field_name")]).alias("value"),
    ).dropna()
    quantiles = _approx_quantiles(
        numbers, FIELD_KEY_COLUMNS, {"p01": 0.01, "p50": 0.5, "p99": 0.99}, "double"
    )
    return quantiles.withColumnRenamed("value_count", "number_count")


def arrival_lag(changes: DataFrame) -> DataFrame:
    """Summarize the lag from event time to broker arrival per database. Clock skew can produce negative lags."""
    timestamped = changes.filter(col("metadata_ok") & col("event_time").isNotNull())
    lags = timestamped.select(
        "database_name",
        millis_between(col("event_time"), col("received_at")).alias("value"),
    )
    return _approx_quantiles(
        lags,
        ["database_name"],
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        "bigint",
        late_count=PartialAggregate.sum(
            (col("value") > LATE_THRESHOLD_MS).cast("bigint")
        ),
        max_lag_ms=PartialAggregate.max("value"),
    ).withColumnRenamed("value_count", "message_count")


def distinct_rows(verdicts: DataFrame) -> DataFrame:
    """Estimate the distinct changed and rejected source rows per table and day. A null ``stat_date`` means all days."""
    counted_keys = {
        "changed_rows": col("row_key"),
        "rejected_rows": when(~col("success"), col("row_key")),
    }
    group_columns = {
        "stat_date": col("received_at").cast("date"),
        "part": _merge_group(),
    }
    partial_sketches = (
        get_keyed_changes(filter_rule_checked(verdicts))
        .withColumns(group_columns)
        .groupBy("table_name", *group_columns)
        .agg(
            count("*").alias("message_count"),
            *(
                hll_sketch_agg(key, HLL_LOG_BUCKETS).alias(name)
                for name, key in counted_keys.items()
            ),
        )
    )
    return partial_sketches.groupingSets(
        [["table_name", "stat_date"], ["table_name"]], "table_name", "stat_date"
    ).agg(
        F.sum("message_count").alias("message_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in counted_keys
        ),
    )


def find_hot_keys(changes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every row key with at least ``min_share`` of all changes, and none with less than half that share."""
    max_tracked = lit(max(MAX_TRACKED_KEYS, int(16 / min_share)))
    top_k = lit(int(2 / min_share))
    row_keys = get_keyed_changes(changes).select(
        to_json(array(*ROW_KEY_COLUMNS)).alias("row"), _merge_group().alias("part")
    )
    # Combining requires at least one sketch, so pad with a null row in case the feed is empty. It is not counted.
    padding = changes.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string"), lit(-1)
    )
    partial_sketches = (
        row_keys.union(padding)
        .groupBy("part")
        .agg(
            count("row").alias("n"),
            call_function("approx_top_k_accumulate", "row", max_tracked).alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.agg(
        F.sum("n").alias("total_count"),
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    frequent_keys = merged.select(
        "total_count", inline(call_function("approx_top_k_estimate", "sketch", top_k))
    )
    key_parts = from_json("item", "array<string>")
    return frequent_keys.filter(
        col("item").isNotNull()
        & (col("count") >= 0.75 * min_share * col("total_count"))
    ).select(
        key_parts[0].alias("table_name"),
        key_parts[1].alias("row_key"),
        col("count").alias("estimated_count"),
        "total_count",
    )
