"""Find the exact top-k cutoff of a dataset of any size without a full sort.

A quantile sketch estimates two scores that bracket the k-th row. One pass computes exact counts of the rows above
and within the bracket, which is widened if it misses that row. Only the rows within the bracket are then sorted.

Rows have an integer ``score`` and an ``id``. They are ordered by score descending, then id ascending with nulls last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from feedgate.operators.skew import PartialAggregate, with_running_aggregates

# The sketch's rank error as a fraction of all rows. The first bracket covers about twice that fraction.
SKETCH_ERROR = 1e-4

_BRACKET_GROWTH_FACTOR = 4


def _with_global_rank(df: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` to a materialized ``df``. Rows are sorted in balanced partitions, so ties cause no skew."""
    sort_keys = {"shortfall": -col("score"), "unnamed": isnull("id")}
    ranked_df = with_running_aggregates(
        df.withColumns(sort_keys),
        [],
        [*sort_keys, "id"],
        earlier={"rank": PartialAggregate.count()},
    )
    return ranked_df.withColumn("rank", col("rank") + 1).drop(*sort_keys)


@dataclass(frozen=True)
class Cutoff:
    """The ``score`` and ``id`` of the row at rank ``count``, and the number of rows sorted to find it."""

    count: int
    score: int | None = None
    id: object = None
    sorted_rows: int = 0

    def is_reached(self) -> Column:
        """Check whether a row is in the top ``count`` or has the same score and id as the cutoff row."""
        if not self.count:
            return lit(False)
        wins_tie = (
            lit(True) if self.id is None else coalesce(col("id") <= self.id, lit(False))
        )
        return (col("score") > self.score) | (col("score") == self.score) & wins_tie

    def ranked(self, qualifying_df: DataFrame) -> DataFrame:
        """Add ``rank`` to the materialized rows that meet this cutoff. Duplicates beyond ``count`` get a null rank."""
        return _with_global_rank(qualifying_df).withColumn(
            "rank", when(col("rank") <= self.count, col("rank"))
        )


def estimate_quantile_brackets(
    df: DataFrame, quantile: float, relative_error: float
) -> list[tuple[int, int]]:
    """Estimate increasingly wide score ranges around ``quantile`` from one sketch. The last range covers all rows."""
    margins = [relative_error]
    while margins[-1] * _BRACKET_GROWTH_FACTOR < 1:
        margins.append(margins[-1] * _BRACKET_GROWTH_FACTOR)
    quantiles = [
        min(1.0, max(0.0, quantile + sign * margin))
        for margin in margins
        for sign in (-1, 1)
    ]
    sketch = approx_percentile("score", quantiles, round(1 / relative_error))
    bounds, min_score, max_score = df.agg(
        sketch, F.min("score"), F.max("score")
    ).first()
    return [*zip(bounds[::2], bounds[1::2]), (min_score, max_score)]


def find_cutoff(
    df: DataFrame, count: int, total: int, sketch_error: float = SKETCH_ERROR
) -> Cutoff:
    """Find the cutoff for the top ``count`` of ``total`` materialized rows. It is exact regardless of sketch error."""
    if not 0 <= count <= total or not 0 < sketch_error <= 1:
        raise ValueError(
            "the count must be from 0 to the total, and the sketch's error above 0 and at most 1"
        )
    if not count:
        return Cutoff(0)
    score = col("score")
    for lower, upper in dict.fromkeys(
        estimate_quantile_brackets(df, 1 - (count - 0.5) / total, sketch_error)
    ):
        above_count, bracket_count = df.agg(
            count_if(score > upper), count_if(score.between(lower, upper))
        ).first()
        if above_count < count <= above_count + bracket_count:
            bracket_df = _with_global_rank(
                df.filter(score.between(lower, upper)).select("score", "id")
            )
            [cutoff_row] = bracket_df.filter(
                col("rank") == count - above_count
            ).collect()
            return Cutoff(count, cutoff_row.score, cutoff_row.id, bracket_count)
    raise ValueError(f"there are fewer than {count} rows with a score")
