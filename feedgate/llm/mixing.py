"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target word count, which sets the expected number of copies of each of its documents. The
cumulative sum of these is shifted by one random offset per source, and a document is emitted once for every
integer its interval crosses. Its copy count is therefore the expected value rounded up or down. Documents are
ordered by size, so a source deviates from its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedgate.functions.draws import RandomDraw
from feedgate.llm.columns import restore_input_columns, with_working_columns, word_count
from feedgate.operators.skew import (
    PartialAggregate,
    LookupTable,
    join_on,
    with_running_aggregates,
)
from feedgate.storage import materialize

# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
_SHARE_SCALE = 10**12


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    return coalesce(
        *(when(col("source").eqNullSafe(name), w) for name, w in weights.items()),
        lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in name order."""
    return get(lit(list(weights)), (col("source_no") % len(weights)).cast("int"))


def _repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.withColumn(
        "repeat", explode(array_repeat(lit(0), col(count_column).cast("int")))
    ).drop("repeat")


def _allocate_word_targets(
    sources: DataFrame, share: float, max_copies: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source is above its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        capped = cap <= weight * words_per_weight
        num_capped, total, capped_size, uncapped_weight = sources.agg(
            count_if(capped),
            F.sum(size),
            F.sum(when(capped, size).otherwise(0)),
            F.sum(when(~capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (share * total - max_copies * capped_size) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped


class Mix:
    """Per-document copy counts for a mix whose target size is ``share`` times the total word count of ``docs``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the zero-based source index in
    code point order. A source's target is capped at ``max_copies`` times its size. The mix is deterministic for a
    given ``seed``, regardless of partitioning. Sums run over evenly sized ranges of documents and sources, so
    neither a huge source nor millions of sources end up in a single task.

    A null source is treated as a separate source and sorts last. A null text has size 0. Sources with no words, or
    with a null or non-positive weight, are not sampled. Duplicate rows (same id, source and text) are all counted
    and get the same number of copies. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_copies: float = 3,
        seed: int = 0,
        id_column: str = "doc_id",
        source: Column | str = "source",
        text: Column | str = "text",
    ):
        if share < 0 or max_copies < 0:
            raise ValueError("the share and the most copies cannot be negative")
        self._docs = docs
        self._keys = ["doc_id", "source", "content"]
        self._rows = with_working_columns(
            docs,
            doc_id=id_column,
            source=source,
            content=xxhash64(text),
            size=word_count(text),
        )
        doc_sizes = materialize(
            self._rows.groupBy(*self._keys, "size").agg(count("*").alias("rows")),
            "sizes",
        )
        doc_sizes = doc_sizes.withColumn("words", col("size") * col("rows"))
        targets = _allocate_word_targets(
            self._weighed(doc_sizes, weight), share, max_copies
        )
        lookup = LookupTable.measured(
            targets.select("source", "source_size", "target"), ["source"]
        )
        self._drawn = self._draw(
            lookup.attach(doc_sizes, spread_by="doc_id"), RandomDraw(seed)
        )

    @staticmethod
    def _weighed(doc_sizes: DataFrame, weight: Column) -> DataFrame:
        sources = doc_sizes.groupBy("source").agg(
            F.sum("words").alias("source_size"), isnull("source").alias("unnamed")
        )
        numbered = with_running_aggregates(
            sources,
            [],
            ["unnamed", "source"],
            earlier={"source_no": PartialAggregate.count()},
        )
        decimal_weight = greatest(weight.cast("decimal(28,12)"), lit(0))
        return materialize(
            numbered.select("source", "source_size", decimal_weight.alias("weight")),
            "sources",
        )

    @staticmethod
    def _draw(doc_sizes: DataFrame, rng: RandomDraw) -> DataFrame:
        expected = zeroifnull(try_divide("target", "source_size")) * _SHARE_SCALE
        keyed = doc_sizes.withColumns(
            {
                "expected": expected.cast("decimal(24,0)"),
                "lot": (rng / col("doc_id") / col("content")).bits(),
            }
        )
        cumulative = with_running_aggregates(
            keyed,
            ["source"],
            ["words", "lot", "doc_id"],
            earlier={"before": PartialAggregate.sum("expected")},
        )
        start = col("before") + (rng / "offset" / col("source")).integer(
            0, _SHARE_SCALE - 1
        )
        copies = call_function(
            "div", start % _SHARE_SCALE + col("expected"), lit(_SHARE_SCALE)
        )
        return cumulative.withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, ``copies`` and sampled words (``taken``)."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return _repeat_rows(self._drawn, "rows").select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row repeated once per copy, with exactly the input columns."""
        sampled = (
            self._drawn.filter(col("copies") > 0)
            .select(*self._keys, "copies")
            .hint("shuffle_hash")
        )
        return restore_input_columns(
            _repeat_rows(join_on(self._rows, sampled, self._keys, "inner"), "copies"),
            self._docs,
        )
