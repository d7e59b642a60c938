"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Documents with identical sets form an equivalence class. Only its first document is searched, so duplicates add no
pairs. Matches between classes come from a :class:`TokenGroupIndex`. A shingle unique to one class cannot contribute
to an overlap, so classes with more unique shingles than the threshold allows are pruned before indexing. On most
corpora this prunes the majority of classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedgate.llm.arrays import to_struct_array
from feedgate.llm.columns import encode_utf8
from feedgate.llm.shingles import TokenSets, JaccardThreshold
from feedgate.llm.sieve import BloomFilter
from feedgate.llm.token_groups import MAX_GROUP_MEMBERS, TokenGroupIndex
from feedgate.operators.skew import left_join_salted, top_n_per_group
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# A decoded set is several times larger than its text, so limit how many a task reads or writes per batch.
SET_BATCH_SIZE = 512


class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets meet the Jaccard ``similarity`` threshold.

    Full texts are split on whitespace, and only A to Z are lowercased. A text shorter than the shingle size is a
    single shingle. Shingles are compared by 64-bit hashes of all their bytes. Null and blank texts have an empty
    set and never match, nor do rows with a null id. Rows with a duplicate id each get an output row and are treated
    as one document with the matches of all its texts. Empty input produces empty output.
    ``max_group_members`` affects performance only, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        similarity: float = SIMILARITY_THRESHOLD,
        id_column: str = "doc_id",
        text: Column | str = "text",
        max_group_members: int = MAX_GROUP_MEMBERS,
    ):
        if shingle_words < 1:
            raise ValueError("a shingle has at least one word")
        threshold = JaccardThreshold(similarity)
        prepare_workers(docs.sparkSession)
        texts = docs.select(
            id_column, xxhash64(id_column, text), encode_utf8(text)
        ).toDF("id", "row", "text")
        self._rows = materialize(
            _summarize_shingle_sets(texts, shingle_words, threshold), "set-summaries"
        )
        self._classes = materialize(_classes(self._rows), "set-classes")
        sets = _build_shingle_sets(
            texts, self._classes.filter("may_link"), shingle_words
        )
        materialized_sets = materialize(
            sets, "shingle-sets", rows_at_once=SET_BATCH_SIZE
        )
        self._index = TokenGroupIndex(materialized_sets, threshold, max_group_members)

    def _per_document(self, classes: DataFrame) -> DataFrame:
        """Left join each row to its class. Rows without a class use their own id as ``class_id``."""
        summaries = self._rows.select(
            col("id").alias("doc_id"), col("size").alias("n_shingles"), "digest", "row"
        )
        joined = left_join_salted(
            summaries, classes.drop("row", "may_link"), ["digest"], spread_by="row"
        )
        return joined.withColumn("class_id", coalesce("node", "doc_id"))

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set) per input row."""
        return self._per_document(self._classes).select(
            "doc_id", "n_shingles", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of classes as ``one`` (the smaller id), ``other`` and ``similarity``.

        The pair count can be quadratic in the size of a near-duplicate cluster. :meth:`groups` avoids that cost.
        """
        return self._index.pairs()

    def link_counts(self) -> DataFrame:
        """Return :meth:`membership` plus ``n_links``, the number of other matching rows, including duplicates."""
        class_sizes = self._classes.groupBy("node").agg(F.sum("copies").alias("copies"))
        edges = self.pairs().selectExpr(
            "inline(array((one, other), (other AS one, one AS other)))"
        )
        match_counts = (
            edges.join(class_sizes.withColumnRenamed("node", "other"), "other")
            .groupBy("one")
            .sum("copies")
        )
        with_counts = self._per_document(
            self._classes.join(match_counts.toDF("node", "reached"), "node", "left")
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("reached")
        return with_counts.select(
            "doc_id", "n_shingles", "class_id", n_links.alias("n_links")
        )

    def groups(self) -> DataFrame:
        """Return :meth:`membership` plus ``component_id``, the smallest id in the row's connected component."""
        labelled = self._per_document(
            self._classes.join(self._index.components(), "node", "left")
        )
        component = coalesce("component", "class_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component, "class_id")


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Summarize each row's set as its ``size``, ``digest`` (null for a null id or empty set) and prefix (``head``).

    The prefix holds a set's smallest tokens: as many as a match may be missing, plus a margin. Two matching sets
    have their smallest common tokens in both prefixes, at least as many as the smaller set's margin. A set can
    therefore only match if at most ``allowed`` of its prefix tokens appear in no other prefix.
    """

    def get_prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes, sizes // 12 + 8)

    @arrow_udf("struct<size bigint, digest binary, allowed bigint, head array<bigint>>")
    def compute_summary(texts: pa.Array) -> pa.Array:
        sets = TokenSets.of_shingles(texts.to_pylist(), shingle_words)
        max_misses = threshold.misses(sets.sizes)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary())
        prefixes = sets.heads(max_misses + get_prefix_margin(sets.sizes))
        max_unique_tokens = prefixes.sizes - get_prefix_margin(sets.sizes - max_misses)
        return to_struct_array(
            size=sets.sizes,
            digest=digests,
            allowed=max_unique_tokens,
            head=prefixes.to_arrow(),
        )

    summaries = texts.select(
        "id", "row", compute_summary("text").alias("summary")
    ).select("id", "row", "summary.*")
    return summaries.withColumn(
        "digest", when(col("id").isNotNull() & (col("size") > 0), col("digest"))
    )


def _classes(summaries: DataFrame) -> DataFrame:
    """Return the first ``node`` and ``row``, row count (``copies``) and candidate flag (``may_link``) per digest."""
    keyed = summaries.filter(col("digest").isNotNull()).withColumn(
        "owner", xxhash64("digest")
    )
    token_owners = keyed.select("owner", explode("head").alias("token")).groupBy(
        "token"
    )
    token_owners = token_owners.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts = (
        token_owners.filter(col("owner") == col("last"))
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    classes = keyed.groupBy("owner", "digest").agg(
        F.min(struct("id", "row")).alias("first"),
        count("*").alias("copies"),
        F.max("allowed").alias("allowed"),
    )
    # A collision on the 64-bit class hash mixes up two classes' unique token counts, so keep both as candidates.
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    is_candidate = (zeroifnull("private") <= col("allowed")) | has_collision
    joined = classes.join(unique_counts, "owner", "left")
    return joined.select(
        "digest",
        col("first.id").alias("node"),
        "first.row",
        "copies",
        is_candidate.alias("may_link"),
    )


def _build_shingle_sets(
    texts: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``node`` and all ``tokens`` per class. A Bloom filter drops most other texts before the shuffle."""

    @arrow_udf("array<bigint>")
    def compute_shingle_set(texts: pa.Array) -> pa.Array:
        return TokenSets.of_shingles(texts.to_pylist(), shingle_words).to_arrow()

    candidates, _ = BloomFilter(classes, "row").split(
        texts.withColumnRenamed("id", "node")
    )
    keys = ["node", "row"]
    representatives = top_n_per_group(candidates, keys, [col("row")], 1).join(
        classes.select(keys).hint("shuffle_hash"), keys
    )
    return representatives.select("node", compute_shingle_set("text").alias("tokens"))
