"""Exact deduplication using only DataFrame operations.

Rows are grouped by a 128-bit content hash. Rows with a unique hash need no further comparison, and a Bloom
filter of the duplicate hashes keeps most of their text out of every shuffle. The remaining rows are compared
byte for byte, so a hash collision, even a deliberate one, never drops a document.
Groups are salted by id at every step to avoid skew, so even a billion duplicates are spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    md5,
    pmod,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from feedgate.llm.columns import (
    restore_input_columns,
    encode_utf8,
    with_working_columns,
)
from feedgate.llm.sieve import MAX_FILTER_WORDS, BloomFilter
from feedgate.operators.skew import PartialAggregate, join_on, with_group_aggregates
from feedgate.session import get_shuffle_partitions
from feedgate.storage import materialize


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest of ``content``."""
    return unhex(md5(content))


def _group_duplicates(
    docs: DataFrame,
    content: Column | str,
    prefer: Column | None,
    id_column: str,
    content_hash: Callable[[Column], Column],
    sieve_words: int,
) -> DataFrame:
    preference = lit(0) if prefer is None else prefer
    sort_key = struct(
        preference.alias("by"),
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
    )
    salt = pmod(xxhash64(id_column), lit(get_shuffle_partitions(docs.sparkSession)))
    join_keys = ["hash", "salt"]

    def with_dedup_columns(df: DataFrame) -> DataFrame:
        return with_working_columns(
            df,
            id=id_column,
            content=encode_utf8(content),
            hash=content_hash(encode_utf8(content)),
            salt=salt,
            standing=sort_key,
        )

    hash_counts_df = with_dedup_columns(docs).groupBy(*join_keys).count()
    duplicate_hashes_df = hash_counts_df.withColumn(
        "shared", F.sum("count").over(Window.partitionBy("hash")) > 1
    ).filter("shared")
    duplicate_hashes_df = materialize(
        duplicate_hashes_df.drop("count"), "shared-hashes"
    )
    matched_df, unmatched_df = BloomFilter(
        duplicate_hashes_df, "hash", sieve_words
    ).split(with_dedup_columns(docs).drop("content"))
    # The hashes grow with the corpus, so never broadcast them. They are far smaller than the text, so a shuffle hash join avoids sorting it.
    matched_df = materialize(
        join_on(
            matched_df, duplicate_hashes_df.hint("shuffle_hash"), join_keys, "left"
        ),
        "suspects",
    )
    unique_df = unmatched_df.unionByName(
        matched_df.filter(col("shared").isNull()).drop("shared")
    ).drop("salt")
    unique_df = unique_df.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint"), "kept": lit(True)}
    )

    # Force a sort-merge join: materialized duplicates compress so well that Spark would underestimate and broadcast them.
    candidates_df = with_dedup_columns(
        restore_input_columns(matched_df.filter("shared"), docs)
    ).hint("merge")
    grouped_df = with_group_aggregates(
        candidates_df,
        ["hash", "content"],
        "id",
        best=PartialAggregate.min("standing"),
        group_size=PartialAggregate.count(),
    )
    tie_row_number = row_number().over(
        Window.partitionBy("hash", xxhash64("content"), "standing").orderBy("id")
    )
    is_kept = col("standing").eqNullSafe(col("best")) & (tie_row_number == 1)
    return unique_df.unionByName(
        grouped_df.withColumns({"keep_id": col("best.id"), "kept": is_kept}).drop(
            "best", "content"
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    prefer: Column | None = None,
    id_column: str = "doc_id",
    content_hash: Callable[[Column], Column] = md5_bytes,
    sieve_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing any existing columns with those names.

    Rows are duplicates if their ``content`` is identical, treating null as empty. Exactly one row per group is
    marked as kept: the one with the lowest ``prefer`` value, if given, and then the smallest id. Null ids sort
    last, and remaining ties are broken arbitrarily. Empty input produces empty output.
    Neither ``content_hash`` nor ``sieve_words`` affects the result.
    """
    grouped_df = _group_duplicates(
        docs, content, prefer, id_column, content_hash, sieve_words
    )
    return restore_input_columns(grouped_df, docs, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    prefer: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with only the input columns."""
    return restore_input_columns(
        _group_duplicates(
            docs, content, prefer, id_column, md5_bytes, MAX_FILTER_WORDS
        ).filter("kept"),
        docs,
    )
