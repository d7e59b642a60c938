"""Test that exact deduplication keeps one row per distinct text, even when hashes collide."""

import pytest
from pyspark.sql.functions import (
    count,
    count_if,
    length,
    lower,
    octet_length,
    spark_partition_id,
    trim,
)

from feedgate.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from feedgate.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, with_clashing_columns


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda content: octet_length(content) % 3]
)
def test_compares_content_bytes_when_hashes_collide(spark, content_hash):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::2], *["hot"] * 20]
    keys = [text or "" for text in texts]
    expected = [
        (n, keys.index(key), keys.count(key), keys.index(key) == n)
        for n, key in enumerate(keys)
    ]
    result_df = find_exact_duplicates(
        documents(spark, texts), content_hash=content_hash
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_keeps_unique_texts_when_prefilter_is_saturated(spark):
    texts = [f"text {n % 300}" for n in range(500)]
    expected = [
        (n, n % 300, texts.count(text), n < 300) for n, text in enumerate(texts)
    ]
    result_df = find_exact_duplicates(documents(spark, texts), sieve_words=1)
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (6, "a"),
        (5, "b"),
        (None, "c"),
        (9, "c"),
        (None, "d"),
        (None, "d"),
    ]
    docs = with_clashing_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(5, "a"), (5, "b"), (9, "c"), (None, "d")]
    )
    assert find_exact_duplicates(docs).columns == [
        *docs.drop("kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]


def test_prefer_expression_takes_precedence_over_id(spark):
    docs = documents(spark, ["ab", "AB ", "ab ", "other"])
    deduped_df = drop_exact_duplicates(
        docs, content=lower(trim("text")), prefer=-length("text")
    )
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (3,)])


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = find_exact_duplicates(documents(spark, ["hot"] * 2000))
        partition_counts = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), count_if("kept"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_counts) < 500
        and sum(row[2] for row in partition_counts) == 1
    )
