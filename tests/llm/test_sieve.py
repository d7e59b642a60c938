import pytest
from pyspark.sql.functions import col, lit, nullif

from feedgate.llm.sieve import MAX_FILTER_WORDS, BloomFilter


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("words", [1, 64, MAX_FILTER_WORDS])
def test_split_preserves_all_rows_and_has_no_false_negatives(spark, words):
    df = spark.range(2000).withColumn("key", nullif(col("id") % 1000, lit(0)))
    matched_df, unmatched_df = BloomFilter(df.filter("id < 300"), "key", words).split(
        df
    )
    assert matched_df.columns == unmatched_df.columns == df.columns
    assert sorted(ids(matched_df) + ids(unmatched_df)) == list(range(2000))
    assert all(row_id % 1000 >= 300 for row_id in ids(unmatched_df))


@pytest.mark.parametrize(
    ("keys_per_word", "lowest", "highest"),
    [(0, 0, 0), (5.7, 0.01, 0.03), (33.4, 0.45, 0.55)],
)
def test_false_positive_rate_grows_with_load_factor(
    spark, keys_per_word, lowest, highest
):
    matched_df, _ = BloomFilter(
        spark.range(int(1024 * keys_per_word)), "id", 1024
    ).split(spark.range(-50_000, 0))
    assert lowest <= matched_df.count() / 50_000 <= highest


def test_split_does_not_shuffle(spark):
    for split_df in BloomFilter(spark.range(10), "id").split(spark.range(100)):
        assert (
            "hashpartitioning"
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("words", [0, 3, 2 * MAX_FILTER_WORDS])
def test_rejects_size_that_is_too_large_or_not_a_power_of_two(spark, words):
    with pytest.raises(ValueError, match="power of two"):
        BloomFilter(spark.range(1), "id", words)
