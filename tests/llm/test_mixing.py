"""Test that systematic sampling meets each source's target regardless of partitioning."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, sqrt, xxhash64

from feedgate.functions.draws import RandomDraw
from feedgate.llm.mixing import Mix, weights_by_name, round_robin_weights
from feedgate.operators.skew import BROADCAST_LIMIT_SETTING
from feedgate.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.brute_force import compute_mix_targets, count_words_by_source
from tests.llm.builders import documents, with_clashing_columns

WEIGHTS = {"hot": 1, "mid": 4, "low": 3, "tiny": 9, "muted": 0, None: 2}


def make_skewed_docs():
    rng = random.Random(6)
    sources = rng.choices(list(WEIGHTS), [60, 20, 5, 1, 4, 10], k=1500)
    return [
        {"source": source, "text": "w " * int(rng.lognormvariate(3, 1))}
        for source in sources
    ]


@pytest.mark.parametrize(("share", "most"), [(1, 3), (0.25, 1), (9, 2.5)])
def test_copy_counts_are_rounded_sampling_rates_and_meet_target(spark, share, most):
    docs = make_skewed_docs()
    sizes = count_words_by_source((doc["source"], doc["text"]) for doc in docs)
    rows = (
        Mix(documents(spark, docs), weights_by_name(WEIGHTS), share, most)
        .report()
        .collect()
    )
    for source, target in compute_mix_targets(sizes, WEIGHTS, share, most).items():
        source_rows, rate = [
            row for row in rows if row.source == source
        ], target / sizes[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = documents(spark, make_skewed_docs())
    weight = round_robin_weights([1, 2, 3])
    baseline = Mix(docs_df, weight).report().collect()
    large_input_settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_settings):
        assert_same_rows(
            Mix(
                docs_df.repartition(5).sortWithinPartitions(desc("doc_id")), weight
            ).report(),
            baseline,
        )
    assert set(Mix(docs_df, weight, seed=1).report().collect()) != set(baseline)


def test_mix_matches_report_on_edge_case_and_duplicate_rows_without_python_udfs(
    spark, capsys
):
    edge_cases = [
        {"doc_id": None, "text": "a b"},
        {"doc_id": 7, "text": "a"},
        {"doc_id": 7, "text": None, "source": "hot"},
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *make_skewed_docs()[:40],
                *edge_cases * 2,
                {"source": "wordless", "text": " "},
            ],
        )
    )
    mix = Mix(docs_df, sqrt("source_size"))
    reported_copies = Counter()
    for row in (rows := mix.report().collect()):
        reported_copies[row.doc_id, row.source] += row.copies
    assert len(rows) == docs_df.count() and not reported_copies[46, "wordless"]
    assert mix.documents().dtypes == docs_df.dtypes
    assert_same_rows(
        mix.documents().select("doc_id", "source"), reported_copies.elements()
    )
    mix.documents().explain()
    assert "Python" not in capsys.readouterr().out


def test_copy_counts_match_systematic_sampling_with_one_offset_per_source(spark):
    docs_df = documents(spark, make_skewed_docs())
    scale = 10**12
    sort_key = RandomDraw(0) / col("doc_id") / xxhash64("text")
    offset = RandomDraw(0) / "offset" / col("source")
    draws_df = docs_df.select(
        "doc_id",
        sort_key.bits().alias("lot"),
        offset.integer(0, scale - 1).alias("offset"),
    )
    rows = (
        Mix(docs_df, weights_by_name(WEIGHTS))
        .report()
        .join(draws_df, "doc_id")
        .collect()
    )
    running_sums = {}
    for row in sorted(rows, key=lambda row: (row.size, row.lot)):
        previous_sum = running_sums.get(row.source, row.offset / scale)
        running_sums[row.source] = previous_sum + row.target / row.source_size
        assert row.copies == math.floor(running_sums[row.source]) - math.floor(
            previous_sum
        )
