"""Test that sketches, samples and learned models stay within their documented error bounds."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import coalesce, col, desc, lit, timestamp_add, when

from feedgate.config.model import CheckerConfig
from feedgate.config.yaml_files import write_config
from feedgate.operators import estimates, learning
from feedgate.operators.envelope import decode
from feedgate.operators.reports import sample_by_failure
from feedgate.operators.risk import RiskModel, train_risk_model
from feedgate.operators.rulebook import RuleBook
from feedgate.operators.verdicts import validate_messages
from feedgate.plans.catalog import JOBS
from tests.builders import make_change, messages
from tests.compare import assert_same_rows
from tests.model import values as v
from tests.model.analysis_jobs import field_values, get_keyed_changes
from tests.model.checking import group_by


def assert_quantiles(quantiles, values, probabilities, tolerance):
    values = sorted(values)
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        max_error = tolerance * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - max_error
            <= probability * len(values)
            <= max_rank + max_error
        )


def test_distinct_rows(spark, world):
    changes = get_keyed_changes(world)
    groups = group_by(changes, lambda c: (c.table, c.received_at.date())) | group_by(
        changes, lambda c: (c.table, None)
    )
    rows = JOBS["approx_distinct_rows"](spark, world.data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for table, day, _, changed, rejected in rows:
        for estimate, group in (
            (changed, groups[table, day]),
            (rejected, [c for c in groups[table, day] if not c.ok]),
        ):
            exact = len({c.key for c in group})
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_field_quantiles(spark, world):
    values_by_field = {}
    for c in world.changes:
        for rule in world.rules_in_force(c.table):
            if (
                rule.rule_type == "range"
                and (value := v.finite(c.value(rule.field_name))) is not None
            ):
                values_by_field.setdefault((c.table, rule.field_name), []).append(value)
    rows = JOBS["approx_field_quantiles"](spark, world.data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in values_by_field.items()],
    )
    for row in rows:
        assert_quantiles(row[3:], values_by_field[row[:2]], (0.01, 0.5, 0.99), 0.005)


def test_arrival_lag(spark, world):
    by_database = group_by(
        (c for c in world.changes if c.metadata_ok and c.event_time),
        lambda c: c.database,
    )
    one_ms = timedelta(milliseconds=1)
    lags = {
        name: [(c.received_at - c.event_time) // one_ms for c in changes]
        for name, changes in by_database.items()
    }
    rows = JOBS["approx_arrival_lag"](spark, world.data_dir).collect()
    exact = [
        (name, len(values), sum(lag > 3_600_000 for lag in values), max(values))
        for name, values in lags.items()
    ]
    assert_same_rows([row[:4] for row in rows], exact)
    for row in rows:
        assert_quantiles(row[4:], lags[row[0]], (0.5, 0.95, 0.99), 0.002)


def test_hot_keys(spark, world):
    counts = Counter(c.row for c in get_keyed_changes(world))
    total = counts.total()
    rows = JOBS["approx_hot_keys"](spark, world.data_dir).collect()
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_count == total and counts[row[:2]] >= 0.0025 * total
        assert abs(row.estimated_count - counts[row[:2]]) <= 0.0025 * total


def test_error_bounds_hold_when_input_far_exceeds_sketch_size(spark):
    row_count = 600_000
    row_id = col("id")
    start = lit("2025-03-03").cast("timestamp_ntz")
    key = (
        when(row_id % 3 == 1, "hot")
        .when(row_id % 150 == 0, "warm")
        .when(row_id % 600 == 2, "mild")
    )
    changes_df = spark.range(row_count).withColumns(
        dict.fromkeys(("metadata_ok", "structure_ok", "success"), lit(True))
        | dict.fromkeys(("table_name", "database_name"), lit("t"))
        | {"row_key": key.otherwise(row_id.cast("string")), "event_time": start}
        | {"received_at": timestamp_add("MILLISECOND", row_id, start)}
    )
    assert_quantiles(
        estimates.arrival_lag(changes_df).first()[4:],
        range(row_count),
        (0.5, 0.95, 0.99),
        0.002,
    )
    hot_key_counts = {
        row.row_key: row.estimated_count
        for row in estimates.find_hot_keys(changes_df).collect()
    }
    assert hot_key_counts == pytest.approx(
        {"hot": 200_000, "warm": 4000}, abs=0.0025 * row_count
    )
    assert estimates.distinct_rows(changes_df).first()[3:] == (
        pytest.approx(395_003, rel=0.05),
        0,
    )


def test_stratified_sample_returns_up_to_twenty_source_rows_per_group(spark, world):
    groups = group_by(world.table("invalid_data"), lambda row: row.error_fields)
    sample = JOBS["reject_review_sample"](spark, world.data_dir).collect()
    population = {
        (row.id, key, row.failure_summary, len(rows))
        for key, rows in groups.items()
        for row in rows
    }
    assert len(set(sample)) == len(sample) and set(sample) <= population
    assert Counter(row.error_fields for row in sample) == {
        key: min(20, len(rows)) for key, rows in groups.items()
    }


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    rejects_df = spark.range(20_000).withColumns(
        {"error_fields": col("id") % 50, "failure_summary": lit("")}
    )
    sample = sample_by_failure(rejects_df, seed=1).collect()
    assert abs(sum(row.id < 10_000 for row in sample) - 500) <= 3 * math.sqrt(1000)
    assert_same_rows(
        sample_by_failure(
            rejects_df.repartition(3).sortWithinPartitions(desc("id")), seed=1
        ),
        sample,
    )
    assert set(sample_by_failure(rejects_df, seed=2).collect()) != set(sample)


def area_under_curve(scores, labels):
    negatives = sorted(score for score, rejected in zip(scores, labels) if not rejected)
    ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, rejected in zip(scores, labels)
        if rejected
    ]
    return fmean(ranks) / (2 * len(negatives))


def test_risk_model_meets_per_database_baseline_on_holdout(spark, world):
    by_period = group_by(
        (c for c in world.changes if c.complete),
        lambda c: c.received_at >= datetime(2025, 3, 8),
    )
    train = by_period.get(False, [])
    holdout = by_period.get(True, [])
    scored = sorted(JOBS["reject_risk_model"](spark, world.data_dir).collect())
    assert [row[:2] for row in scored] == [(c.msg_id, not c.ok) for c in holdout]
    assert all(0 <= row.risk <= 1 for row in scored)
    if holdout:
        train_by_database = group_by(train, lambda c: c.database)
        labels = [not c.ok for c in holdout]
        baseline = [
            fmean(
                not example.ok for example in train_by_database.get(c.database, train)
            )
            for c in holdout
        ]
        risks = [row.risk for row in scored]
        brier_scores = [
            fmean((p - label) ** 2 for p, label in zip(scores, labels))
            for scores in (risks, baseline)
        ]
        assert brier_scores[0] <= brier_scores[1] + 0.01
        assert (
            area_under_curve(risks, labels) >= area_under_curve(baseline, labels) - 0.03
        )


def test_saved_model_detects_high_risk_table_and_scores_unseen_tables_at_base_rate(
    spark, folder
):
    def make_changes_df(table):
        columns = {
            "database_name": lit("east"),
            "opcode": lit("I"),
            "table_name": table,
        }
        return spark.range(4000).withColumnRenamed("id", "msg_id").withColumns(columns)

    is_bad = col("msg_id") < 2000
    success = col("msg_id") % 10 >= when(is_bad, 6).otherwise(1)
    train_risk_model(
        make_changes_df(when(is_bad, "bad").otherwise("good")).withColumn(
            "success", success
        ),
        folder,
    )
    risks = [
        RiskModel.load(folder).score(make_changes_df(lit(table))).first().risk
        for table in ("bad", "good", "new")
    ]
    assert risks == pytest.approx([0.6, 0.1, 0.35], abs=0.02)


def test_proposed_patterns_match_most_field_values(spark, world):
    values = field_values(world)
    proposals = JOBS["learn_regex_rules"](spark, world.data_dir).collect()
    order_numbers = values.get(("orderinfo", "orderno"), ())
    assert (("orderinfo", "orderno") in {row[:2] for row in proposals}) == (
        len(order_numbers) >= 40
    )
    for row in proposals:
        texts = list(filter(None, map(v.trim, values[row[:2]])))
        pattern = row.regex_pattern.replace(r"\p{L}", "a-zA-Zª-\U0010ffff")
        assert (row.value_count, row.matched_count) == (
            len(texts),
            sum(bool(re.fullmatch(pattern, t)) for t in texts),
        )
        assert row.matched_count >= 0.85 * row.value_count


def make_parcel_row(rng):
    """Generate a synthetic row with code, categorical, numeric and free-text fields."""
    return {
        "parcelno": rng.choice(
            [f"PX{rng.randrange(10**5):012}", f"RT{rng.randrange(10**6):06}"]
        ),
        "meterno": f"MT-{rng.randrange(10**5):05}",
        "plateno": "岚"
        + rng.choice("ABC")
        + "".join(rng.choices("0123456789ABCDEFGH", k=4))
        + "7",
        "pin": f"{rng.randrange(10**4):04}",
        "depot": "".join(rng.choices("ABCDEFGHKLMN", k=3)),
        "digest": rng.randbytes(32).hex(),
        "state": rng.choice(["held", "moving", "1"]),
        "weight": rng.randrange(1000, 3000) / 100,
        "note": f"left at door {rng.randrange(500)}",
    }


def test_learned_rules_load_disabled_and_generalize_to_unseen_rows(spark, folder):
    rng = random.Random(5)
    rows = [*(make_parcel_row(rng) for _ in range(300)), {"weight": 1e9}]
    train_df = decode(messages(spark, [make_change("parcels", row) for row in rows]))
    learners = {
        "regex": learning.propose_patterns,
        "enum": learning.propose_enums,
        "range": learning.propose_ranges,
    }
    for rule_type, propose in learners.items():
        files = write_config(
            CheckerConfig(learning.as_disabled_rules(propose(train_df), rule_type)),
            folder,
            rule_type,
        )
    rules_df = files.load().rules
    assert_same_rows(
        rules_df.select(
            "field_name", "enabled", coalesce("regex_pattern", "rule_type")
        ),
        [
            ("parcelno", False, "PX[0-9]{12}|RT[0-9]{6}"),
            ("meterno", False, "MT-[0-9]{5}"),
            ("plateno", False, "岚[A-Z][0-9A-Z]{4}[0-9]"),
            ("pin", False, "[0-9]{4}"),
            ("pin", False, "range"),
            ("depot", False, "[A-Z]{3}"),
            ("digest", False, "[0-9a-z]{64}"),
            ("state", False, "enum"),
            ("weight", False, "range"),
        ],
    )
    invalid_rows = [
        {"parcelno": "PX12"},
        {"meterno": "mt-12345"},
        {"plateno": "A12347"},
        {"state": "lost"},
        {"weight": 900},
    ]
    holdout_df = messages(
        spark,
        [
            make_change("parcels", row)
            for row in [*invalid_rows, *(make_parcel_row(rng) for _ in range(200))]
        ],
    )
    rule_book = RuleBook.compile(
        spark, CheckerConfig(rules_df.withColumn("enabled", lit(True)))
    )
    rejected_df = (
        validate_messages(holdout_df, rule_book)
        .filter(~col("success"))
        .select("error_fields")
    )
    assert_same_rows(rejected_df, map(tuple, invalid_rows))
