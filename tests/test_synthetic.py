"""Tests for synthetic table generation, fault injection and changelog derivation."""

import math
import re
import uuid
from collections import Counter
from datetime import datetime, time, timedelta
from itertools import pairwise
from statistics import correlation, fmean
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from feedgate.config.model import ConfigError
from feedgate.operators.changelog import latest_state, find_sequence_anomalies
from feedgate.operators.encoding import to_landed_messages
from feedgate.operators.envelope import decode
from feedgate.operators.synthetic import (
    ColumnSpec,
    Fault,
    derive_changelog,
    generate_table,
    inject_faults,
)
from feedgate.plans import producing
from feedgate.plans.producing import (
    FEED_START,
    ORDER_UPDATES,
    PERSON_FAULTS,
    PERSON_SPECS,
)
from feedgate.session import session_settings
from feedgate.storage import materialize
from tests.compare import assert_same_rows
from tests.model.checking import Change, group_by
from tests.model.verdict_jobs import ORDER


def assert_binomial(count, trials, probability):
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 2
    )


def test_generated_people_match_column_specs(spark, world):
    people = producing.generate_table(spark, world.data_dir).collect()
    assert sorted(person.personid for person in people) == list(
        range(1, len(world.table("baseinfo")) + 1)
    )
    assert len({uuid.UUID(person.token) for person in people}) == len(people)
    for person in people:
        assert re.fullmatch(r"\d{15}", person.idcard) and datetime.strptime(
            person.idcard[3:11], "%Y%m%d"
        )
        assert (
            re.fullmatch(r"1[3-9]\d{9}", person.telephone)
            and len(person.name) == 2
            and person.sex in "男女"
        )
        assert 18 <= person.age <= 80 and 300 <= person.creditscore < 700
        birthdate = person.birthdate
        assert (
            1970 <= birthdate.year <= 2019
            and birthdate.day <= 28
            and birthdate.time() == time()
        )
        assert FEED_START - timedelta(days=365) <= person.regdatetime <= FEED_START
        assert (person.updatetime, person.citizen, person.photo) == (FEED_START, 1, b"")


def test_generated_columns_are_uniform_and_independent(spark):
    num_rows = 10_000
    people = generate_table(spark, num_rows, PERSON_SPECS, 1, FEED_START).collect()
    male_flags, ages, scores = zip(
        *((float(p.sex == "男"), p.age, p.creditscore) for p in people)
    )
    assert abs(fmean(male_flags) - 0.5) <= 3 / math.sqrt(num_rows) and abs(
        fmean(ages) - 49
    ) <= 100 / math.sqrt(num_rows)
    assert set(ages) == set(range(18, 81))
    assert (
        abs(correlation(male_flags, scores)) < 0.05
        and abs(correlation(ages, scores)) < 0.05
    )


def test_faults_replace_only_listed_fields_of_sampled_rows(spark, world):
    people_by_idcard = {row.idcard: row for row in world.table("baseinfo")}
    rows = producing.inject_faults(spark, world.data_dir).collect()
    assert sorted(row.idcard for row in rows) == sorted(people_by_idcard)
    for row in rows:
        assert row.picked or row.faults == ""
        for fault in PERSON_FAULTS:
            if fault.field in row.faults.split(","):
                assert row[fault.field] in fault.bad_values
            else:
                assert repr(row[fault.field]) == repr(
                    getattr(people_by_idcard[row.idcard], fault.field)
                )


def test_fault_rates_match_configured_probabilities(spark):
    num_rows = 60_000
    faults = [Fault("a", (1, 2, 3)), Fault("b", (4,), probability=0.5)]
    rows = inject_faults(
        spark.range(num_rows).withColumns({"a": lit(0), "b": lit(0)}), "id", faults, 3
    ).collect()
    assert_binomial(sum(row.picked for row in rows), num_rows, 0.1)
    assert_binomial(sum(row.faults == "a,b" for row in rows), num_rows, 0.005)
    for value in (1, 2, 3):
        assert_binomial(sum(row.a == value for row in rows), num_rows, 0.01 / 3)


@pytest.mark.parametrize(
    "job", [producing.derive_changelog, producing.publish_changelog_job]
)
def test_derived_changelogs_are_consistent(spark, world, job):
    orders = {row.orderid: row for row in world.table("orderinfo")}
    changes = (
        job(spark, world.data_dir)
        .drop("changed_at", "out_topic", "out_key", "out_value")
        .collect()
    )
    histories = group_by(sorted(changes, key=lambda c: c.seq_no), lambda c: c.orderid)
    assert histories.keys() == orders.keys()
    for orderid, history in histories.items():
        assert [c.seq_no for c in history] == list(range(1, len(history) + 1))
        assert re.fullmatch("IU*D?", "".join(c.opcode for c in history))
        assert history[0][3:] == (
            orders[orderid].quantity,
            orders[orderid].status,
            None,
            None,
        )
        for previous, change in pairwise(history):
            if change.opcode == "D":
                assert change[3:] == (*previous[3:5], None, None)
            else:
                assert change[5:] == previous[3:5] != change[3:5]
                assert all(
                    change[field] == previous[field] or change[field] in values
                    for field, values in ORDER_UPDATES.items()
                )
    opcode_counts = Counter(c.opcode for c in changes)
    sqrt_n = math.sqrt(len(orders))
    assert (
        abs(opcode_counts["U"] - 0.9 * len(orders)) <= 8 * sqrt_n
        and abs(opcode_counts["D"] - 0.1 * len(orders)) <= 2 * sqrt_n
    )


def test_published_changelog_has_full_row_images_and_passes_audits(spark, world):
    published_df = producing.publish_changelog_job(spark, world.data_dir)
    expected_state = []
    orders = {
        row.orderid: tuple(vars(row).values()) for row in world.table("orderinfo")
    }
    for orderid, rows in group_by(
        sorted(published_df.collect(), key=lambda row: row[:2]), lambda row: row.orderid
    ).items():
        history = [
            Change(SimpleNamespace(msg_id=0, msg_value=row.out_value, received_at=None))
            for row in rows
        ]
        for row, change in zip(rows, history):
            key = f"{orderid}:{change.opcode}:{(change.event_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)}"
            assert (row.changed_at, row.out_topic, row.out_key) == (
                change.event_time,
                "orderinfo-topic",
                key,
            )
        assert (history[0].typed(ORDER), list(history[0].after), history[0].before) == (
            orders[orderid],
            [*ORDER],
            None,
        )
        for previous, change in pairwise(history):
            updated_fields = {name: change.after[name] for name in ORDER_UPDATES} | {
                "updatetime": str(change.event_time)
            }
            expected_images = (
                (previous.after, previous.after | updated_fields)
                if change.opcode == "U"
                else (None, previous.after)
            )
            assert (
                change.before,
                change.after,
            ) == expected_images and previous.event_time < change.event_time
        if history[-1].opcode != "D":
            expected_state += [
                (str(orderid), *item)
                for item in history[-1].after.items()
                if item[1] is not None
            ]
    messages_df = published_df.select("out_topic", "out_key", "out_value").toDF(
        "topic", "key", "value"
    )
    changes_df = decode(
        materialize(to_landed_messages(messages_df, FEED_START), "feed")
    )
    assert find_sequence_anomalies(changes_df).isEmpty()
    assert_same_rows(
        latest_state(changes_df).select("row_key", "field_name", "field_value"),
        expected_state,
    )


def test_seeded_data_is_deterministic_across_partition_counts(spark):
    def generate_changelog(num_partitions, seed):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(num_partitions)}
        ):
            people_df = generate_table(spark, 400, PERSON_SPECS, seed, FEED_START)
            faulty_df = inject_faults(people_df, "personid", PERSON_FAULTS[:3], seed)
            return sorted(
                derive_changelog(faulty_df, "personid", {"age": range(5)}, seed)
                .toJSON()
                .collect()
            )

    assert (
        generate_changelog(1, seed=4)
        == generate_changelog(7, seed=4)
        != generate_changelog(7, seed=5)
    )


def test_invalid_specs_raise_config_error(spark):
    with pytest.raises(ConfigError, match="dice"):
        generate_table(spark, 1, [ColumnSpec("x", "dice")], 0, FEED_START)
    with pytest.raises(ConfigError):
        derive_changelog(spark.range(1), "id", {"id": (1, 2)}, 0)
