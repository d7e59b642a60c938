"""Test that checkers sharing tables get non-colliding message IDs or fail before writing."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from feedgate.config.model import ConfigError
from feedgate.session import create_local_df, session_settings
from feedgate.sources.message_ids import ID_RANGES_SETTING, IdRanges
from tests.builders import book, make_change, message, setting
from tests.compare import assert_same_rows

OFFSET_SCHEMA = "topic string, partition_no int, offset_no bigint"


def records(offset):
    """Build records with no message ID at the given offset, one for each of two partitions in two topics."""
    partitions = (
        {"topic": topic, "partition_no": partition}
        for topic in "ab"
        for partition in (0, 1)
    )
    return [
        message(offset, make_change("t", {"n": offset}), **metadata) | {"msg_id": None}
        for metadata in partitions
    ]


def test_cluster_rejects_local_id_table_unless_explicitly_configured(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        "feedgate.sources.message_ids.runs_in_one_process", lambda spark: False
    )
    with pytest.raises(ConfigError, match=ID_RANGES_SETTING):
        IdRanges.of(spark)
    with session_settings(spark, {ID_RANGES_SETTING: str(folder)}):
        assert (
            IdRanges.of(spark).identity()
            == IdRanges(folder).identity()
            != IdRanges(folder / "x").identity()
        )


def test_message_id_round_trips_to_position_regardless_of_other_reservations(
    spark, folder
):
    id_ranges = IdRanges(folder)
    positions = [
        (topic, *bounds) for topic in "ab数" for bounds in ((0, 0), (2047, 2**40 - 1))
    ]
    id_ranges.reserve({"a load": 5})
    id_ranges.id_of_position(["b"])
    reserved_id = id_ranges.reserve({"another load": 3})["another load"]
    positions_df = create_local_df(
        spark,
        (
            dict(zip(OFFSET_SCHEMA.replace(",", "").split()[::2], position))
            for position in positions
        ),
        OFFSET_SCHEMA,
    )
    ids_df = positions_df.select(id_ranges.id_of_position(list("ab数")).alias("id"))
    assert_same_rows(
        ids_df.select(id_ranges.position_of_id(col("id")).alias("at")).select("at.*"),
        positions,
    )
    assert spark.range(1).select(
        *(id_ranges.position_of_id(col("id") + n) for n in (4, reserved_id))
    ).first() == (None, None)
