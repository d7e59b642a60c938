"""A row rejected by the database is quarantined without affecting other rows or stopping the stream."""

from contextlib import closing

import pytest
from feedgate.sinks.refusals import bisect_refusals
from tests.builders import book, message, messages, setting


def execute(spark, database, *statements):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def test_bisection_needs_few_writes_with_skewed_ids(spark):
    df = spark.range(60).selectExpr("shiftleft(1L, int(id)) AS id")
    bad_id = 1 << 20
    stored_ids = []
    write_attempts = []

    def write(subset_df):
        write_attempts.append([row.id for row in subset_df.collect()])
        return (
            "no"
            if bad_id in write_attempts[-1]
            else stored_ids.extend(write_attempts[-1])
        )

    assert list(bisect_refusals(df, write)) == [(bad_id, "no")]
    assert len(set(stored_ids)) == len(stored_ids) == 59 and len(write_attempts) <= 13
