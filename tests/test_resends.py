"""Messages are deduplicated without Python workers and without shuffling all duplicates to one task."""

import pytest
from pyspark.sql.functions import col, when

from feedgate.operators.skew import BROADCAST_LIMIT_SETTING, LookupTable
from feedgate.session import session_settings
from feedgate.sources.feeds import FileFeed
from feedgate.streaming.resends import MessageDeduplicator, deduplicate_batch
from tests.builders import delete_last_commit, write_stream_file, message
from tests.compare import assert_same_rows


def get_deduplicated_ids(folder, landing_dir):
    return sorted(
        row.msg_id
        for row in MessageDeduplicator(folder)
        .run(FileFeed(landing_dir))
        .result()
        .collect()
    )


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT_SETTING: "0"}], ids=["broadcast", "salted"]
)
def test_message_is_emitted_only_in_its_first_batch(spark, folder, tmp_path, settings):
    def write_messages(*id_text_pairs):
        write_stream_file(
            tmp_path / "landing",
            [message(msg_id, text, msg_key=None) for msg_id, text in id_text_pairs],
        )

    with session_settings(spark, settings):
        write_messages(
            (10, "lone"),
            (12, "twice"),
            (11, "twice"),
            (13, None),
            (14, ""),
            (15, "same id"),
            (15, "same id"),
        )
        assert get_deduplicated_ids(folder, tmp_path / "landing") == [
            10,
            11,
            13,
            14,
            15,
        ]
        delete_last_commit(folder)
        write_messages(
            (1, "lone"),
            (2, "twice"),
            (3, "twice"),
            (4, None),
            (15, "same id"),
            (21, "new"),
            (20, "new"),
        )
        assert get_deduplicated_ids(folder, tmp_path / "landing") == [
            10,
            11,
            13,
            14,
            15,
            20,
        ]


def test_stream_partially_aggregates_digests_in_jvm_before_single_shuffle(
    spark, folder, tmp_path, capsys
):
    write_stream_file(tmp_path / "landing", [message(1, "text")])
    query = MessageDeduplicator(folder).start(
        FileFeed(tmp_path / "landing"), interval=None
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Arrow" not in plan and "Python" not in plan
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan.partition("Exchange")[2]
    )


def test_hot_key_shuffles_one_row_per_task_and_unique_messages_skip_shuffle(spark):
    digest = when(col("msg_id") % 3 == 0, -1).otherwise(col("msg_id"))
    batch_df = (
        spark.range(3000, numPartitions=4).toDF("msg_id").withColumn("digest", digest)
    )
    duplicate_counts = LookupTable.measured(
        spark.sql("SELECT -1L AS digest, 1000L AS copies_ever"), ["digest"]
    )
    assert count_shuffled_rows(deduplicate_batch(batch_df, duplicate_counts)) == [4]
    assert_same_rows(
        deduplicate_batch(batch_df, duplicate_counts),
        [(msg_id,) for msg_id in range(3000) if msg_id % 3 or not msg_id],
    )
