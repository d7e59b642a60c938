"""Repairs are matched across batches without replicating a large batch's join keys."""

from feedgate.operators import skew
from feedgate.operators.skew import BROADCAST_LIMIT_SETTING
from feedgate.session import session_settings
from feedgate.sources.feeds import FileFeed
from feedgate.streaming.incidents import RejectRepairs
from tests.builders import (
    book,
    make_change,
    delete_last_commit,
    write_stream_file,
    message,
    rule,
)
from tests.compare import assert_same_rows


def test_keys_over_broadcast_limit_are_not_replicated_per_salt(
    spark, folder, tmp_path, monkeypatch
):
    rules = book(spark, [rule("name", "not_null")]).snapshot()
    original_join_on = skew.join_on
    join_key_counts = []

    def join_on_spy(left_df, right_df, keys, *args):
        if "row_key" in keys:
            join_key_counts.append(right_df.count())
        return original_join_on(left_df, right_df, keys, *args)

    def run_repair_batch(*changes):
        batch = [
            message(msg_id, make_change(after={"idcard": key, "name": name}))
            for msg_id, key, name in changes
        ]
        write_stream_file(tmp_path / "landing", batch)
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
            job = RejectRepairs(folder, rules).run(FileFeed(tmp_path / "landing"))
        return job.result().select("msg_id", "repair_msg_id")

    monkeypatch.setattr(skew, "join_on", join_on_spy)
    first_run_df = run_repair_batch(
        (1, "a", None), (2, "c", None), (3, "c", "x"), (9, "b", "x")
    )
    assert_same_rows(first_run_df, [(1, None), (2, 3)])
    delete_last_commit(folder)
    second_run_df = run_repair_batch((4, "a", "x"), (5, "b", None), (6, "d", None))
    assert_same_rows(second_run_df, [(1, 4), (2, 3), (5, 9), (6, None)])
    assert max(join_key_counts) <= 4
