"""Test that prefix-doubling deduplication removes the same words as a brute-force scan of all windows."""

import random
from collections import Counter

import pytest

from feedgate.llm.substring_dedup import (
    find_longest_shared_passages,
    remove_repeated_passages,
)
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_duplicate_word_positions, windows, words
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_overlapping_texts():
    """Build texts from slices of a few passages and a tiny vocabulary, so that many windows are near-duplicates."""
    rng = random.Random(5)
    passages = [generate_text(rng, 40).split() for _ in range(6)]

    def sample_span():
        start = rng.randrange(30)
        return rng.choice(
            [
                rng.choice(passages)[start : start + rng.randrange(18)],
                rng.choices("ab", k=9),
            ]
        )

    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            word for _ in range(5) for word in sample_span()
        )
        for _ in range(150)
    ]
    return [*texts, *[" ".join(passages[0])] * 70, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("window", "first_length", "shard_bytes"),
    [(13, 4, 2000), (13, 1, 10**6), (16, 2, 9000), (3, 4, 9000), (1, 1, 9000)],
)
def test_removed_words_match_brute_force(spark, window, first_length, shard_bytes):
    texts = make_overlapping_texts()
    deduped_df = remove_repeated_passages(
        documents(spark, texts),
        window,
        first_length=first_length,
        shard_bytes=shard_bytes,
    )
    rows = deduped_df.orderBy("doc_id").collect()
    for text, removed, row in zip(
        texts,
        find_duplicate_word_positions(list(enumerate(texts)), window),
        rows,
        strict=True,
    ):
        assert (row.n_words, row.n_removed) == (len(words(text)), len(removed))
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert row.kept_text == " ".join(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )


def test_handles_duplicate_ids_null_ids_and_repeats_within_a_document(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (None, "x y a b"),
        (None, "x y"),
        (2, "c"),
        (3, "a"),
        (4, "b c d"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduped_df = remove_repeated_passages(docs_df, window=2, first_length=1).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(deduped_df, [*rows[:2], (None, "x y"), *rows[3:6], (4, "d")])


def test_texts_are_shuffled_once_for_all_levels(spark, sample_dir, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (executed_plan.count("FileScan"), executed_plan.count("ReusedExchange")) == (
        1,
        3,
    )


def test_doubling_continues_until_no_shared_windows_remain(spark):
    texts, expected = make_overlapping_texts(), {}
    for length in (8, 16, 32, 64):
        doc_freq = Counter(
            window for text in texts for window in set(windows(text, length))
        )
        expected |= {
            n: length
            for n, text in enumerate(texts)
            if any(doc_freq[w] > 1 for w in windows(text, length))
        }
    assert set(expected.values()) == {8, 16, 32}
    assert_same_rows(
        find_longest_shared_passages(documents(spark, texts), first_length=8),
        expected.items(),
    )
    assert find_longest_shared_passages(documents(spark, [])).isEmpty()
