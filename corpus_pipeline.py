"""Convert raw documents to token ids: language filtering, exact and near deduplication, source mixing, tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Each result is
materialized to the shared work directory, so losing an executor never recomputes an earlier stage.

All stages except the last preserve the input columns, regardless of their names. Every stage processes the full
text, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm import jobs
from feedgate.llm.exact_dedup import drop_exact_duplicates
from feedgate.llm.tables import read_corpus_table
from feedgate.storage import materialize

# Cosine similarities for unknown languages spread by 0.022 around zero, so this threshold is well above the noise.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language of the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. Raises ``ValueError`` if there are texts but no training labels,
    since every row would be dropped.
    """
    model = jobs.train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    if not model.languages and not docs.filter(docs["text"].rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            f"the documents in {sf_dir} have no language labels to learn from"
        )
    return model.keep_recognised(docs, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, **jobs.exact_dedup_criteria())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per SimHash near-duplicate cluster: the one with the smallest id."""
    return jobs.find_near_duplicates(docs).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three times) each source to its target weight. Repeated rows keep their id."""
    return jobs.build_source_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of every row, including duplicates, with hashes of the ids and of the decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
