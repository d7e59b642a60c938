"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, octet_length, sha2

from feedgate.llm.bpe import ByteBpe
from feedgate.llm.columns import (
    assign_fold,
    null_to_empty,
    encode_utf8,
    remove_white_space,
)
from feedgate.llm.exact_dedup import find_exact_duplicates
from feedgate.llm.importance import Features, ImportanceModel, ImportanceResampler
from feedgate.llm.jaccard_join import JaccardJoin
from feedgate.llm.language import LanguageModel
from feedgate.llm.lexical_search import Bm25, LexicalSearch
from feedgate.llm.mixing import Mix, round_robin_weights
from feedgate.llm.pivot_search import PivotIndex, quantize
from feedgate.llm.quality import QualityModel
from feedgate.llm.simhash import NearCopies
from feedgate.llm.substring_dedup import remove_repeated_passages
from feedgate.llm.tables import read_corpus_table
from feedgate.llm.term_index import TermIndex
from feedgate.llm.token_counts import TokenCounter
from feedgate.llm.url_filter import UrlRule, apply_url_rules
from feedgate.llm.vocabularies import vocabulary_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_language_holdout() -> Column:
    return assign_fold("doc_id", 4) == 2


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on 75% of ``docs``, holding out the rest to measure accuracy."""
    return LanguageModel.fit(docs.filter(~_is_language_holdout()))


def exact_dedup_criteria() -> dict[str, Column]:
    """Return deduplication criteria that ignore whitespace and keep the longest text in each group."""
    return {
        "content": remove_white_space("text"),
        "prefer": -length(null_to_empty("text")),
    }


def find_near_duplicates(docs: DataFrame) -> NearCopies:
    """Group near duplicates by SimHash over three-word shingles, with a maximum Hamming distance of 3."""
    return NearCopies(docs, shingle_words=3, max_distance=3)


def build_source_mix(docs: DataFrame) -> Mix:
    """Build a mix with as many words as ``docs``, round-robin source weights 1, 2 and 3, and at most 3x upsampling."""
    return Mix(docs, round_robin_weights([1, 2, 3]), share=1.0, max_copies=3)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    bpe = ByteBpe(docs.sparkSession, vocabulary_path(RANK_FILE, tokenizer_dir))
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).select(
        "doc_id",
        (octet_length("coded.packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("coded.packed_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.packed_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to verify both steps."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by quantised inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20, skip_own_id=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and summarize the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`build_source_mix` takes from each document."""
    return build_source_mix(_read_documents(spark, data_dir)).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout (``held_out``) and score every document."""
    docs = _read_documents(spark, data_dir)
    is_holdout = assign_fold("doc_id", 5) == 0
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to an exact-duplicate group using :func:`exact_dedup_criteria`."""
    criteria = exact_dedup_criteria()
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", sha2(criteria["content"], 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, **criteria).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its group from :func:`find_near_duplicates`."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return (
        find_near_duplicates(_read_documents(spark, data_dir))
        .groups()
        .select("doc_id", fingerprint, "component_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with the model from :func:`train_language_model`."""
    docs = _read_documents(spark, data_dir)
    predictions = train_language_model(docs).identify(docs)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    counter = TokenCounter(spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their four-word shingle sets, with a threshold of 0.85."""
    return JaccardJoin(
        _read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    ).groups()


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark importance weight and its rank in a 5% sample of those with 20+ words."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    model = ImportanceModel.fit(docs, benchmark, Features(buckets=10_000, longest=3))
    return ImportanceResampler(docs, model, share=0.05, min_words=20, seed=42).report()


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = TermIndex.of_texts(_read_documents(spark, data_dir))
    search = LexicalSearch(index, Bm25(saturation_tenths=8, length_percent=75))
    matches = search.top_k(
        read_corpus_table(spark, data_dir, "benchmark"), k=10, id_column="item_id"
    )
    return matches.withColumnRenamed("query_id", "item_id")


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        document_languages,
        quality_scores,
        exact_copies,
        near_copy_groups,
        repeated_passages,
        mixed_sources,
        document_token_counts,
        bpe_round_trip,
        nearest_vectors,
        similar_documents,
        benchmark_like_sample,
        benchmark_matches,
    )
}
