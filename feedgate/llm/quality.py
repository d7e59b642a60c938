"""A quality classifier: a calibrated two-layer network over random-indexing word vectors pooled per document."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from feedgate.llm.arrays import as_lists, as_matrix
from feedgate.llm.columns import (
    as_column,
    restore_input_columns,
    encode_utf8,
    with_working_columns,
)
from feedgate.llm.network import MlpClassifier
from feedgate.llm.word_vectors import (
    POOLED_FEATURE_WEIGHTS,
    POOLED_WIDTH,
    NUM_SLOTS,
    WordVectors,
)
from feedgate.workers import prepare_workers

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is labelled high quality, using only its text."""

    words: WordVectors
    network: MlpClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: Column | str = "quality",
        id_column: str = "doc_id",
        text: Column | str = "text",
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
        slots: int = NUM_SLOTS,
    ) -> QualityModel:
        """Fit word vectors on all of ``docs``, and train the network on those labelled 0 or 1 in ``labels``.

        Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their ids. Other label
        values, null ids and labels with no matching document are ignored. Duplicate labels count once, and
        conflicting labels are both kept. With no labels, every score is 0.5.
        ``slots`` is the size of the :class:`WordVectors` table.
        """
        word_vectors = WordVectors.fit(docs, text, slots)
        word_vectors_bc = docs.sparkSession.sparkContext.broadcast(word_vectors)

        @arrow_udf("array<float>")
        def pooled_vectors(texts: pa.Array) -> pa.Array:
            return as_lists(word_vectors_bc.value.pool(texts.to_pylist()))

        doc_texts = docs.select(id_column, encode_utf8(text)).toDF("id", "text")
        doc_labels = labels.select(id_column, as_column(label).try_cast("double")).toDF(
            "id", "label"
        )
        valid_labels = (
            doc_labels.filter(col("label").isin(0, 1))
            .join(doc_texts, "id", "left_semi")
            .distinct()
        )
        sort_keys = [xxhash64(lit(seed), "id"), "id", "label"]
        training_docs = doc_texts.join(
            broadcast(valid_labels.orderBy(*sort_keys).limit(max_training_rows)), "id"
        )
        pooled = training_docs.select(
            "id", "label", pooled_vectors("text").alias("features")
        )
        sample = (
            pooled.orderBy(*sort_keys, "features").limit(max_training_rows).toArrow()
        )
        features = as_matrix(sample["features"], POOLED_WIDTH)
        return cls(
            word_vectors,
            MlpClassifier.fit(
                features, sample["label"].to_numpy(), POOLED_FEATURE_WEIGHTS, seed
            ),
        )

    def score(self, docs: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add the calibrated probability as ``score``, replacing any existing column of that name.

        Texts are not truncated. Null and empty texts get the same score. Rows are scored independently with
        no shuffle, so duplicates are preserved and empty input produces empty output.
        """
        prepare_workers(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                model_bc.value.network.probabilities(
                    model_bc.value.words.pool(texts.to_pylist())
                )
            )

        return restore_input_columns(
            with_working_columns(docs, score=quality_score(encode_utf8(text))),
            docs,
            "score",
        )
