"""Model which sources tend to send invalid rows, in order to prioritize inspections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64

from feedgate.operators.skew import LookupTable, total_bytes_agg
from feedgate.session import create_local_df
from feedgate.storage import SharedPath, materialize

# Features in fitting order, each with the pseudocount that shrinks its odds ratios toward 1.
# Most tables have few records, so they need the strongest smoothing.
PRIOR_OUTCOMES = {"database_name": 1.0, "table_name": 10.0, "opcode": 10.0}

_SUMMARY_SCHEMA = "base_rate double, features array<string>, sizes array<bigint>"


def _apply_odds_ratio(risk: Column, odds_ratio: Column) -> Column:
    """Multiply the odds of ``risk`` by ``odds_ratio`` and return the resulting probability."""
    return risk * odds_ratio / (1 - risk + risk * odds_ratio)


def _read_odds_ratios(model_dir: SharedPath, feature: str) -> DataFrame:
    return model_dir.spark.read.schema(f"{feature} string, odds_ratio double").parquet(
        str(model_dir / feature)
    )


@dataclass(frozen=True)
class RiskModel:
    """Logistic model that adjusts the overall rejection rate by an odds ratio for each feature value."""

    base_rate: float
    effects: Sequence[LookupTable] = ()

    @classmethod
    def load(cls, model_dir: SharedPath) -> RiskModel:
        """Load a model saved by :func:`train_risk_model`."""
        summary = (
            model_dir.spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(str(model_dir / "summary"))
            .first()
        )
        feature_sizes = zip(summary.features, summary.sizes)
        return cls(
            summary.base_rate,
            [
                LookupTable(_read_odds_ratios(model_dir, name), [name], size)
                for name, size in feature_sizes
            ],
        )

    def score(self, changes: DataFrame, spread_by: str = "msg_id") -> DataFrame:
        """Add each change's rejection probability (0 to 1) as ``risk``. Unseen feature values have no effect."""
        scored = changes.withColumn("risk", lit(self.base_rate))
        for effect in self.effects:
            risk = _apply_odds_ratio(col("risk"), coalesce("odds_ratio", lit(1.0)))
            scored = (
                effect.attach(scored, spread_by)
                .withColumn("risk", risk)
                .drop("odds_ratio")
            )
        return scored


def train_risk_model(
    results: DataFrame,
    model_dir: SharedPath,
    priors: Mapping[str, float] = PRIOR_OUTCOMES,
) -> None:
    """Fit a :class:`RiskModel` to historical validation results and save it to ``model_dir``.

    The results are scanned once and aggregated into counts per feature combination. Features are then fitted
    sequentially: each odds ratio compares observed outcomes with those predicted by the preceding features.
    """
    counts = results.groupBy(*priors).agg(
        count("*").alias("n"), count_if(~col("success")).alias("rejects")
    )
    counts = materialize(counts.withColumn("cell", xxhash64(*priors)), "risk-cells")
    total = F.sum("n")
    observed = F.sum("rejects")
    expected = F.sum(col("n") * col("risk"))
    model = RiskModel(counts.agg(observed / total).first()[0] or 0.0)
    for feature, prior in priors.items():
        odds_ratio = (
            (observed + prior)
            / (expected + prior)
            * (total - expected + prior)
            / (total - observed + prior)
        )
        odds_ratios = (
            model.score(counts, "cell")
            .groupBy(feature)
            .agg(odds_ratio.alias("odds_ratio"))
        )
        odds_ratios.write.parquet(str(model_dir / feature))
        saved_ratios = _read_odds_ratios(model_dir, feature)
        effect = LookupTable(
            saved_ratios, [feature], saved_ratios.agg(total_bytes_agg()).first()[0]
        )
        model = RiskModel(model.base_rate, [*model.effects, effect])
    summary = {
        "base_rate": model.base_rate,
        "features": list(priors),
        "sizes": [e.size_bytes for e in model.effects],
    }
    create_local_df(model_dir.spark, [summary], _SUMMARY_SCHEMA).write.parquet(
        str(model_dir / "summary")
    )
