"""Predict a call's error probability from where it ran and its latency relative to the endpoint's baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from logweir.functions.numbers import is_measured_latency
from logweir.functions.sql import exprs, with_exprs
from logweir.operators.joins import lookup_join
from logweir.session import materialize

CATEGORICAL_COLUMNS = ("service_name", "endpoint", "region", "host")

_ROUTE_KEY_EXPR = "xxhash64(service_name, endpoint)"
# Precision of the Gaussian prior on each weight (L2 regularization). Avoids overfitting to random errors on rare hosts.
_PRIOR_PRECISION = 10.0


def get_labelled_calls(docs: DataFrame) -> DataFrame:
    """Filter to logs with a measured latency and add the ``is_error`` label."""
    return with_exprs(
        docs.filter(is_measured_latency("latency_ms")), is_error="level = 'ERROR'"
    )


def _with_relative_latency(calls: DataFrame, baselines: DataFrame) -> DataFrame:
    joined = lookup_join(with_exprs(calls, route=_ROUTE_KEY_EXPR), baselines, "route")
    return with_exprs(joined, slowness="nvl(ln(latency_ms) - usual_log_latency, 0d)")


@dataclass(frozen=True)
class ErrorRiskModel:
    """Logistic regression with feature hashing, which keeps the model size fixed and handles unseen categories."""

    usual_latencies: DataFrame
    classifier: PipelineModel

    @classmethod
    def fit(
        cls, calls: DataFrame, n_features: int = 2**14, max_iterations: int = 25
    ) -> ErrorRiskModel:
        """Fit on labelled calls. One featureless example per class is added so that single-class data still fits."""
        by_route = calls.groupBy(*exprs(f"{_ROUTE_KEY_EXPR} AS route"))
        baselines = materialize(
            by_route.agg(*exprs("avg(ln(latency_ms)) AS usual_log_latency"))
        )
        # Bucket latency to a few percent and merge similar calls into weighted rows, so each iteration scans less data.
        group_keys = exprs(
            *CATEGORICAL_COLUMNS,
            "rint(slowness * 16) / 16 AS slowness",
            "double(is_error) AS label",
        )
        grouped = _with_relative_latency(calls, baselines).groupBy(*group_keys)
        prior = calls.sparkSession.sql(
            "VALUES (0d, 1L), (1d, 1L) AS prior (label, weight)"
        )
        examples = materialize(
            grouped.agg(*exprs("count(*) AS weight")).unionByName(
                prior, allowMissingColumns=True
            )
        )
        total_weight = examples.selectExpr("sum(weight)").first()[0]
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL_COLUMNS, "slowness"],
            outputCol="features",
            numFeatures=n_features,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            maxIter=max_iterations,
        )
        return cls(baselines, Pipeline(stages=[hasher, regression]).fit(examples))

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.usual_latencies.write.parquet(f"{folder}/usual_latencies")
        self.classifier.save(f"{folder}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ErrorRiskModel:
        """Load a model written by ``save``."""
        baselines = spark.read.schema("route bigint, usual_log_latency double").parquet(
            f"{folder}/usual_latencies"
        )
        return cls(baselines, PipelineModel.load(f"{folder}/classifier"))

    def score(self, calls: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted error probability. Level, status and message are not used as features."""
        scored = self.classifier.transform(
            _with_relative_latency(calls, self.usual_latencies)
        )
        return scored.select(
            *calls.columns, vector_to_array("probability")[1].alias("risk")
        )


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Return the call count, observed error rate, mean risk and ROC AUC (``None`` unless both classes are present)."""
    metric_exprs = [
        "count(*) AS calls",
        "avg(int(is_error)) AS error_share",
        "avg(risk) AS mean_risk",
    ]
    metrics = scored.selectExpr(*metric_exprs).first()
    auc = None
    if metrics.calls and 0 < metrics.error_share < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(scored.selectExpr("risk", "double(is_error) AS label"))
    return metrics.asDict() | {"area_under_roc": auc}
