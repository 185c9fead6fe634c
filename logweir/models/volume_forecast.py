"""Forecast each service's log volume for the next minute.

All services share one linear autoregressive model. It predicts the change in ln(1 + count) from the
lagged values and the service's running mean, each relative to the latest value. Log differences make
the model independent of scale, so new or low-volume services benefit from the other services' data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from logweir.functions.sql import with_exprs
from logweir.operators.metrics import TUMBLING, with_epoch_bounds
from logweir.operators.ordered import (
    group_sum,
    sum_before,
    with_lookback,
    with_running_aggregates,
)
from logweir.session import materialize

LAGS = 8
_FEATURES = ["mean_gap", *(f"gap_{lag}" for lag in range(1, LAGS))]


def build_volume_examples(metrics: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Build one example for each minute after a service's first, using features from earlier minutes only.

    The last ``1 / holdout_divisor`` of each service's minutes are marked ``held_out``.
    """
    minute_metrics = with_epoch_bounds(
        metrics.filter(TUMBLING.selector).filter("count >= 0")
    )
    series = materialize(
        minute_metrics.selectExpr("service_name", "window_start_ms", "count AS actual")
    )
    indexed = with_running_aggregates(
        series,
        ["service_name"],
        ["window_start_ms"],
        earlier=sum_before("1"),
        log_sum=sum_before("log1p(actual)"),
        minutes=group_sum("1"),
    )
    with_history = with_lookback(
        indexed,
        ["service_name"],
        "earlier",
        LAGS,
        past="collect_list(struct(earlier, actual))",
    )
    lagged = with_exprs(
        with_history.filter("earlier > 0"),
        past="sort_array(past, false).actual",
        mean="log_sum / earlier",
    )
    return lagged.selectExpr(
        *series.columns,
        "past[0] AS previous",
        f"earlier >= minutes - minutes div {holdout_divisor} AS held_out",
        "log1p(actual) - log1p(past[0]) AS change",
        "mean - log1p(past[0]) AS mean_gap",
        *(
            f"nvl(log1p(get(past, {lag})), mean) - log1p(past[0]) AS gap_{lag}"
            for lag in range(1, LAGS)
        ),
    )


def fit_volume_model(examples: DataFrame) -> PipelineModel:
    """Fit on the training split in a single pass. If the split is empty, the model predicts no change."""
    zero_row = examples.sparkSession.sql(
        "SELECT " + ", ".join(f"0d AS {name}" for name in ("change", *_FEATURES))
    )
    regression = LinearRegression(labelCol="change", solver="normal", regParam=1e-4)
    stages = [VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(
        examples.filter("NOT held_out").select(zero_row.columns).union(zero_row)
    )


def forecast_volume(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the ``forecast`` for each example, along with the ``actual`` and ``previous`` counts."""
    forecast_expr = (
        "greatest(0d, expm1(least(log1p(previous) + prediction, 700))) AS forecast"
    )
    return model.transform(examples).selectExpr(
        "service_name", "window_start_ms", "actual", "previous", forecast_expr
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the log-scale mean absolute error of the forecasts and of a naive previous-count baseline."""
    error_exprs = [
        f"avg(abs(log1p({column}) - log1p(actual))) AS {column}_error"
        for column in ("forecast", "previous")
    ]
    return forecasts.selectExpr("count(*) AS minutes", *error_exprs)
