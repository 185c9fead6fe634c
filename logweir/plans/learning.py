"""Queries that train a model, save it, and run inference with the saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import to_epoch_ms
from logweir.models import error_risk, templates, unusual_traces, volume_forecast
from logweir.operators.joins import lookup_join
from logweir.operators.metrics import current_metrics
from logweir.operators.validation import valid_events
from logweir.session import materialize, scratch_folder
from logweir.sources.files import Folder
from logweir.sources.tables import read_table

_log = logging.getLogger(__name__)


def _write_and_reload(df: DataFrame, model_name: str) -> DataFrame:
    folder = scratch_folder(df.sparkSession, model_name)
    df.write.parquet(folder)
    _log.info("Saved the model in %s", folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _report_model_quality(spark: SparkSession, folder: str, metrics: dict) -> None:
    Folder(spark, folder).publish_json("quality.json", metrics)
    _log.info("Saved the model in %s; on held-out data: %s", folder, metrics)


def learn_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save log message templates, and return each distinct message with its template."""
    messages = templates.learn_templates(read_table(spark, data_dir, "log_archive"))
    counts = _write_and_reload(templates.count_logs_by_template(messages), "templates")
    return lookup_join(messages, counts, "template").select(
        "message", "logs", "template", "template_logs"
    )


def label_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming logs by the templates learned from the archive, and flag previously unseen patterns."""
    counts = templates.count_logs_by_template(
        templates.learn_templates(read_table(spark, data_dir, "log_archive"))
    )
    incoming = valid_events(read_table(spark, data_dir, "log_events"))
    return templates.count_template_traffic(
        incoming, _write_and_reload(counts, "templates")
    )


def forecast_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of each service's next-minute log volume, and forecast the held-out last 20% of its history."""
    folder = scratch_folder(spark, "volume-model")
    metrics = current_metrics(read_table(spark, data_dir, "metric_writes"))
    examples = materialize(volume_forecast.build_volume_examples(metrics))
    model = volume_forecast.fit_volume_model(examples)
    model.save(f"{folder}/model")
    forecasts = volume_forecast.forecast_volume(model, examples.filter("held_out"))
    _report_model_quality(
        spark, folder, volume_forecast.evaluate_forecasts(forecasts).first().asDict()
    )
    return forecasts


def predict_call_errors(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-10T00:00Z"
) -> DataFrame:
    """Train an error risk model on service, region and latency, and score the calls from ``train_before`` onward."""
    folder = scratch_folder(spark, "risk-model")
    calls = error_risk.get_labelled_calls(read_table(spark, data_dir, "search_docs"))
    train_filter = f"event_time_ms < {to_epoch_ms(train_before)}"
    error_risk.ErrorRiskModel.fit(calls.filter(train_filter)).save(folder)
    scored = error_risk.ErrorRiskModel.load(spark, folder).score(
        calls.filter(f"NOT {train_filter}")
    )
    risk_scores = materialize(scored.select("doc_id", "is_error", "risk"))
    _report_model_quality(spark, folder, error_risk.evaluate_risk_scores(risk_scores))
    return risk_scores


def score_unusual_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a baseline of request features, and rank all requests, most anomalous first, each with a reason."""
    features = unusual_traces.extract_request_traits(
        read_table(spark, data_dir, "search_docs")
    )
    return unusual_traces.rank_requests(
        features,
        _write_and_reload(
            unusual_traces.learn_trait_baseline(features), "normal-traits"
        ),
    )
