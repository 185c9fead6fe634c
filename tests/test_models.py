"""Test that the models satisfy their invariants, beat baselines on holdout data, and avoid data leakage."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logweir.functions.times import MINUTE, to_epoch_ms
from logweir.models import error_risk, templates, unusual_traces, volume_forecast
from logweir.models.templates import WILDCARD
from logweir.plans import learning
from logweir.schemas import SEARCH_DOC
from tests import by_hand
from tests.compare import collect_rows
from tests.odd_tables import frame, read_rows

NAMES = ["ada", "bo", "cy", "di", "ed", "flo", "gus", "hal", "ivy", "jo"]


def tokenize(text):
    return tuple(re.findall(r"\S+", text, re.ASCII))


def mask_numeric_tokens(tokens):
    return tuple("0" if re.search("[0-9]", token) else token for token in tokens)


def matches_template(template, message):
    slots = tokenize(template)
    tokens = tokenize(message)
    return len(slots) == len(tokens) and all(
        slot in (WILDCARD, token) for slot, token in zip(slots, tokens)
    )


def assert_template_rules(template_by_message):
    template_by_tokens = {
        tokenize(message): tokenize(template)
        for message, template in template_by_message.items()
    }
    variant_counts = Counter(
        (tokens[:i], tokens[i + 1 :])
        for tokens in template_by_tokens
        for i in range(len(tokens))
    )
    required = defaultdict(set)
    templates_by_masked = defaultdict(set)
    members = defaultdict(list)
    for tokens, template in template_by_tokens.items():
        masked = mask_numeric_tokens(tokens)
        varying = {
            i
            for i in range(len(tokens))
            if variant_counts[tokens[:i], tokens[i + 1 :]] >= 10
        }
        required[masked] |= {
            i
            for i, token in enumerate(masked)
            if token == "0" or (i in varying and len(masked) >= 4)
        }
        templates_by_masked[masked].add(template)
        members[template].append(tokens)
    assert all(
        matches_template(template, message)
        for message, template in template_by_message.items()
    )
    assert all(len(group) == 1 for group in templates_by_masked.values())
    for tokens, template in template_by_tokens.items():
        wildcards = {i for i, slot in enumerate(template) if slot == WILDCARD}
        assert required[mask_numeric_tokens(tokens)] <= wildcards
        for i in (
            wildcards
            - required[mask_numeric_tokens(tokens)]
            - {i for i, token in enumerate(tokens) if token == WILDCARD}
        ):
            assert len({member[i] for member in members[template]}) > 1 and 2 * len(
                wildcards
            ) <= len(tokens)


def test_archive_templates_satisfy_invariants(spark, tables):
    rows = learning.learn_message_templates(spark, tables).collect()
    message_counts = Counter(
        log["message"]
        for log in read_rows(tables, "log_archive")
        if log["message"] is not None
    )
    assert {row.message: row.logs for row in rows} == message_counts
    assert_template_rules({row.message: row.template for row in rows})
    template_counts = Counter()
    for row in rows:
        template_counts[row.template] += row.logs
    assert all(row.template_logs == template_counts[row.template] for row in rows)


def test_wildcard_requires_ten_variants(spark):
    messages = [f"user {name} signed in" for name in NAMES] + [
        f"user {name} gave up" for name in NAMES[:9]
    ]
    messages += [f"hello {name}" for name in NAMES] + [
        f"trip {n} went to {name}" for n, name in enumerate(NAMES)
    ]
    messages += ["", " \t", "user\tada  signed in\n", "a <*> b", "no\u00a0break ٤٢"]
    logs_df = spark.createDataFrame(
        [(message,) for message in messages], "message string"
    )
    learned = dict(
        collect_rows(templates.learn_templates(logs_df).select("message", "template"))
    )
    assert_template_rules(learned)
    assert learned["user\tada  signed in\n"] == "user <*> signed in"
    assert learned["trip 0 went to ada"] == "trip <*> went to <*>"
    assert [learned[text] for text in ("user ada gave up", "hello ada", " \t")] == [
        "user ada gave up",
        "hello ada",
        "",
    ]


def test_new_logs_match_most_specific_template(spark):
    known = [
        "user <*> signed in",
        "user root signed in",
        "<*> <*> signed in",
        "<*> <*>",
        "",
        "took <*> ms",
    ]
    messages = [
        "user zed signed in",
        "user root signed in",
        "bot 7 signed in",
        "a b",
        " ",
        "took 5 s",
        "new",
        None,
    ]
    labelled_df = templates.match_templates(
        spark.createDataFrame(
            [(message,) for message in messages * 2], "message string"
        ),
        spark.createDataFrame([(template,) for template in known], "template string"),
    )
    assert Counter(collect_rows(labelled_df)) == dict.fromkeys(
        zip(messages, [*known[:5], None, None, None]), 2
    )


def test_incoming_logs_are_counted_by_template(spark, odd_dir):
    known = {
        row.template
        for row in learning.learn_message_templates(spark, odd_dir).collect()
    }
    expected = Counter()
    for event in read_rows(odd_dir, "log_events"):
        if by_hand.get_rejection_reason(event) is None:
            matches = sorted(
                (tmpl.count(WILDCARD), tmpl)
                for tmpl in known
                if matches_template(tmpl, event["message"])
            )
            masked = " ".join(
                WILDCARD if token == "0" else token
                for token in mask_numeric_tokens(tokenize(event["message"]))
            )
            expected[
                event["service_name"], matches[0][1] if matches else masked, not matches
            ] += 1
    assert {
        tuple(row[:3]): row.logs
        for row in learning.label_new_logs(spark, odd_dir).collect()
    } == expected


def get_holdout_minutes(folder):
    latest_counts = {}
    for write in sorted(
        read_rows(folder, "metric_writes"), key=lambda write: write["write_id"]
    ):
        if write["window_type"] == "tumbling_1m":
            latest_counts[
                write["service_name"], to_epoch_ms(write["window_start"].isoformat())
            ] = write["count"]
    series = defaultdict(list)
    for (service, start_ms), count in sorted(latest_counts.items()):
        if count is not None and count >= 0:
            series[service].append((start_ms, count))
    return {
        (service, *minutes[i], minutes[i - 1][1])
        for service, minutes in series.items()
        for i in range(len(minutes) - len(minutes) // 5, len(minutes))
    }


def test_forecasts_every_holdout_minute(spark, odd_dir, tiny_limits):
    rows = learning.forecast_log_volume(spark, odd_dir).collect()
    assert {tuple(row[:4]) for row in rows} == get_holdout_minutes(odd_dir)
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_naive_baseline(spark, recordings):
    rows = learning.forecast_log_volume(spark, f"{recordings}/sf0.1").collect()

    def sum_abs_log_error(column):
        return sum(
            abs(math.log1p(row[column]) - math.log1p(row.actual)) for row in rows
        )

    assert {tuple(row[:4]) for row in rows} == get_holdout_minutes(
        f"{recordings}/sf0.1"
    )
    assert sum_abs_log_error("forecast") < 0.9 * sum_abs_log_error("previous")


def test_forecast_has_no_leakage_from_current_or_future_minutes(spark):
    def get_forecasts(spike):
        metrics_df = spark.range(50).selectExpr(
            "'billing' AS service_name",
            "'tumbling_1m' AS window_type",
            f"timestamp_millis(id * {MINUTE}) AS window_start",
            f"timestamp_millis((id + 1) * {MINUTE}) AS window_end",
            f"pmod(hash(id), 40) + if(id >= 45, {spike}, 0) AS count",
        )
        examples_df = volume_forecast.build_volume_examples(metrics_df)
        scored_df = volume_forecast.forecast_volume(
            volume_forecast.fit_volume_model(examples_df), examples_df
        )
        return [
            row.forecast
            for row in sorted(
                scored_df.where(f"window_start_ms <= {45 * MINUTE}").collect()
            )
        ]

    assert get_forecasts(spike=0) == pytest.approx(get_forecasts(spike=9_000))


def test_risk_scores_meet_auc_and_calibration_thresholds(spark, recordings):
    scored = learning.predict_call_errors(spark, f"{recordings}/sf0.1").toPandas()
    positives = scored.is_error.sum()
    negatives = (~scored.is_error).sum()
    auc = (
        scored.risk.rank()[scored.is_error].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.65
    assert 1 / 1.5 <= scored.risk.mean() / scored.is_error.mean() <= 1.5


def test_scores_every_holdout_call(spark, odd_dir):
    holdout = [
        doc
        for doc in read_rows(odd_dir, "search_docs")
        if doc["event_time_ms"] >= to_epoch_ms("2025-03-10")
    ]
    calls = {
        (doc["doc_id"], doc["level"] == "ERROR")
        for doc in holdout
        if 0 < doc["latency_ms"] < math.inf
    }
    rows = learning.predict_call_errors(spark, odd_dir).collect()
    assert sorted(tuple(row[:2]) for row in rows) == sorted(calls)
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_score_ignores_label_and_handles_unseen_categories(spark):
    def make_calls(*rows):
        docs = [dict(zip(("service_name", "level", "latency_ms"), row)) for row in rows]
        return error_risk.get_labelled_calls(frame(spark, docs, SEARCH_DOC))

    model = error_risk.ErrorRiskModel.fit(
        make_calls(*[("shaky", "ERROR", 9.0), ("solid", "INFO", 9.0)] * 50)
    )
    test_rows = [
        (service, level, 9.0)
        for service in ("shaky", "solid", "new", None)
        for level in ("ERROR", "INFO")
    ]
    risks = {
        (row.service_name, row.level): row.risk
        for row in model.score(make_calls(*test_rows)).collect()
    }
    assert all(
        risks[service, "ERROR"] == risks[service, "INFO"] for service, *_ in test_rows
    )
    assert (
        risks["solid", "INFO"]
        < risks["new", "INFO"]
        == risks[None, "INFO"]
        < risks["shaky", "INFO"]
    )


def test_injected_anomalies_rank_first_with_their_cause(spark):
    normal = [
        ("edge-gateway", "INFO", 0.0),
        ("billing", "INFO", 12.0),
        ("ledger", "INFO", 3.0),
    ]
    requests = {f"r{n}": normal for n in range(60)} | {
        "slow": [normal[0], ("billing", "INFO", 9_000.0), normal[2]],
        "failed": [*normal[:2], ("ledger", "ERROR", 3.0)],
        "detour": [normal[0], normal[2], normal[1]],
        "-": [("cron", "ERROR", 1.0)],
    }
    docs = [
        {
            "doc_id": f"{correlation_id}{i}",
            "correlation_id": correlation_id,
            "event_time_ms": i,
        }
        | dict(zip(("service_name", "level", "latency_ms"), step))
        for correlation_id, steps in requests.items()
        for i, step in enumerate(steps)
    ]
    traits_df = unusual_traces.extract_request_traits(frame(spark, docs, SEARCH_DOC))
    ranked = sorted(
        unusual_traces.rank_requests(
            traits_df, unusual_traces.learn_trait_baseline(traits_df)
        ).collect()
    )
    causes = {row.correlation_id: row.rarest_trait for row in ranked[:3]}
    assert causes.pop("detour").startswith("after ")
    assert causes == {"slow": "billing: up to 16384 ms", "failed": "ledger: ERROR"}
    assert ranked[3].score < 0.2


def test_every_request_is_ranked_once(spark, tables):
    counts = Counter(
        doc["correlation_id"]
        for doc in read_rows(tables, "search_docs")
        if doc["correlation_id"] != "-"
    )
    ranked = sorted(learning.score_unusual_traces(spark, tables).collect())
    assert {row.correlation_id: row.logs for row in ranked} == counts
    assert [row.position for row in ranked] == list(range(1, len(counts) + 1))
    assert (np.diff([row.score for row in ranked]) <= 0).all()
