"""Test each report on small synthetic edge cases against manually computed results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from logweir.functions.times import DAY, HOUR, MINUTE, to_datetime
from logweir.plans import named_queries
from logweir.schemas import GATEWAY_SERVICE
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import MIDNIGHT_MS, event, write_tables

SLIDING = {"window_type": "sliding_1m_10s"}
SITES = [
    {"region": "north", "area": "EU", "datacenter": "d1"},
    {"region": "lab"},
    {"region": "idle", "area": "US"},
]


def log(ts_ms, correlation_id="r", service="a", level="INFO", **fields):
    """Build a row usable as both an archived log and a search document."""
    row = {
        "event_time_ms": ts_ms,
        "correlation_id": correlation_id,
        "service_name": service,
        "level": level,
    }
    row |= {
        "doc_id": f"{correlation_id}:{service}:{ts_ms}",
        "timestamp": "",
        "status_code": 0,
        "status_class": "none",
    }
    return (
        row | {"latency_ms": 0.0, "region": "north", "processing_ts_ms": ts_ms} | fields
    )


def error(ts_ms, correlation_id="r", service="a", **fields):
    return log(ts_ms, correlation_id, service, "ERROR", **fields)


def make_metric_writes(*rows):
    """Build metric writes from (start_ms, service, fields) tuples, assigning write IDs in input order."""
    defaults = {
        "window_type": "tumbling_1m",
        "count": 10,
        "error_count": 1,
        "warn_count": 2,
        "error_rate": 0.1,
    }
    defaults |= {"avg_latency_ms": 10.0, "max_latency_ms": 20.0}
    return [
        defaults
        | {
            "write_id": write_id,
            "written_ms": start_ms + MINUTE,
            "service_name": service,
        }
        | {
            "window_start": to_datetime(start_ms),
            "window_end": to_datetime(start_ms + MINUTE),
        }
        | fields
        for write_id, (start_ms, service, fields) in enumerate(rows)
    ]


def polls(*rows):
    """Build health polls at one-second intervals from lists of per-partition consumer lag."""
    return [
        {"poll_id": poll_id, "deployment": "cell", "sample_ms": 1000 * poll_id}
        | {
            "offsets": [
                {"partition_no": n, "end_offset": lag, "committed_offset": -1}
                for n, lag in enumerate(lags)
            ]
        }
        for poll_id, lags in enumerate(rows)
    ]


def make_counter_polls(*rows):
    return [
        {
            "poll_id": poll_id,
            "deployment": "cell",
            "sample_ms": ts_ms,
            "stages": [{"read_records": n} for n in counts],
        }
        for poll_id, (ts_ms, counts) in enumerate(rows)
    ]


def requests(*rows):
    columns = ("sent_ms", "completed_ms", "status_code")
    return [
        {"request_id": n, "run_id": 1, **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]


def burst(bench_id, *lags):
    return [
        {
            "sample_id": 10 * bench_id + n,
            "bench_id": bench_id,
            "sample_ms": 500 + 2000 * n,
        }
        | {"phase": "burst", "consumer_lag": lag}
        for n, lag in enumerate(lags)
    ]


def ramp(*rows):
    columns = (
        "target_rps",
        "ingest_rate",
        "processing_rate",
        "consumer_lag",
        "processing_lag_ms",
    )
    return [
        {
            "sample_id": n,
            "bench_id": 1,
            "sample_ms": n,
            "phase": "ramp",
            **dict(zip(columns, row)),
        }
        for n, row in enumerate(rows)
    ]


# The first one-minute window fires at 65,000 ms and closes at 95,000 ms.
# Event 2 is invalid, so it does not advance the watermark.
LATE_EVENTS = [
    event(1, 0),
    event(2, DAY, level="LOUD"),
    event(3, 64_999),
    event(4, 1),
    event(5, 65_000),
    event(6, 2, level="error"),
    event(7, 94_999),
    event(8, 3),
    event(9, 95_000),
    event(10, 59_999, host="node-2"),
]

CASES = {
    "archive_error_rates": (
        {
            "log_archive": [
                error(0),
                *[log(0, status_code=500)] * 31,
                error(0, service="B"),
                error(0, service="b"),
            ]
        },
        [("B", 1, 1, 100.0, 1), ("b", 1, 1, 100.0, 2), ("a", 32, 1, 3.13, 3)],
    ),
    "dashboard_panels": (
        {
            "metric_writes": make_metric_writes(
                (MIDNIGHT_MS - 55 * MINUTE, "a", {}),
                (
                    MIDNIGHT_MS - 55 * MINUTE,
                    "a",
                    {"error_rate": 0.25, "avg_latency_ms": None},
                ),
                (MIDNIGHT_MS - 56 * MINUTE, "a", {}),
                (MIDNIGHT_MS + 5 * MINUTE, "a", SLIDING),
                (MIDNIGHT_MS + 5 * MINUTE + 10_000, "a", SLIDING),
            )
        },
        [
            ("error_rate", "a", MIDNIGHT_MS - 55 * MINUTE, 25.0),
            ("latency", "a", MIDNIGHT_MS - 55 * MINUTE, None),
            ("volume", "a", MIDNIGHT_MS - 55 * MINUTE, 10.0),
            ("moving_error_rate", "a", MIDNIGHT_MS + 5 * MINUTE, 10.0),
        ],
    ),
    "latest_service_metrics": (
        {
            "metric_writes": make_metric_writes(
                (
                    10_000,
                    "a",
                    SLIDING | {"error_rate": 0.00125, "avg_latency_ms": 0.35},
                ),
                (0, "a", SLIDING),
                (HOUR, "a", {}),
                (0, "b", SLIDING),
                (0, "b", SLIDING | {"error_rate": None}),
                (0, "c", {}),
            )
        },
        [("a", 10_000, 0.0012, 0.4), ("b", 0, None, 10.0)],
    ),
    "alert_condition": (
        {
            "metric_writes": make_metric_writes(
                (MIDNIGHT_MS, "too old", {}),
                (MIDNIGHT_MS + MINUTE, "a", {"error_rate": 0.02}),
                (MIDNIGHT_MS + 2 * MINUTE, "a", {"error_rate": math.nan}),
                (MIDNIGHT_MS + DAY, "b", {"error_rate": 0.021}),
            )
        },
        [("a", MIDNIGHT_MS + MINUTE, 2.0, False), ("b", MIDNIGHT_MS + DAY, 2.1, True)],
    ),
    "rollup_metrics_hourly": (
        {
            "metric_writes": make_metric_writes(
                (0, "a", {}),
                (0, "a", SLIDING),
                (MINUTE, "a", {"warn_count": None}),
                (
                    59 * MINUTE,
                    "a",
                    {"count": 30, "avg_latency_ms": 50.0, "max_latency_ms": 99.0},
                ),
                (HOUR, "a", {"count": 0, "error_count": 0}),
            )
        },
        [
            ("a", 0, 2, 40, 2, 4, 0.05, 40.0, 99.0),
            ("a", HOUR, 1, 0, 0, 2, 0.0, 0.0, 20.0),
        ],
    ),
    "silent_service_gaps": (
        {
            "metric_writes": make_metric_writes(
                *((n * MINUTE, "a", {}) for n in (0, 3, 7)),
                (4 * MINUTE, "b", {}),
                (HOUR, "b", SLIDING),
            )
        },
        [
            ("a", 4 * MINUTE, 7 * MINUTE, 3, False),
            ("b", 5 * MINUTE, 8 * MINUTE, 3, True),
        ],
    ),
    "latency_anomalies": (
        {
            "metric_writes": make_metric_writes(
                *(
                    (minute * MINUTE, "a", {"avg_latency_ms": float(ms)})
                    for minute, ms in {
                        0: 10,
                        1: 10,
                        2: 20,
                        3: 30,
                        4: 500,
                        5: 40,
                        6: 0,
                        60: 51,
                        64: 900,
                    }.items()
                )
            )
        },
        [("a", HOUR, 51.0, 25.0, 6, 2.04)],
    ),
    "lateness_profile": (
        {"log_events": LATE_EVENTS},
        [
            ("billing", s, 9, late, late / 9)
            for s, late in {0: 3, 10: 2, 30: 1, 60: 0, 300: 0}.items()
        ],
    ),
    "fast_clock_damage": (
        {
            "log_events": [
                event(1, 5001),
                event(2, 95_000, host="fast"),
                event(3, 3),
                event(4, -HOUR),
                event(5, 5),
            ]
        },
        [("fast", 1, 94_998, 2)],
    ),
    "latency_percentiles": (
        {
            "log_archive": [
                log(0, latency_ms=ms) for ms in (10.0, 20.0, 0.0, -1.0, math.inf)
            ]
            + [log(0, latency_ms=ms, endpoint="") for ms in (30.0, 40.0)]
            + [log(0, latency_ms=ms, endpoint="/pay") for ms in (1.0, 2.0)]
        },
        [("a", "", 4, 30.0, 40.0, 40.0, 40.0), ("a", "/pay", 2, 1.0, 2.0, 2.0, 2.0)],
    ),
    "processing_lag_profile": (
        {
            "log_archive": [
                log(0, processing_ts_ms=9),
                *(log(10, processing_ts_ms=ts) for ts in (0, 9, 5010, 5011)),
            ]
        },
        [("", "1970-01-01", 3, 1, 1, 10_000 / 3, 5001, 5001)],
    ),
    "stream_archive_metrics": (
        {
            "log_archive": [
                log(-1, latency_ms=-4.0),
                error(0, latency_ms=6.0),
                log(59_999, level="WARNING"),
            ]
        },
        [
            ("a", -MINUTE, 0, 1, 0, 0, 0.0, -4.0, 0.0),
            ("a", 0, MINUTE, 2, 1, 1, 0.5, 3.0, 6.0),
        ],
    ),
    "stream_late_events": (
        {"log_events": LATE_EVENTS},
        [(10, "late_event", "billing", "r10", 59_999, 35_001)],
    ),
    "stream_window_corrections": (
        {"log_events": LATE_EVENTS},
        [(6, "billing", 0, 3, 1), (8, "billing", 0, 4, 1)],
    ),
    "upsert_metrics": (
        {
            "metric_writes": make_metric_writes(
                (0, "a", {}),
                (0, "a", SLIDING),
                (0, "a", {"count": 3, "error_rate": None}),
            )
        },
        [
            ("a", "tumbling_1m", 0, MINUTE, 3, 1, 2, None, 10.0, 20.0),
            ("a", "sliding_1m_10s", 0, MINUTE, 10, 1, 2, 0.1, 10.0, 20.0),
        ],
    ),
    "stream_alert_incidents": (
        {
            "metric_writes": make_metric_writes(
                *(
                    (0, service, {})
                    for service in ("five ticks", "six ticks", "silent")
                ),
                (MINUTE, "six ticks", {"error_rate": 0.5}),
                (5 * MINUTE, "five ticks", {"error_rate": 0.02}),
                (6 * MINUTE, "six ticks", {"error_rate": 0.0}),
            )
        },
        [
            ("six ticks", MINUTE, 6 * MINUTE, 7 * MINUTE, 50.0, "warning"),
            ("silent", MINUTE, 6 * MINUTE, None, 10.0, "warning"),
        ],
    ),
    "stream_area_errors": (
        {
            "region_sites": SITES,
            "log_events": [
                event(1, 5 * MINUTE, region="north"),
                event(2, 5 * MINUTE - 1, region="north", level="error"),
                *(
                    event(3 + n, 0, region=region)
                    for n, region in enumerate(["", "North", "lab"])
                ),
            ],
        },
        [
            ("EU", 5 * MINUTE, 1, 0, 0.0),
            ("EU", 0, 1, 1, 1.0),
            ("unknown", 0, 3, 0, 0.0),
        ],
    ),
    "stream_processing_rate": (
        {
            "health_polls": make_counter_polls(
                (0, [10, None]), (1000, []), (4000, [5, 6]), (4000, [20]), (5000, [2])
            )
        },
        [
            (0, "cell", 0, 10, None),
            (1, "cell", 1000, None, None),
            (2, "cell", 4000, 11, 0.2),
            (3, "cell", 4000, 20, None),
            (4, "cell", 5000, 2, 0.0),
        ],
    ),
    "trace_summaries": (
        {
            "search_docs": [
                log(5, service="b"),
                error(5),
                log(1, service="b"),
                log(7, "-"),
            ]
        },
        [
            (
                "r",
                3,
                ["a", "b"],
                ["r:b:1", "r:a:5", "r:b:5"],
                ["INFO", "ERROR", "INFO"],
                1,
                5,
            ),
            ("-", 1, ["a"], ["-:a:7"], ["INFO"], 7, 7),
        ],
    ),
    "trace_path_variants": (
        {
            "search_docs": [log(i, "y", service) for i, service in enumerate("aaba")]
            + [error(2 * i, "x", service) for i, service in enumerate("aba")]
            + [log(0, "-"), log(0, " ", "A")]
        },
        [("a>b>a", 2, 1, 3.5, "x"), ("A", 1, 0, 0.0, " ")],
    ),
    "request_outcomes": (
        {
            "log_archive": [
                log(0, str(code), GATEWAY_SERVICE, status_code=code)
                for code in (0, 399, 400, 600)
            ]
            + [
                log(HOUR - 1),
                log(HOUR, "r", GATEWAY_SERVICE, status_code=200),
                log(HOUR, "r", GATEWAY_SERVICE, status_code=503),
            ]
            + [
                log(0, "-", GATEWAY_SERVICE, status_code=500),
                log(HOUR, "inner", status_code=200),
            ]
        },
        [(0, 5, 1, 1, 1, 2, 0.2), (HOUR, 1, 0, 0, 0, 1, 0.0)],
    ),
    "slowest_requests": (
        {
            "log_archive": [
                log(0, f"r{n:02}", GATEWAY_SERVICE, latency_ms=5.0) for n in range(21)
            ]
            + [
                log(0, "x", GATEWAY_SERVICE, latency_ms=9.0, endpoint=endpoint)
                for endpoint in ("/b", "/a")
            ]
            + [
                log(0, "x", service, latency_ms=ms)
                for service, ms in (("c", 7.0), ("b", 7.0), ("a", math.nan))
            ]
        },
        [
            ("/a", 1, "x", 9.0, "b", 7.0),
            *(("", n + 1, f"r{n:02}", 5.0, None, None) for n in range(20)),
        ],
    ),
    "first_error_services": (
        {
            "log_archive": [
                log(0, "r", "b"),
                error(1),
                error(1),
                error(1, "r", "b"),
                error(0, "s", "b"),
                error(0, "-"),
            ]
        },
        [("a", 1, 1, 0, 1), ("b", 2, 1, 1, 0)],
    ),
    "error_signatures": (
        {
            "log_archive": [
                error(1, message="try 12 of 3\n at x", host="h"),
                error(4, "-", message="try 7 of 99"),
                error(2),
                log(3, message="try 1 of 1"),
            ]
        },
        [("a", "try # of #", 2, 1, 1, 1, 4), ("a", "", 1, 1, 0, 2, 2)],
    ),
    "incident_impact": (
        {
            "log_archive": [
                error(0),
                error(1, "-"),
                error(HOUR, "s", region="lab"),
                error(HOUR, "s"),
            ]
            + [error(2 * HOUR)] * 2
            + [log(2 * HOUR)] * 8
            + [error(DAY, "s", "b"), error(0, "-", "c")]
        },
        [("a", 0, 2 * HOUR, 4, 2, 2, 1)],
    ),
    "service_call_edges": (
        {
            "log_archive": [
                log(0, correlation_id, extra_json='{"downstream":"b"}')
                for correlation_id in "rrs-"
            ]
            + [
                log(0, extra_json=text)
                for text in ('{"downstream":""}', '{"downstream":5}', '["downstream"]')
            ]
            + [error(1, "r", "b"), error(1, "s", "B")]
        },
        [("a", "b", 3, 2, 1, 0.5)],
    ),
    "top_exact_messages": (
        {
            "search_docs": [
                error(n, message=text)
                for n, text in enumerate([*"abcdefghij", None, "é" * 256])
            ]
            + [
                log(20, level="WARN", message="é" * 256),
                log(21, message="a"),
                error(22, "r", "b", message="x" * 257),
            ]
        },
        [
            ("a", 1, "é" * 256, 2, 20),
            *(("a", n + 2, text, 1, n) for n, text in enumerate("abcdefghi")),
        ],
    ),
    "facet_counts": (
        {"search_docs": [log(0, host=""), log(1, service="A")]},
        [
            ("service_name", "a", 1, 0.5),
            ("service_name", "A", 1, 0.5),
            ("host", "", 1, 0.5),
            ("level", "INFO", 2, 1.0),
        ]
        + [
            ("correlation_id", "r", 2, 1.0),
            ("status_class", "none", 2, 1.0),
            ("region", "north", 2, 1.0),
        ],
    ),
    "log_histogram": (
        {
            "search_docs": [
                error(0),
                log(30 * MINUTE - 1, level="WARNING"),
                log(2 * DAY),
            ]
        },
        [(0, 2, 1, 1, 0), (2 * DAY, 1, 0, 0, 1)]
        + [
            (day + bucket * 30 * MINUTE, 0, 0, 0, 0)
            for day in (0, 2 * DAY)
            for bucket in range(1, 48)
        ],
    ),
    "extra_key_profile": (
        {
            "search_docs": [
                log(0),
                *(
                    log(n, extra={"k": v})
                    for n, v in enumerate([None, "-1.5", "1.", "", ""], 1)
                ),
            ]
        },
        [("a", "k", 4, 4 / 6, 3, 1, 2)],
    ),
    "enrich_region_lookup": (
        {
            "region_sites": SITES,
            "search_docs": [log(0), log(1, region="North"), log(2, region="lab")],
        },
        [
            ("r:a:0", "north", True, "EU", "d1"),
            ("r:a:1", "North", False, None, None),
            ("r:a:2", "lab", True, None, None),
        ],
    ),
    "dead_letter_summary": (
        {
            "log_events": [
                *LATE_EVENTS,
                event(11, 0, level=""),
                event(12, 0, correlation_id="", timestamp=""),
            ]
        },
        [
            ("invalid_level", "node-1", 2, 2, 11),
            ("late_event", "node-2", 1, 10, 10),
            ("missing_correlation_id", "node-1", 1, 12, 12),
        ],
    ),
    "reconcile_search_archive": (
        {
            "search_docs": [log(0, message=""), log(1, message="only here")],
            "log_archive": [log(0), log(0), log(2), log(2), log(DAY)],
        },
        [("r", "a", 1, "only here", "archive", 1), ("r", "a", 2, "", "search", 2)],
    ),
    "duplicate_delivery_audit": (
        {
            "log_archive": [
                error(1),
                error(1, message="", processing_ts_ms=8),
                error(1, host="h"),
                log(1),
                log(DAY),
            ]
        },
        [("a", "1970-01-01", 4, 2, 1, 2, 7), ("a", "1970-01-02", 1, 1, 0, 0, 0)],
    ),
    "backlog_episodes": (
        {"health_polls": polls([1000], [600, 401], [], [2000], [2000], [5], [1001])},
        [
            (1, "cell", 1000, 3, 2000, 3000, 5000),
            (6, "cell", 6000, 1, 1001, 6000, None),
        ],
    ),
    "partition_lag_profile": (
        {"health_polls": polls([0, 0], [4, 4], [2, 8])},
        [("cell", 0, 3, 2.0, 4, 1), ("cell", 1, 3, 4.0, 8, 2)],
    ),
    "throughput_series": (
        {"load_requests": requests((1, 999), (1000, 1000), (1001, 3000), (2500, None))},
        [(1, 1000, 2, 2, 0, 1.0), (1, 2000, 3, 2, 1, 1.0), (1, 3000, 4, 3, 1, 1.0)],
    ),
    "status_counts": (
        {
            "load_requests": requests(
                (0, 1, 101),
                (0, 1, 999),
                (0, 1, 200),
                (0, 1, 299),
                (0, 1, None),
                (0, None, 200),
            )
        },
        [(1, "1xx", 1), (1, "9xx", 1), (1, "2xx", 2), (1, "error", 1)],
    ),
    "benchmark_ramp_report": (
        {
            "bench_samples": ramp(
                (5.0, 4.0, 0.0, 0, 2),
                (5.0, -1.0, None, None, 3),
                (5.0, 0.0, 0.0, -2, 0),
                (None, 1.0),
            )
        },
        [(1, 5.0, 3, 1.5, None, 0, 2)],
    ),
    "benchmark_burst_report": (
        {
            "bench_samples": burst(1, None, 0, 900, 50, None)
            + burst(2, 0, 51)
            + burst(3, None)
        },
        [(1, 0, 900, 50, True), (2, 0, 51, 51, False), (3, None, None, None, False)],
    ),
    "benchmark_burst_series": (
        {"bench_samples": burst(1, 100, 300, None, 100)},
        [
            (1, 10, 0, 100, None, None),
            (1, 11, 2000, 300, None, -100.0),
            (1, 12, 4000, None, None, None),
            (1, 13, 6000, 100, None, 50.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports concurrently and yield futures for their rows, keyed by report name."""

    def run_report(name, folder):
        return collect_rows(
            named_queries()[name](spark, write_tables(folder, **CASES[name][0]))
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
