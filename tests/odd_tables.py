"""Small synthetic test tables covering ties, boundary values, nulls and malformed data."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.functions.times import DAY, HOUR, MINUTE, SECOND, to_datetime, to_epoch_ms
from logweir.operators.joins import BROADCAST_BYTES_SETTING
from logweir.operators.ordered import SLICE_ROWS_SETTING
from logweir.schemas import to_ddl
from logweir.sources.tables import TABLE_SCHEMAS
from tests import by_hand

MIDNIGHT_MS = to_epoch_ms("2025-03-11T00:00Z")

# Force small inputs through the large-table code paths: many slices, and no full broadcast of lookup tables.
TINY_LIMITS = {SLICE_ROWS_SETTING: "7", BROADCAST_BYTES_SETTING: "0"}

SERVICES = ["edge-gateway"] * 4 + [
    "billing",
    "billing",
    "billing ",
    "Billing",
    "dispatch",
    "café/kiosk",
]
CORRELATION_IDS = (
    ["hot"] * 12
    + ["-"] * 4
    + [" ", "🚕", "\uffee", *(f"r{number}" for number in range(20))]
)
MESSAGES = [
    "",
    "Aa",
    "BB",
    "é😀",
    "polygenelubricants",
    "Upstream TIMEOUT",
    "timeouts",
    "line 7\n at x",
    "x" * 257,
]
MESSAGES += [
    "call aborted, upstream fault",
    'said "no"\t\\ \u2028',
    "接続 timeout 🚕 upstream",
]
LATENCIES = [0.0, 0.0, -5.0, 0.25, 10.0, 10.0, 20.5, 30.0, 400.0]
NON_FINITE_VALUES = [math.nan, math.inf]
BAD_TIMESTAMPS = [
    "",
    "soon",
    "2025-03-10",
    "2025-03-10 23:59:00",
    "2025-03-10T23:59:00",
    "2025-03-10T23:59Z",
]
BAD_TIMESTAMPS += [
    "2025-02-30T00:00:00Z",
    "2025-03-10T24:00:00Z",
    "2025-03-10T23:59:60Z",
    "2025-03-10T23:59:00Z\n",
]
BAD_TIMESTAMPS += [
    "2025-03-10t23:59:00z",
    "2025-03-10T23:59:00+18:01",
    "2025-03-10 23:59:00.5+01:00",
]
OLD_TIMESTAMPS = [
    "1969-12-31T23:59:59.9999Z",
    "1970-01-01T00:00:00Z",
    "2025-03-11T17:57:00.123456789+18:00",
]

JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "200",
    "200.7",
    "-200.7",
    "1.50",
    "2E2",
    "1e999",
    "2147483647",
]
JSON_VALUES += [
    "2147483648",
    "-2147483648.9",
    "1" * 30,
    '"404"',
    '"200.7"',
    '"3000000000"',
    '"true"',
    '"NaN"',
    '""',
]
JSON_VALUES += [
    '"|"',
    '"5|"',
    '"1d"',
    r'"a\"b\\"',
    r'"\u00e9\n7"',
    '"$1 [x]"',
    '"rider-٤٢-42"',
    '"{}"',
    "[]",
    "{ }",
]
JSON_VALUES += [
    '[1.0, "a b", null, [true]]',
    '{"z": {"k": "🚕|"}, "a": 1e-7, "": "\\""}',
]
JSON_VALUES += [
    '{"||k": "||v", "|5|": "|5|", "t": "false"}',
    '"||"',
    '"|7|"',
    '"[1]"',
    r'"\u007b}"',
    '"fine"',
]
JSON_KEYS = [
    *sorted(by_hand.KNOWN_KEYS),
    "status_code",
    "latency_ms",
    "Level",
    "amount",
    "log",
    "",
    "|",
    "a.b",
    "end",
]
JSON_KEYS += [r"user\u005fid", "extra", "ingest_ts_ms", "||k", "|5|"]
MALFORMED_LINES = [
    "",
    " ",
    "17",
    "null",
    "[1, 2]",
    '"text"',
    "worker 60 is listening\r",
    "{}",
    '{"a": 1} x',
    '{"a": 1}{}',
]
MALFORMED_LINES += [
    '{"a": 1},{"": "|"}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": -}',
    "{1: 2}",
]
MALFORMED_LINES += [
    '{"a": 1,}',
    '{"user_id": "rider-42',
    '{"a": "x\ty"}',
    '[{"a": 1}]',
    '{"a": 1}]',
    ' {"a": 1}\r',
]


def format_timestamp(epoch_ms):
    return (
        to_datetime(epoch_ms).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def event(record_id, event_ms, **fields):
    """Build a valid event. The ingest time defaults to ``record_id``, so events arrive in ID order."""
    defaults = {
        "record_id": record_id,
        "timestamp": format_timestamp(event_ms),
        "service_name": "billing",
        "level": "INFO",
    }
    defaults |= {
        "correlation_id": f"r{record_id}",
        "message": "ok",
        "status_code": 0,
        "latency_ms": 0.0,
        "region": "",
    }
    defaults |= {
        "endpoint": "",
        "user_id": "",
        "host": "node-1",
        "collector": "tailer",
        "ingest_ts_ms": record_id,
    }
    return defaults | {"extra": {}} | fields


def to_arrow(rows, schema):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def frame(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(rows, schema), to_ddl(schema))


def write_tables(folder, **tables):
    """Write every table in the dataset as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist(
        maps_as_pydicts="strict"
    )


class EdgeCaseGenerator(random.Random):
    """Seeded generator of reproducible edge-case rows for every table."""

    def rarely(self, edge_values, default, probability=0.06):
        return self.choice(edge_values) if self.random() < probability else default

    def shuffled_ids(self, count):
        return self.sample(range(count), count)

    def log_fields(self):
        context = {
            "trip_id": f"t{self.randrange(150)}",
            "payment_id": f"t{self.randrange(150)}",
            "_private": "x",
        }
        context |= {
            "downstream": self.choice([*SERVICES, ""]),
            "level": "high",
            "note": None,
        }
        context |= {
            key: self.choice(["3", "-2.5", "+4", "n/a", "", "1e999", "7" * 12])
            for key in ("amount", "radius_km")
        }
        return {
            "service_name": self.choice(SERVICES),
            "level": self.choice(
                ["INFO", "INFO", "DEBUG", "WARN", "WARNING", "ERROR", "ERROR"]
            ),
            "correlation_id": self.choice(CORRELATION_IDS),
            "message": self.choice(MESSAGES),
            "status_code": self.choice(
                [0, 0, 0, 0, -1, 199, 200, 302, 404, 499, 503, 599, 600]
            ),
            "latency_ms": self.rarely(NON_FINITE_VALUES, self.choice(LATENCIES), 0.02),
            "region": self.choice(["", "north-1", "North-1", "south-1", "lab-1"]),
            "endpoint": self.choice(["", "/book", "/pay"]),
            "user_id": self.choice(["", "rider-**", "rider-42", "rider-٤٢"]),
            "host": self.choice(["", "node-1", "node-1", "nöde 2/%"]),
            "extra": {
                key: value for key, value in context.items() if self.random() < 0.12
            },
        }

    def log_events(self):
        rows, now = [], MIDNIGHT_MS - 6 * MINUTE
        for record_id in self.shuffled_ids(320):
            now += self.choice([0, 0, 0, 5 * SECOND, 10 * SECOND])
            skew = self.choice(
                [
                    0,
                    0,
                    0,
                    1,
                    -1,
                    -5 * SECOND,
                    -20 * SECOND,
                    -35 * SECOND,
                    -95 * SECOND,
                    -6 * MINUTE,
                ]
            )
            row = event(
                record_id,
                now + skew,
                ingest_ts_ms=now + self.rarely([1], 0),
                **self.log_fields(),
            )
            row["timestamp"] = self.rarely(
                BAD_TIMESTAMPS + OLD_TIMESTAMPS, row["timestamp"], 0.15
            )
            row["level"] = self.rarely(
                ["error", "Debug", " INFO ", "critical", "FATAL ", "TRACE", ""],
                row["level"],
            )
            row |= {
                key: self.rarely([""], row[key], 0.03)
                for key in ("correlation_id", "service_name")
            }
            if rows and self.random() < 0.1:
                duplicate_overrides = {
                    "message": {"Aa": "BB"}.get(
                        rows[-1]["message"], rows[-1]["message"]
                    ),
                    "host": row["host"],
                }
                row = (
                    rows[-1]
                    | duplicate_overrides
                    | {"record_id": record_id, "ingest_ts_ms": now}
                )
            rows.append(row)
        rows[-20] |= {"timestamp": "2026-03-11T00:00:00Z", "level": "INFO"}
        return self.sample(rows, len(rows))

    def topic_records(self):
        malformed_payloads = [
            None,
            b"",
            b"\x0a\x05a",
            b"\x12\x01\xff",
            b"\x00",
            b"\x30" + b"\x80" * 11,
        ]
        trailing_fields = [
            by_hand.encode_wire_field(100, 1),
            by_hand.encode_wire_field(3, "ERROR"),
            by_hand.encode_wire_field(2, 7),
        ]
        trailing_fields += [
            by_hand.encode_wire_field(14, {"k": "old"})
            + by_hand.encode_wire_field(14, b"\x0a\x01k\x18\x01")
        ]
        return [
            {
                "record_offset": row["record_id"],
                "partition_no": self.rarely([3, 4], len(row["correlation_id"]) % 3),
                "append_ms": row["ingest_ts_ms"],
                "record_key": self.rarely([None], row["correlation_id"].encode()),
                "payload": self.rarely(
                    malformed_payloads,
                    by_hand.encode(row) + self.rarely(trailing_fields, b""),
                ),
            }
            for row in self.log_events()
        ]

    def json_record(self, row):
        members = [
            f'"{key}": {json.dumps(row[key])}'
            for key in by_hand.TEXT_KEYS
            if self.random() > 0.03
        ]
        members += [
            f'"{self.choice(JSON_KEYS)}" : {self.choice(JSON_VALUES)}'
            for _ in range(self.randrange(5))
        ]
        return "{" + ", ".join(members) + "}"

    def log_lines(self):
        lines = [self.json_record(row) for row in self.log_events()] + MALFORMED_LINES
        lines += [
            '{"a":"' + "é" * 16_380 + padding + '"}' for padding in ("", "x")
        ] + lines[:5]
        return [
            {
                "line_id": line_id,
                "host": self.choice(["", "node-1", "007", "nöde 2/%+"]),
                "file_name": self.rarely(
                    ["a.log.1", "a.LOG", "log", "_a.log", ".log"], "billing.log"
                ),
                "read_ms": MIDNIGHT_MS + line_id,
                "line": line,
            }
            for line_id, line in enumerate(lines)
        ]

    def shipper_batches(self):
        records = [
            self.rarely(JSON_VALUES, self.json_record(row)) for row in self.log_events()
        ]
        bodies = [
            f"[{' , '.join(self.sample(records, self.randrange(9)))}]"
            for _ in range(60)
        ]
        bodies += [
            *records[:8],
            *MALFORMED_LINES,
            None,
            "[]",
            "[{}] x",
            "[{}],[{}]",
            "{},{}",
            '[{"a": 1}',
            bodies[0],
        ]
        return [
            {
                "batch_id": batch_id,
                "shipper": self.choice("aaab"),
                "received_ms": self.randrange(9),
                "body": body,
            }
            for batch_id, body in zip(self.shuffled_ids(len(bodies)), bodies)
        ]

    def stored_logs(self):
        base_times_ms = [
            MIDNIGHT_MS - 2 * DAY - 90 * MINUTE,
            MIDNIGHT_MS - 30 * HOUR,
            MIDNIGHT_MS - DAY,
            MIDNIGHT_MS - 6 * HOUR,
        ]
        rows = []
        for _ in range(700):
            event_ms = self.choice(base_times_ms) + self.choice(
                [0, 0, -1, 1, 59_999, -HOUR, HOUR, self.randrange(HOUR)]
            )
            event_ms = self.rarely([0, -1], event_ms, 0.01)
            row = self.log_fields() | {
                "timestamp": format_timestamp(event_ms),
                "event_time_ms": event_ms,
            }
            row["status_class"] = (
                f"{row['status_code'] // 100}xx"
                if 200 <= row["status_code"] < 600
                else "none"
            )
            row["processing_ts_ms"] = self.rarely(
                [0], event_ms + self.choice([-3, 0, 40, 5000, 5001])
            )
            rows.append(
                row
                | {
                    key: self.rarely([None], row[key])
                    for key in ("message", "endpoint", "user_id", "host")
                }
            )
        return rows

    def archive_rows(self, logs):
        extra_json_edge_cases = [
            "",
            "[]",
            '{"trip_id": 7, "downstream": 1}',
            '{"trip_id": "t1"',
            r'{"trip\u005fid": "t1"}',
            "null",
        ]
        rows = [
            log
            | {
                "extra_json": self.rarely(
                    extra_json_edge_cases,
                    json.dumps(log["extra"]) if log["extra"] else None,
                )
            }
            for log in logs
        ]
        return (
            rows
            + rows[:20]
            + [
                row | {"processing_ts_ms": row["processing_ts_ms"] + 9}
                for row in rows[10:30]
            ]
        )

    def metric_writes(self):
        rows = []
        for service, first_ms in [
            ("a", MIDNIGHT_MS - HOUR),
            ("A", MIDNIGHT_MS - HOUR),
            ("old", MIDNIGHT_MS - 7 * DAY - HOUR),
        ]:
            for minute in range(72):
                if minute % 24 in (20, 21, 22) or (service == "A" and 30 < minute < 45):
                    continue
                for window_type in self.choices(
                    ["tumbling_1m", "sliding_1m_10s", "other"], [6, 3, 1], k=3
                ):
                    start = (
                        first_ms
                        + minute * MINUTE
                        + (
                            10 * SECOND * self.randrange(6)
                            if "sliding" in window_type
                            else 0
                        )
                    )
                    metrics = {
                        "count": self.choice([0, 5, 50, 60]),
                        "error_count": 1,
                        "warn_count": 2,
                    }
                    metrics["error_rate"] = self.rarely(
                        [0.02, 0.00125, *NON_FINITE_VALUES],
                        self.choice([0.03125, 0.5]),
                        0.12,
                    )
                    metrics["avg_latency_ms"] = self.rarely(
                        [*NON_FINITE_VALUES, 0.35], self.choice(LATENCIES)
                    )
                    metrics["max_latency_ms"] = self.rarely(
                        NON_FINITE_VALUES, 500.0, 0.01
                    )
                    row = {
                        name: self.rarely([None], value, 0.03)
                        for name, value in metrics.items()
                    }
                    row |= {
                        "window_start": to_datetime(start),
                        "window_end": to_datetime(start + MINUTE),
                    }
                    row["written_ms"] = min(
                        start + self.choice([-1, 60_000, 65_000, 240_000]),
                        MIDNIGHT_MS + 12 * MINUTE,
                    )
                    rows.append(
                        row | {"service_name": service, "window_type": window_type}
                    )
        return [
            row | {"write_id": write_id}
            for write_id, row in zip(self.shuffled_ids(len(rows)), rows)
        ]

    def health_polls(self):
        rows = []
        for poll_id in self.shuffled_ids(150):
            step = self.randrange(60)
            total = self.rarely([0, 2**53 + 1], 10_000 + 37 * step)
            committed = self.rarely(
                [None, -1001, total + 5],
                total - self.choice([0, 1000, 1001, 1001, 3000]),
            )
            offsets = [
                {
                    "partition_no": 0,
                    "end_offset": self.rarely([None], total),
                    "committed_offset": committed,
                }
            ]
            stages = [
                {"stage": "source", "read_records": self.rarely([None], total)},
                None,
            ]
            row = {
                "poll_id": poll_id,
                "deployment": self.choice("aaabc"),
                "sample_ms": MIDNIGHT_MS + 4000 * (step - 30),
            }
            rows.append(
                row
                | {
                    "offsets": self.rarely([None, []], offsets, 0.15),
                    "stages": self.rarely([None, []], stages, 0.15),
                }
            )
        return [*rows, {"poll_id": 999, "deployment": "down", "sample_ms": MIDNIGHT_MS}]

    def load_requests(self):
        rows = []
        for request_id in self.shuffled_ids(200):
            sent_ms = 500 * self.randrange(-6, 40) + self.rarely([1, -1], 0, 0.3)
            row = {
                "request_id": request_id,
                "run_id": self.choice([1, 1, 1, 1, 2, 3]),
                "sent_ms": sent_ms,
            }
            row["completed_ms"] = self.rarely(
                [None, sent_ms - 700], sent_ms + 500 * self.randrange(9), 0.15
            )
            row["status_code"] = self.choice([None, -1, 0, 101, 200, 200, 999])
            rows.append(
                row
                | {
                    "latency_ms": self.rarely(
                        [None, math.nan], self.choice([0.25, 0.35, 10.05, 20.0, 31.26])
                    )
                }
            )
        return [*rows, {"request_id": 999, "run_id": 4, "sent_ms": 0}]

    def bench_samples(self):
        return [
            {
                "sample_id": sample_id,
                "bench_id": self.randrange(12),
                "sample_ms": self.randrange(4),
                "phase": self.choice(["ramp", "ramp", "burst", "Ramp"]),
                "target_rps": self.choice([None, 500.0, 500.0, 1000.0]),
                "ingest_rate": self.choice([None, 0.0, -8.0, 100.0, 200.0]),
                "processing_rate": self.rarely(
                    NON_FINITE_VALUES, self.choice([None, 0.0, 16.0])
                ),
                "consumer_lag": self.choice([None, None, 0, 10, 60, 61]),
                "processing_lag_ms": self.choice([None, 0, -3, -2, 2, 3, 4]),
            }
            for sample_id in self.shuffled_ids(120)
        ]

    def tables(self):
        logs = self.stored_logs()
        docs_by_id = {
            by_hand.doc_id(log): log
            for log in logs[15:]
            if log["event_time_ms"] > MIDNIGHT_MS - 2 * DAY
        }
        lookup_keys = [None, "hot", "hot", "-", " ", "R1", "r2", "r3 ", "🚕", "unknown"]
        return {
            "log_lines": self.log_lines(),
            "shipper_batches": self.shipper_batches(),
            "topic_records": self.topic_records(),
            "log_events": self.log_events(),
            "log_archive": self.archive_rows(logs[:-15]),
            "search_docs": [
                log | {"doc_id": doc_id, "extra": log["extra"] or None}
                for doc_id, log in docs_by_id.items()
            ],
            "trace_lookups": [
                {"lookup_id": n, "asked_ms": n, "correlation_id": key}
                for n, key in enumerate(lookup_keys)
            ],
            "metric_writes": self.metric_writes(),
            "health_polls": self.health_polls(),
            "load_requests": self.load_requests(),
            "bench_samples": self.bench_samples(),
            "region_sites": [
                {"region": "north-1", "area": "North", "datacenter": "hall-1"},
                {"region": "south-1"},
            ],
        }
