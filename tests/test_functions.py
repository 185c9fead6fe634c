"""Test scalar expressions on edge cases where subtle errors could go unnoticed."""

import json
import random
from fractions import Fraction

import pytest

from logweir.functions import loose_json
from logweir.functions.numbers import ceil_to, divide_half_even, floor_to, parse_decimal
from logweir.functions.sql import quoted
from logweir.functions.text import mask_digits, message_hash, search_tokens
from logweir.functions.times import (
    format_instant,
    parse_instant,
    to_epoch_ms,
    utc_day,
    utc_hour,
)
from logweir.operators.records import collect_records
from tests import by_hand
from tests.odd_tables import (
    BAD_TIMESTAMPS,
    JSON_KEYS,
    JSON_VALUES,
    EdgeCaseGenerator,
    frame,
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression for each input value, supplied as column ``v``."""
    return [
        row[0]
        for row in frame(spark, [{"v": v} for v in values], {"v": data_type})
        .selectExpr(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_instant_accepts_only_valid_timestamps(spark):
    valid_cases = {
        "2026-07-14T06:33:28.370999999Z": 1784010808370,
        "2026-07-14T06:33:28Z": 1784010808000,
        "2026-07-14T08:33:28+02:00": 1784010808000,
        "1970-01-01T00:00:00-18:00": 64_800_000,
        "1969-12-31T23:59:59.9999Z": -1,
        "2024-02-29T00:00:00Z": to_epoch_ms("2024-02-29"),
    }
    invalid_inputs = [
        *BAD_TIMESTAMPS,
        None,
        " 2026-07-14T06:33:28Z",
        "2026-07-14T06:33:28.Z",
        "٢٠٢٦-07-14T06:33:28Z",
    ]
    assert_expression_results(
        spark, parse_instant("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_formatted_in_utc(spark):
    labels_expr = f"array({format_instant('v')}, {utc_day('v')}, {utc_hour('v')})"
    cases = {
        -1: ["1969-12-31T23:59:59.999000Z", "1969-12-31", "1969-12-31--23"],
        to_epoch_ms("2025-03-09T02:30Z"): [
            "2025-03-09T02:30:00Z",
            "2025-03-09",
            "2025-03-09--02",
        ],
        to_epoch_ms("2025-03-11T01:00:00.007+01:00"): [
            "2025-03-11T00:00:00.007000Z",
            "2025-03-11",
            "2025-03-11--00",
        ],
    }
    assert_expression_results(spark, labels_expr, cases, "bigint")


def test_floor_to_and_ceil_to_handle_negative_values(spark):
    cases = {-11: [-20, -10], -10: [-10, -10], 0: [0, 0], 1: [0, 10]}
    assert_expression_results(
        spark, f"array({floor_to('v', 10)}, {ceil_to('v', 10)})", cases, "bigint"
    )


@pytest.mark.parametrize("divisor", [1, 2, 3, 4, 100])
def test_integer_division_rounds_half_to_even(spark, divisor):
    dividends = [*range(-260, 260), 2**55 + 1]
    assert_expression_results(
        spark,
        divide_half_even("v", str(divisor)),
        {v: round(Fraction(v, divisor)) for v in dividends},
        "bigint",
    )


def test_parse_decimal_requires_full_match(spark):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1d", " 1", "1\n", "0x10", "1,5", None]
    )
    assert_expression_results(
        spark,
        parse_decimal("v"),
        {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1e3": 1000.0} | invalid_cases,
    )


def test_message_hash_matches_java_hash_code(spark):
    cases = {
        None: 0,
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "é😀": 1996812,
        "polygenelubricants": -(2**31),
    }
    assert_expression_results(
        spark, message_hash("v"), cases | {"call aborted, upstream fault": 1163765790}
    )


def test_stored_doc_ids_match_derived_ids(spark, data_dir):
    doc_id_expr = f"concat_ws(':', correlation_id, service_name, event_time_ms, {message_hash('message')})"
    assert (
        spark.read.parquet(f"{data_dir}/search_docs.parquet")
        .filter(f"doc_id != {doc_id_expr}")
        .isEmpty()
    )


def test_only_ascii_digits_are_masked(spark):
    assert_expression_results(
        spark, mask_digits("v"), {"rider-٤٢-42": "rider-٤٢-**", "": "", None: None}
    )


def test_search_tokens_split_on_non_alphanumeric_characters(spark):
    assert_expression_results(
        spark,
        search_tokens("v"),
        {"UPSTREAM/Time_out: 5xx 🚕 Süd": ["upstream", "time", "out", "5xx", "süd"]},
    )


def test_quoted_text_round_trips_as_sql_literal(spark):
    text = "it's \\ ${spark.app.name} \\u0041 \n 🚕"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text


def generate_mutated_json(count):
    """Yield synthetic JSON strings, most of them mutated by one random edit."""
    rng = random.Random(7)
    for _ in range(count):
        members = [
            f'"{rng.choice(JSON_KEYS)}":{rng.choice(JSON_VALUES)}'
            for _ in range(rng.randrange(4))
        ]
        text = "{" + ",".join(members) + "}"
        text = f"[{text},{rng.choice(JSON_VALUES)}]" if rng.random() < 0.3 else text
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", "", *'"\\|{}[],:1- .et']) + text[
            pos + rng.randrange(2) :
        ]


def test_parse_object_matches_strict_json_parser(spark):
    texts = list(generate_mutated_json(4000))
    parsed = evaluate(
        spark,
        loose_json.get_extra_members(loose_json.parse_object("v"), ["date"]),
        texts,
    )
    for text, members in zip(texts, parsed):
        record = by_hand.load_object(text)
        expected = record and {
            k: by_hand.to_text(v)
            for k, v in record.items()
            if k != "date" and v is not None
        }
        assert members == expected, text


def test_parse_members_matches_full_parser(spark):
    rng = random.Random(11)
    words = [
        "amount",
        "amount",
        "log",
        "xamount",
        "",
        ":",
        ",",
        "true",
        "|5|",
        "{",
        "a\tb",
    ]
    flat_members = [
        ",".join('"{}":"{}"'.format(*rng.choices(words, k=2)) for _ in range(n % 4))
        for n in range(1000)
    ]
    texts = [
        *generate_mutated_json(1000),
        *(
            f"{{{members}}}{rng.choice(['', '', '', ' ', 'x'])}"
            for members in flat_members
        ),
    ]
    member_expr = loose_json.get_member(
        loose_json.parse_members("v", ["amount", "log"]), "amount"
    )
    value_expr = f"transform(array({member_expr}), a -> {loose_json.as_text('a')})"
    for text, (amount,) in zip(texts, evaluate(spark, value_expr, texts)):
        assert amount == by_hand.to_text(
            (by_hand.load_object(text) or {}).get("amount")
        ), text


def test_parse_elements_matches_strict_json_parser(spark):
    texts = list(generate_mutated_json(4000))
    object_flags_expr = f"transform({loose_json.parse_elements('v')}, e -> {loose_json.as_object('e')} IS NOT NULL)"
    for text, flags in zip(texts, evaluate(spark, object_flags_expr, texts)):
        elements = by_hand.load_elements(text)
        assert flags == (
            elements and [isinstance(element, dict) for element in elements]
        ), text


def test_long_line_is_parsed_without_truncation(spark):
    record = {
        "dump": 'block "ok" \\ 7; ' * 50_000,
        **{f"key{number}": "text" for number in range(20_000)},
    }
    members_expr = loose_json.get_extra_members(loose_json.parse_object("v"), ["date"])
    assert evaluate(spark, members_expr, [json.dumps(record)]) == [record]


def test_collect_records_preserves_passthrough_fields_and_types(spark):
    lines = [
        row["line"]
        for row in EdgeCaseGenerator(2).log_lines()
        if len(row["line"]) < 1000
    ]
    lines = [line for line in lines if by_hand.load_object(line) is not None]
    lines_df = frame(
        spark,
        [{"host": "|node}", "line": line} for line in lines],
        {"host": "string", "line": "string"},
    )
    for line, collected in zip(lines, collect_records(lines_df).collect(), strict=True):
        expected = by_hand.load_object(line) | {"host": "|node}", "collector": "tailer"}
        if (user_id := expected.pop("user_id", None)) is not None:
            expected["user_id"] = by_hand.masked(by_hand.to_text(user_id))
        actual = {
            key: by_hand.compact(value)
            for key, value in by_hand.load_object(collected.value).items()
        }
        assert actual == {
            key: by_hand.compact(value) for key, value in expected.items()
        }
