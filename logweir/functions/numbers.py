"""Exact integer arithmetic and strict number parsing."""

from __future__ import annotations

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite. Null input returns null."""
    return f"(abs({number}) < double('Infinity'))"


def is_measured_latency(latency: str) -> str:
    """Check that a latency is positive and finite. Logs without a measurement use 0."""
    return f"({latency} > 0 AND {latency} < double('Infinity'))"


def floor_to(number: str, step: int) -> str:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return f"({number} - pmod({number}, {step}))"


def ceil_to(number: str, step: int) -> str:
    """Round the integer ``number`` up to a multiple of ``step``."""
    return f"({number} + pmod(-({number}), {step}))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Divide an integer by a positive integer using exact arithmetic, rounding half to even."""
    numerator = f"abs(bigint({dividend}))"
    denominator = f"bigint({divisor})"
    half_up = f"(2 * {numerator} + {denominator}) div (2 * {denominator})"
    tie_above_even = f"(2 * {numerator}) % (4 * {denominator}) = {denominator}"
    return f"(if({dividend} < 0, -1, 1) * ({half_up} - int({tie_above_even})))"


def integer_text_or_null(text: str) -> str:
    """Return ``text`` if it consists of ASCII digits with an optional sign, otherwise null."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN {text} END"


def parse_decimal(text: str) -> str:
    """Strictly parse ``text`` as a double, or return null. A plain cast would also accept 'NaN' or '1d'."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL}' THEN try_cast({text} AS double) END"
