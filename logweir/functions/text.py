"""Masking, hashing and tokenization of log text."""

from __future__ import annotations


def mask_digits(text: str) -> str:
    """Replace each digit 0-9 with '*', hiding an id's value while preserving its format."""
    return f"translate({text}, '0123456789', '**********')"


def has_digit(text: str) -> str:
    """Check whether ``text`` contains a digit 0-9. Null input returns null."""
    return f"({text} RLIKE '[0-9]')"


def search_tokens(text: str) -> str:
    """Lowercase ``text`` and tokenize it into runs of Unicode letters and numbers."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]+', 0)"


def message_hash(text: str) -> str:
    """Return the absolute value of the JVM's 32-bit string hash, used as part of a search document's id.

    ``Integer.MIN_VALUE`` has no positive counterpart and overflows back to itself.
    """
    signed_hash = (
        f"bigint(java_method('java.util.Objects', 'hashCode', coalesce({text}, '')))"
    )
    return f"((abs({signed_hash}) + {2**31}) % {2**32} - {2**31})"
