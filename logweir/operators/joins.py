"""Join strategies for skewed data, where a few hot keys account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.sql import exprs
from logweir.session import coalesce_for_sketches

BROADCAST_BYTES_SETTING = "spark.logweir.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_HASH_ENTRY_BYTES = 40
_HOT_KEY_FRACTION = 0.001
_STREAM_SALT_BUCKETS = 64
_BLOOM_FILTER_WORDS = 2**21


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan ``lookup`` to estimate its size and return whether it is small enough to broadcast."""
    max_bytes = int(
        lookup.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    row_bytes = " + ".join(
        _column_size_expr(f"`{name}`", dtype) for name, dtype in lookup.dtypes
    )
    return (
        lookup.selectExpr(f"nvl(sum({_HASH_ENTRY_BYTES}L + {row_bytes}), 0)").first()[0]
        <= max_bytes
    )


def _column_size_expr(column: str, dtype: str) -> str:
    if dtype.startswith(("array", "map", "struct")):
        return _column_size_expr(f"to_json({column})", "string")
    return (
        f"8 + nvl(octet_length({column}), 0)" if dtype in ("string", "binary") else "8"
    )


def bloom_prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``filter_keys``, plus some false positives, without shuffling ``rows``.

    Uses a blocked Bloom filter in which each key sets four bits of one 64-bit word. The filter table has a capped
    word count, so it can be broadcast for any number of keys; ten million keys give a 1% false positive rate.
    """
    word_index = f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * i}))" for i in range(4)
    )
    bloom_filter = filter_keys.groupBy(*exprs(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND ~_bits & ({bit_mask}) = 0"),
        "left_semi",
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, avoiding skew from hot keys.

    The lookup is broadcast if its measured size allows; otherwise ``hot_key_join`` is used. Hot keys
    cannot be detected in a stream, so streaming rows use a salted join against a large lookup instead.
    Both inputs are evaluated several times, so materialize any that is expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if rows.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(
            f"Both sides of the join must have the same types in {', '.join(keys)}."
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return (_salted_join if rows.isStreaming else hot_key_join)(rows, lookup, keys, how)


def hot_key_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join for hot keys (at most 1,000 lookup rows) and a shuffle join for the rest.

    AQE skew join handling cannot replace this when the lookup is an aggregate on the join key: it
    only splits joins that directly follow a shuffle on both sides.
    """
    key_hash = F.xxhash64(*keys)
    frequent_keys = coalesce_for_sketches(rows.select(key_hash.alias("key"))).freqItems(
        ["key"], _HOT_KEY_FRACTION
    )
    is_hot = key_hash.isin(frequent_keys.first()[0])
    hot_joined = rows.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), keys, how)
    return hot_joined.unionByName(rows.filter(~is_hot).join(lookup, keys, how))


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salted = rows.selectExpr(
        "*", f"pmod(hash(to_json(struct(*))), {_STREAM_SALT_BUCKETS}) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def merge_counts(keys: Sequence[str], *counts: DataFrame) -> DataFrame:
    """Sum the non-key columns of several tables by ``keys`` into one table, with 0 where a table has no row.

    A single aggregation over their union replaces one full outer join per table.
    """
    combined = counts[0]
    for df in counts[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    sum_exprs = [
        f"nvl(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*exprs(*sum_exprs))
