"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pyarrow.parquet as pq
import pytest
import xxhash

from logweir.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)


def compute_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_dist):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if (x ^ y).bit_count() <= max_dist
    ]


def assert_groups(rows, texts):
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in texts.items()}
    groups = find_connected_components(
        texts, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert sorted(map(tuple, rows)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(texts)
    ]


def test_recorded_corpus_matches_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert_groups(
        queries.simhash_groups(spark, data_dir).collect(),
        dict(zip(docs["doc_id"], docs["text"])),
    )


def test_edge_case_texts_and_large_group_without_broadcast_joins(spark, tiny_limits):
    base = prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "two\nwords",
        prose(2, 40_000),
        *[base] * 50,
        *(f"{base} {n}" for n in range(60)),
    ]
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(create_texts_df(spark, texts), "doc", "fingerprint")
    )
    assert_groups(
        groups.withColumn("fingerprint", simhash.as_hex("fingerprint")).collect(),
        dict(enumerate(texts)),
    )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 512), (3, 40), (1, 16), (0, 1), (5, 512)]
)
def test_splitting_oversized_shards_preserves_connected_components(
    spark, distance, shard_size
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    while len(fingerprints) < 500:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)[:: max(len(fingerprints) // 20, 1)])
            ^ flip_mask
        )
    signed = {value - (value >> 63 << 64): value for value in fingerprints}
    edges = simhash.find_spanning_edges(
        table(spark, zip(signed), "fingerprint long"), distance, shard_size
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_finds_isolated_pair_after_four_shard_splits(spark):
    rng, base = random.Random(0), 0x0123456789ABCDEF
    near_duplicate = base ^ (1 << 0 | 1 << 26 | 1 << 36)
    # These share the pair's shard through three splits. The fourth split masks all five bytes where the pair matches.
    collisions = {base ^ rng.getrandbits(64) & ~0xFFFFFF8000FFF000 for _ in range(600)}
    values = [
        base,
        near_duplicate,
        *(value for value in collisions if (value ^ base).bit_count() > 6),
    ]
    groups = find_connected_components(
        values,
        simhash.find_spanning_edges(
            table(spark, zip(values), "fingerprint long")
        ).collect(),
    )
    assert len(values) > 512 and groups[base] == {base, near_duplicate}
    assert groups == find_connected_components(
        values, find_near_duplicate_pairs(dict(zip(values, values)), 3)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (None, "x y z"),
    ]
    rows += [(7, None), (8, ""), (7, "k l")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "doc", "version", "copy"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row[:3] for row in deduped_df.collect()), key=str) == [
        (2, "A  b c", "mine"),
        (7, "k l", "mine"),
        (7, None, "mine"),
        (None, "x y z", "mine"),
    ]


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(create_texts_df(spark, [])).isEmpty()
