"""Connected components and shortest paths over edge tables, each in a logarithmic number of iterations."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logweir.functions.sql import exprs
from logweir.operators.joins import lookup_join
from logweir.session import materialize, task_count

# Number of Arrow batches a task processes at a time: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_PATHS_PER_BLOCK = 64

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node by the undirected edges ``(a, b)``.

    ``component`` is a representative node of the component. Each iteration contracts every node into the
    lowest-hash node that any task can reach from it within its local edges. That includes all its
    neighbours, so an iteration removes at least a constant fraction of the nodes regardless of their ids,
    and contracts a star into one node instead of pairing its leaves. Labels are then propagated
    backwards from the last iteration to the first. See Bögeholz, Brand and Todor, "In-database
    connected component analysis" (ICDE 2020).
    """
    mappings: list[DataFrame] = []
    # Range partitioning co-locates a node's edges but still splits a high-degree node's across partitions.
    edges = materialize(edges.filter("a != b").repartitionByRange("a", "b"))
    while not mappings or not edges.isEmpty():
        mapping = materialize(_min_rank_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("target", "final"), "target")
        labels = materialize(joined.selectExpr("node", "nvl(final, target) AS target"))
    return labels.withColumnRenamed("target", "component")


def _min_rank_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked.mapInArrow(
        _local_merge_candidates,
        ranked.selectExpr("a AS node", "b AS target", "rank_b AS rank").schema,
    )
    return candidates.groupBy("node").agg(
        *exprs("min(struct(rank, target)).target AS target")
    )


def _local_merge_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-rank node connected to it within each bounded chunk of edges."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate([chunk["rank_a"], chunk["rank_b"]])
        rank_order = np.argsort(ranks)
        targets = rank_order[
            min_component_labels(
                *np.split(np.argsort(rank_order)[node_indices], 2), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "target": nodes.take(targets),
                "rank": ranks[targets],
            }
        )


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with its component's minimum index, given edges ``(left, right)``."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    remaining_edges = edges.filter("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` for all pairs of distinct nodes connected by a directed path.

    A shortest path longer than n hops has a prefix of exactly n, so extending only those paths with
    the known paths doubles the covered length in each iteration. The ``(source, target)`` edges may contain cycles.
    """
    paths = materialize(
        edges.filter("source != target")
        .selectExpr("source", "target", "1 AS hops")
        .distinct()
    )
    depth = 1
    while not (frontier := paths.filter(f"hops = {depth}")).isEmpty():
        extended = _extend_paths(frontier, paths).selectExpr(
            "source", "target", f"hops + {depth} AS hops"
        )
        paths = materialize(
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(*exprs("min(hops) AS hops"))
        )
        depth *= 2
    return paths


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join ``prefixes`` to ``suffixes``, returning each combined path's endpoints and the suffix's ``hops``.

    To handle skew, the paths into a node are salted into blocks of bounded size and its outgoing paths replicated per block.
    """
    block_count_expr = f"ceil(count(*) / {_PATHS_PER_BLOCK}) AS blocks"
    block_counts = materialize(
        prefixes.groupBy(*exprs("target AS via")).agg(*exprs(block_count_expr))
    )
    incoming = lookup_join(
        prefixes.selectExpr("source", "target AS via"), block_counts, "via", "inner"
    )
    outgoing = lookup_join(
        suffixes.withColumnRenamed("source", "via"), block_counts, "via", "inner"
    )
    salted = incoming.selectExpr(
        "source", "via", "pmod(xxhash64(source), blocks) AS block"
    )
    replicated = outgoing.selectExpr(
        "via", "target", "hops", "explode(sequence(0, blocks - 1)) AS block"
    )
    # Repartition explicitly: AQE would choose the partition count from the input size, but the output is far larger.
    repartitioned = salted.repartition(
        task_count(prefixes.sparkSession), "via", "block"
    )
    return (
        repartitioned.hint("merge")
        .join(replicated, ["via", "block"])
        .filter("source != target")
    )
