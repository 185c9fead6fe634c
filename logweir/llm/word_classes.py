"""Exchange clustering: find word classes that maximize corpus likelihood under a class bigram model.

The clustered items are integer IDs called *units*. Unit 0 is the end-of-text marker and the only member of class 0.
Each task reassigns the units in its partition sequentially, and the results are merged before the next pass. See Kneser
and Ney (Eurospeech 1993), and Uszkoreit and Brants (ACL 2008) for the distributed algorithm.

Vocabularies too large to index and broadcast use ``CONTEXTS_SCHEMA`` rows, which need only the class bigram counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.words import sizes_to_offsets, from_binary, mix64, to_binary
from logweir.session import materialize

# Neighbour counts per unit. Neighbour 2u means unit u follows this unit, and 2u + 1 means unit u precedes it.
NEIGHBOURS_SCHEMA = "unit int, salt int, neighbours binary, counts binary"
# Classes adjacent to a subset of a word's occurrences, encoded like neighbours. The word itself is an extra class.
CONTEXTS_SCHEMA = "word binary, beside binary"
CLASS_BIGRAMS_SCHEMA = "cell long, n double"

_SEQUENCES_PER_BATCH = 8


def _neighbour_dtype(n_units: int) -> np.dtype:
    return np.min_scalar_type(2 * n_units)


def count_neighbours(
    sequences: Iterable[np.ndarray], n_units: int, salt: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``NEIGHBOURS_SCHEMA`` rows. Each unit sequence must hold complete texts with their end markers."""
    for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
        units = np.concatenate(sequence_batch).astype(
            np.min_scalar_type(2 * n_units**2)
        )
        for side, shift in enumerate((-1, 1)):
            pair_keys, counts = np.unique(
                (units * n_units + np.roll(units, shift)) * 2 + side, return_counts=True
            )
            unique_units, starts = np.unique(
                pair_keys // (2 * n_units), return_index=True
            )
            yield _pack_neighbours(
                unique_units,
                salt,
                pair_keys % (2 * n_units),
                counts,
                np.append(starts, len(pair_keys)),
                n_units,
            )


def _pack_neighbours(
    units: np.ndarray,
    salt: int,
    neighbours: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    n_units: int,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "unit": units.astype(np.int32),
            "salt": np.full(len(units), salt, np.int32),
            "neighbours": to_binary(
                neighbours.astype(_neighbour_dtype(n_units)), offsets
            ),
            "counts": to_binary(counts, offsets),
        }
    )


def _unpack_neighbours(
    batches: Iterable[pa.RecordBatch], n_units: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        neighbours, offsets = from_binary(
            batch["neighbours"], _neighbour_dtype(n_units)
        )
        counts, _ = from_binary(batch["counts"], np.int64)
        for unit, start, stop in zip(
            batch["unit"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            yield unit, neighbours[start:stop], counts[start:stop]


def merge_neighbours(
    partial_counts: DataFrame, n_units: int, salted: bool
) -> DataFrame:
    """Merge partial counts into one ``NEIGHBOURS_SCHEMA`` row per unit. If ``salted``, pre-aggregate by salt."""
    for keys in [("unit", "salt"), ("unit",)] if salted else [("unit",)]:
        sorted_counts = partial_counts.repartition(*keys).sortWithinPartitions("unit")
        partial_counts = sorted_counts.mapInArrow(
            partial(_sum_neighbours_by_unit, n_units=n_units), NEIGHBOURS_SCHEMA
        )
    return materialize(partial_counts)


def _sum_neighbours_by_unit(
    batches: Iterator[pa.RecordBatch], n_units: int
) -> Iterator[pa.RecordBatch]:
    for unit, rows in groupby(_unpack_neighbours(batches, n_units), itemgetter(0)):
        totals = np.zeros(2 * n_units, np.int64)
        for _, neighbours, counts in rows:
            totals[neighbours] += counts
        nonzero = np.flatnonzero(totals)
        yield _pack_neighbours(
            np.array([unit]),
            0,
            nonzero,
            totals[nonzero],
            np.array([0, len(nonzero)]),
            n_units,
        )


def cluster(
    neighbours: DataFrame, n_units: int, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the class assignments and class bigram counts with the best likelihood.

    Only half of the units may move in each pass. Otherwise two units in different tasks could swap classes forever.
    """
    classes = np.concatenate([[0], 1 + np.arange(n_units - 1) % (n_classes - 1)])
    pairs = _count_class_bigrams(neighbours, classes, n_classes)
    best = classes, pairs
    for pass_index in range(n_passes):
        movable = (
            mix64(np.arange(n_units) + pass_index // 2 * n_units) & 1
        ) == pass_index % 2
        movable[0] = False
        exchange = partial(
            _run_exchange_pass, classes=classes, pairs=pairs, movable=movable
        )
        moves = neighbours.mapInArrow(exchange, "unit long, class long").toArrow()
        if moves.num_rows:
            classes = classes.copy()
            classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
            pairs = _count_class_bigrams(neighbours, classes, n_classes)
            best = max(
                best,
                (classes, pairs),
                key=lambda candidate: log_likelihood(candidate[1]),
            )
    return best


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log-likelihood from the class bigram counts."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _sum_neighbours_by_class(
    neighbours: np.ndarray, counts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return a unit's successor and predecessor counts per class."""
    return (
        np.bincount(
            classes[neighbours >> 1] * 2 + (neighbours & 1), counts, 2 * n_classes
        )
        .reshape(-1, 2)
        .T
    )


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((n_classes, n_classes))
        for unit, neighbour_ids, counts in _unpack_neighbours(batches, len(classes)):
            pairs[classes[unit]] += _sum_neighbours_by_class(
                neighbour_ids, counts, classes, n_classes
            )[0]
        yield pack_bigram_counts(pairs)

    return sum_bigram_counts(
        neighbours.mapInArrow(count_partition, CLASS_BIGRAMS_SCHEMA), n_classes
    )


def pack_bigram_counts(pairs: np.ndarray) -> pa.RecordBatch:
    """Encode a task's class bigram counts as sparse ``CLASS_BIGRAMS_SCHEMA`` rows."""
    cells = np.flatnonzero(pairs)
    return pa.record_batch({"cell": cells, "n": pairs.ravel()[cells]})


def sum_bigram_counts(partial_counts: DataFrame, n_classes: int) -> np.ndarray:
    """Sum the ``CLASS_BIGRAMS_SCHEMA`` rows from all tasks into a class bigram count matrix."""
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    pairs = np.zeros((n_classes, n_classes))
    pairs.flat[cells.to_numpy()] = totals.to_numpy()
    return pairs


def _run_exchange_pass(
    batches: Iterator[pa.RecordBatch],
    classes: np.ndarray,
    pairs: np.ndarray,
    movable: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Greedily reassign each movable unit to the class with the highest likelihood gain, and yield the changes."""
    new_classes, pairs = classes.copy(), pairs.copy()
    for unit, neighbour_ids, counts in _unpack_neighbours(batches, len(classes)):
        if not movable[unit]:
            continue
        next_counts, prev_counts = _sum_neighbours_by_class(
            neighbour_ids,
            counts * (neighbour_ids >> 1 != unit),
            new_classes,
            len(pairs),
        )
        self_bigrams = counts[neighbour_ids == 2 * unit].sum()
        _update_bigram_counts(
            pairs, new_classes[unit], -next_counts, -prev_counts, -self_bigrams
        )
        new_classes[unit] = 1 + np.argmax(
            _compute_likelihood_gains(pairs, next_counts, prev_counts, self_bigrams)[1:]
        )
        _update_bigram_counts(
            pairs, new_classes[unit], next_counts, prev_counts, self_bigrams
        )
    changed = np.flatnonzero(new_classes != classes)
    yield pa.record_batch({"unit": changed, "class": new_classes[changed]})


def extract_contexts(
    sequences: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], n_classes: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``CONTEXTS_SCHEMA`` rows. Each sequence must hold complete texts with their end markers.

    A sequence is a tuple of a vocabulary, each token's index into it (-1 to skip the token), and each token's class.
    """
    for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
        occurrences, contexts = [], []
        for words, word_ids, classes in sequence_batch:
            positions = np.flatnonzero(word_ids >= 0)
            adjacent = positions[:, None] + [1, -1]
            neighbours = np.where(
                word_ids[adjacent] == word_ids[positions, None],
                n_classes,
                classes[adjacent],
            ) * 2 + [0, 1]
            occurrences.append(words.take(word_ids[positions]))
            contexts.append(neighbours.astype(_neighbour_dtype(n_classes + 1)))
        encoded = pa.concat_arrays(occurrences).dictionary_encode()
        indices = encoded.indices.to_numpy()
        packed = to_binary(
            np.concatenate(contexts)[np.argsort(indices)].ravel(),
            sizes_to_offsets(2 * np.bincount(indices)),
        )
        yield pa.record_batch({"word": encoded.dictionary, "beside": packed})


def sum_contexts(
    batches: Iterable[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Aggregate ``CONTEXTS_SCHEMA`` rows sorted by word into batches of distinct words and their neighbour counts."""
    width = 2 * (n_classes + 1)
    pending_word = pa.array([], pa.binary())
    pending_counts = np.zeros((0, width), np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [pending_word, batch["word"].cast(pa.binary())]
        ).dictionary_encode()
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()[len(pending_word) :].astype(np.int64)
        neighbour_ids, offsets = from_binary(
            batch["beside"], _neighbour_dtype(n_classes + 1)
        )
        cells = np.repeat(word_ids, np.diff(offsets)) * width + neighbour_ids
        counts = np.bincount(cells, minlength=len(words) * width).reshape(-1, width)
        counts[: len(pending_word)] += pending_counts
        yield words[:-1], counts[:-1]
        pending_word = words[-1:]
        pending_counts = counts[-1:]
    yield pending_word, pending_counts


def find_best_class(
    pairs: np.ndarray, current_class: int, context_counts: np.ndarray
) -> int:
    """Return the maximum-likelihood class for a word with these context counts, holding all other words fixed."""
    next_counts = context_counts[:-2:2]
    prev_counts = context_counts[1:-2:2]
    self_bigrams = context_counts[-2]
    pairs = pairs.copy()
    _update_bigram_counts(
        pairs, current_class, -next_counts, -prev_counts, -self_bigrams
    )
    return 1 + int(
        np.argmax(
            _compute_likelihood_gains(pairs, next_counts, prev_counts, self_bigrams)[1:]
        )
    )


def _update_bigram_counts(
    pairs: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_bigrams: int,
) -> None:
    pairs[class_id] += next_counts
    pairs[:, class_id] += prev_counts
    pairs[class_id, class_id] += self_bigrams


def _compute_likelihood_gains(
    pairs: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_bigrams: int,
) -> np.ndarray:
    """Compute the ``log_likelihood`` gain from adding a unit with these neighbour counts to each class."""
    diagonal = pairs.diagonal()
    class_totals = pairs.sum(axis=1) + prev_counts
    follows = next_counts > 0
    precedes = prev_counts > 0
    current = np.concatenate([pairs.T[follows], pairs[precedes]])
    deltas = np.concatenate([next_counts[follows], prev_counts[precedes]])
    bigram_gain = (_x_log_x(current + deltas[:, None]) - _x_log_x(current)).sum(axis=0)
    diagonal_correction = (
        _x_log_x(diagonal + next_counts + prev_counts + self_bigrams)
        - _x_log_x(diagonal + next_counts)
        - _x_log_x(diagonal + prev_counts)
    )
    unigram_gain = _x_log_x(class_totals + next_counts.sum() + self_bigrams) - _x_log_x(
        class_totals
    )
    return bigram_gain + diagonal_correction + _x_log_x(diagonal) - 2 * unigram_gain
