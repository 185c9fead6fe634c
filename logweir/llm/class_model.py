"""Score texts with a class-based bigram model (Brown et al., Computational Linguistics 1992).

``P(word | previous word) = P(class | previous class) * P(word | class)``. A text is tokenized into ASCII-lowercased
words followed by an end-of-text token. Words seen at least ``min_count`` times are assigned a class from their context.
Rarer and unseen words have too little context and fall back to the class of their suffix. Counts are always per word.

The exchange algorithm first clusters the most frequent words and the suffixes over several passes. A single distributed
exchange pass then moves each remaining (tail) word from its suffix class to its best class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logweir.functions.sql import exprs
from logweir.llm.word_classes import (
    CLASS_BIGRAMS_SCHEMA,
    CONTEXTS_SCHEMA,
    NEIGHBOURS_SCHEMA,
    find_best_class,
    cluster,
    count_neighbours,
    extract_contexts,
    merge_neighbours,
    pack_bigram_counts,
    sum_contexts,
    sum_bigram_counts,
)
from logweir.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    from_binary,
    iter_chunks,
    make_text_udf,
    to_binary,
)
from logweir.session import materialize

# Clustering unit 0 is the end-of-text token, followed by the suffix hash buckets and then the frequent words.
_SUFFIX_BUCKETS = 1024
_SUFFIX_BYTES = 3
_SUFFIX_UNIT_EXPR = f"1 + crc32(substring(word, -{_SUFFIX_BYTES})) % {_SUFFIX_BUCKETS}"
_MAX_LEXICON_WORD_LENGTH = 32
_LEXICON_ORDER = [("n", "descending"), ("word", "ascending")]
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double, marked binary, rare array<binary>"


@dataclass(frozen=True)
class ClassModelConfig:
    """Training hyperparameters and settings for distributing the work."""

    classes: int = 64
    passes: int = 8
    clustered_words: int = 8192
    """Number of most frequent words included in the exchange ``passes``. Tail words are assigned afterwards."""
    min_count: int = 10
    """Minimum count for a word to be assigned a class from its own context."""
    added_count: float = 0.5
    """Additive smoothing constant, applied to each word in a class and to one unseen word."""
    lexicon_words: int = 2_000_000
    """Lexicon size limit N. Words with a relative frequency of at least 1/N are sent to every task; others are joined."""
    tokens_per_salt: int = 1_000_000_000
    """Corpus tokens per salt bucket, used to pre-aggregate the neighbour counts of frequent words."""


@dataclass(frozen=True)
class Lexicon:
    """Frequent words in descending count order. The first ``clustered`` each have their own clustering unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def n_units(self) -> int:
        """Number of clustering units: the end-of-text token, suffix buckets and clustered words."""
        return 1 + _SUFFIX_BUCKETS + self.clustered

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words outside the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        units = ranks + 1 + _SUFFIX_BUCKETS
        uses_suffix = ranks >= self.clustered
        units[uses_suffix] = _get_suffix_units(words.filter(uses_suffix))
        return units, np.append(self.counts, 0)[ranks]


def _get_suffix_units(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 2**30).to_numpy(
        zero_copy_only=False
    )
    return 1 + np.fromiter(map(zlib.crc32, suffixes), np.int64) % _SUFFIX_BUCKETS


@dataclass(frozen=True)
class ClassTables:
    """Model tables whose size is bounded regardless of corpus size. Probabilities are stored as log10 values."""

    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    added_count: float
    n_texts: int


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``rare_words`` holds ``(word, n, class)`` for all words outside the lexicon.

    ``class`` is null for words seen fewer than ``min_count`` times.
    """

    tables: ClassTables
    rare_words: DataFrame
    n_tokens: int
    n_distinct: int


def train(docs: DataFrame, config: ClassModelConfig = ClassModelConfig()) -> ClassModel:
    """Train a model on the ``text`` column in at most four scans.

    Null text is treated as empty and rows are not deduplicated. With empty input, all classes are equally likely.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, n long")
    vocabulary = materialize(partial_counts.groupBy("word").agg(*exprs("sum(n) AS n")))
    n_tokens, n_distinct, n_texts = vocabulary.selectExpr(
        "nvl(sum(n), 0)", "count(*)", "nvl(sum(n) FILTER (WHERE length(word) = 0), 0)"
    ).first()

    words = vocabulary.filter("length(word) > 0")
    min_lexicon_count = -(-n_tokens // config.lexicon_words)
    is_frequent = (
        f"n >= {min_lexicon_count} AND length(word) <= {_MAX_LEXICON_WORD_LENGTH}"
    )
    lexicon = _collect_lexicon(words.filter(is_frequent), config)
    rare_words = words.filter(f"NOT ({is_frequent})")

    salts = n_tokens // config.tokens_per_salt + 1
    n_head = min(config.clustered_words, lexicon.clustered)
    head_lexicon = Lexicon(
        lexicon.words.take(np.arange(n_head)), lexicon.counts[:n_head], n_head
    )
    partial_neighbours = texts.mapInArrow(
        partial(_count_neighbours, lexicon=head_lexicon, salts=salts), NEIGHBOURS_SCHEMA
    )
    neighbours = merge_neighbours(
        partial_neighbours, head_lexicon.n_units, salted=salts > 1
    )
    classes, pairs = cluster(
        neighbours, head_lexicon.n_units, config.classes, config.passes
    )

    if words.filter(f"n >= {config.min_count}").count() > n_head:
        tail_words = _assign_tail_word_classes(
            texts, head_lexicon, classes, pairs, config.min_count
        )
        classes = np.append(
            classes,
            _collect_classes(tail_words.filter(f"{is_frequent} AND class IS NOT NULL")),
        )
        rare_words = tail_words.filter(f"NOT ({is_frequent})")
        pairs = _recount_class_bigrams(
            texts, lexicon, classes, rare_words, config.classes
        )
    else:
        rare_words = rare_words.selectExpr("*", "int(NULL) AS class")

    class_counts = pairs.sum(axis=1)
    class_priors = (class_counts + 1) / (class_counts + 1).sum()
    transitions = (pairs + config.classes * class_priors) / (
        class_counts + config.classes
    )[:, None]
    words_per_class = _count_words_per_class(
        lexicon, classes, rare_words, config.classes
    )
    class_totals = class_counts + config.added_count * (words_per_class + 1)
    tables = ClassTables(
        lexicon,
        classes,
        np.log10(transitions),
        np.log10(class_totals),
        config.added_count,
        n_texts,
    )
    return ClassModel(tables, rare_words, n_tokens, n_distinct)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, using the empty word as the end-of-text token."""
    for chunk in iter_chunks(batches):
        unique_words, word_ids = TokenizedTexts(chunk["text"], lower=True).distinct()
        words = pa.concat_arrays([unique_words, pa.array([b""])])
        yield pa.record_batch(
            {"word": words, "n": np.append(np.bincount(word_ids), len(chunk))}
        )


def _collect_lexicon(frequent_words: DataFrame, config: ClassModelConfig) -> Lexicon:
    table = frequent_words.toArrow().sort_by(_LEXICON_ORDER)
    counts = table["n"].to_numpy()
    n_clustered = int((counts >= config.min_count).sum())
    return Lexicon(
        table["word"].combine_chunks().cast(pa.binary()), counts, n_clustered
    )


def _count_neighbours(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, salts: int
) -> Iterator[pa.RecordBatch]:
    def encode_units(chunk: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(chunk["text"], lower=True)
        unique_words, word_ids = words.distinct()
        return np.insert(
            lexicon.look_up(unique_words)[0][word_ids], words.bounds[1:], 0
        )

    salt = TaskContext.get().partitionId() % salts
    return count_neighbours(
        map(encode_units, iter_chunks(batches)), lexicon.n_units, salt
    )


def _assign_tail_word_classes(
    texts: DataFrame,
    head_lexicon: Lexicon,
    classes: np.ndarray,
    pairs: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Return ``(word, n, class)`` for words outside ``head_lexicon``, with the best-fitting class or null if too rare."""

    def encode_sequence(
        chunk: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = TokenizedTexts(chunk["text"], lower=True)
        unique_words, word_ids = words.distinct()
        units, counts = head_lexicon.look_up(unique_words)
        tail_ids = np.where(counts[word_ids] == 0, word_ids, -1)
        ends = words.bounds[1:]
        return (
            unique_words,
            np.insert(tail_ids, ends, -1),
            np.insert(classes[units][word_ids], ends, 0),
        )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, contexts in sum_contexts(batches, len(pairs)):
            counts = contexts.sum(axis=1) // 2
            best_classes = np.zeros(len(words), np.int32)
            eligible_ids = np.flatnonzero(counts >= min_count)
            for word_id, suffix_class in zip(
                eligible_ids, classes[_get_suffix_units(words.take(eligible_ids))]
            ):
                best_classes[word_id] = find_best_class(
                    pairs, suffix_class, contexts[word_id].astype(float)
                )
            yield pa.record_batch(
                {
                    "word": words,
                    "n": counts,
                    "class": pa.array(best_classes, mask=counts < min_count),
                }
            )

    partials = texts.mapInArrow(
        lambda batches: extract_contexts(
            map(encode_sequence, iter_chunks(batches)), len(pairs)
        ),
        CONTEXTS_SCHEMA,
    )
    sorted_contexts = partials.repartition("word").sortWithinPartitions("word")
    return materialize(
        sorted_contexts.mapInArrow(assign_classes, "word binary, n long, class int")
    )


def _collect_classes(frequent_words: DataFrame) -> np.ndarray:
    return frequent_words.toArrow().sort_by(_LEXICON_ORDER)["class"].to_numpy()


def _recount_class_bigrams(
    texts: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    rare_words: DataFrame,
    n_classes: int,
) -> np.ndarray:
    """Count class bigrams using each word's final class assignment."""

    def encode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                _look_up_tokens(chunk["text"], lexicon, classes, n_classes)[0]
            )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_counts = np.zeros(n_classes**2)
        for chunk in iter_chunks(batches):
            token_classes, _ = _resolve_token_classes(
                chunk["text"], chunk["moves"], n_classes
            )
            bigram_counts += np.bincount(
                np.roll(token_classes, 1) * n_classes + token_classes,
                minlength=len(bigram_counts),
            )
        yield pack_bigram_counts(bigram_counts)

    encoded = texts.mapInArrow(encode_tokens, "marked binary, rare array<binary>")
    partials = materialize(
        encoded.selectExpr("monotonically_increasing_id() AS row", "*")
    )
    joined = _join_rare_words(
        partials, rare_words.filter("class IS NOT NULL"), n_classes
    )
    return sum_bigram_counts(
        joined.selectExpr("marked AS text", "moves").mapInArrow(
            count_bigrams, CLASS_BIGRAMS_SCHEMA
        ),
        n_classes,
    )


def _look_up_tokens(
    texts: pa.Array, lexicon: Lexicon, classes: np.ndarray, n_classes: int
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Return the ``marked`` and ``rare`` columns, each token's lexicon count, and each text's token offsets.

    ``marked`` holds the class of each token. A ``rare`` word is encoded as its suffix class plus ``n_classes``.
    """
    words = TokenizedTexts(texts, lower=True)
    unique_words, word_ids = words.distinct()
    units, counts = lexicon.look_up(unique_words)
    class_codes = (classes[units] + n_classes * (counts == 0)).astype(
        np.min_scalar_type(2 * n_classes)
    )
    counts = counts[word_ids]
    ends = words.bounds[1:]
    offsets = sizes_to_offsets(words.counts + 1)
    is_rare = counts == 0
    columns = {
        "marked": to_binary(np.insert(class_codes[word_ids], ends, 0), offsets),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(is_rare)[words.bounds],
            unique_words.take(word_ids[is_rare]),
        ),
    }
    return columns, np.insert(counts, ends, 0), offsets


def _join_rare_words(
    partials: DataFrame, rare_words: DataFrame, n_classes: int, *agg_exprs: str
) -> DataFrame:
    """Replace each row's ``rare`` words with ``agg_exprs`` over them and ``moves``, their suffix-class overrides."""
    matched = partials.selectExpr("row", "posexplode(rare) AS (place, word)").join(
        rare_words.hint("merge"), "word"
    )
    corrections = matched.groupBy("row").agg(
        *exprs(f"collect_list(place * {n_classes}L + class) AS moves", *agg_exprs)
    )
    return partials.drop("rare").join(corrections, "row", "left")


def _resolve_token_classes(
    marked: pa.Array, moves: pa.Array, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class after applying the overrides in ``moves``, and each text's token offsets."""
    class_codes, offsets = from_binary(marked, np.min_scalar_type(2 * n_classes))
    rare_indices = np.flatnonzero(class_codes >= n_classes)
    classes = (class_codes % n_classes).astype(np.int64)
    rare_starts = np.repeat(
        np.searchsorted(rare_indices, offsets[:-1]),
        pc.list_value_length(moves).fill_null(0).to_numpy(),
    )
    positions, new_classes = np.divmod(moves.flatten().to_numpy(), n_classes)
    classes[rare_indices[rare_starts + positions]] = new_classes
    return classes, offsets


def _count_words_per_class(
    lexicon: Lexicon, classes: np.ndarray, rare_words: DataFrame, n_classes: int
) -> np.ndarray:
    words_per_class = np.bincount(
        classes[lexicon.look_up(lexicon.words)[0]], minlength=n_classes
    )
    for word_class, unit, count in (
        rare_words.groupBy(*exprs("class", f"nvl2(class, 0, {_SUFFIX_UNIT_EXPR})"))
        .count()
        .collect()
    ):
        words_per_class[classes[unit] if word_class is None else word_class] += count
    return words_per_class


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the text, and ``unigram_score`` is a unigram baseline with add-one
    smoothing. ``n_known`` counts the tokens seen in training. Null or empty text has only the end-of-text token. Rows
    are scored independently, even with null or duplicate ids, and other columns are ignored.

    The initial scan treats words outside the lexicon as unseen. A join with the rare words then supplies their counts
    and classes, so the frequent words, which would be hot keys, are never shuffled.
    """
    score_udf = make_text_udf(
        partial(_score_texts, tables=model.tables), _PARTIAL_SCORE_SCHEMA
    )
    scanned = docs.select("doc_id", score_udf("text").alias("partial"))
    partial_scores = materialize(
        scanned.selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "partial.*"
        )
    )
    joined = _join_rare_words(
        partial_scores,
        model.rare_words,
        len(model.tables.transitions),
        "count(*) AS known_due",
        "sum(log10(n + 1)) AS unigram_due",
        f"sum(log10(n / {model.tables.added_count}D + 1)) AS score_due",
    )
    class_scorer = partial(
        _score_classes, steps=model.tables.transitions - model.tables.class_totals
    )
    scores = joined.withColumn(
        "class_score", make_text_udf(class_scorer, "double")("marked", "moves")
    )
    smoothed_total = model.n_tokens + model.n_distinct + 1
    return scores.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + nvl(known_due, 0) AS n_known",
        f"unigram_score + nvl(unigram_due, 0) - n_tokens * log10({smoothed_total}) AS unigram_score",
        "score + nvl(score_due, 0) + class_score AS score",
    ).selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _score_texts(texts: pa.Array, tables: ClassTables) -> pa.Array:
    columns, counts, offsets = _look_up_tokens(
        texts, tables.lexicon, tables.classes, len(tables.transitions)
    )
    counts[offsets[1:] - 1], starts = tables.n_texts, offsets[:-1]
    partial_scores = {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(counts + 1), starts),
        "score": np.add.reduceat(np.log10(counts + tables.added_count), starts),
    }
    return pa.record_batch(partial_scores | columns).to_struct_array()


def _score_classes(marked: pa.Array, moves: pa.Array, steps: np.ndarray) -> pa.Array:
    """Compute the class-dependent component of each text's score."""
    classes, offsets = _resolve_token_classes(marked, moves, len(steps))
    return pa.array(np.add.reduceat(steps[np.roll(classes, 1), classes], offsets[:-1]))
