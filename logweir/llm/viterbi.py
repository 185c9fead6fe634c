"""Subword segmentation of many words in a single Viterbi pass over their implicit trie.

Iterating over sorted words traverses their trie depth-first. A stack holds the forward score and last piece of the
best path to each prefix of the current word. The next word reuses the states of the common prefix and pops the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# The score and last piece of the best path over a prefix.
State = tuple[float, str]
# Computes the state of a prefix from the states of all shorter prefixes. An unknown character becomes its own piece.
Step = Callable[[str, int, list[State]], State]

_PAIR_CACHE_SIZE = 200_000
_UNKNOWN_PENALTY = 10.0


def segment(sorted_words: Iterable[str], step: Step) -> Iterator[list[str]]:
    """Yield the subword pieces of each word."""
    stack, prev_word = [(0.0, "")], ""
    for word in sorted_words:
        prefix_len = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            prefix_len += 1
        del stack[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(word) + 1):
            stack.append(step(word, end, stack))

        prev_word = word
        end = len(word)
        reversed_pieces = []
        while end:
            reversed_pieces.append(piece := stack[end][1])
            end -= len(piece)
        yield reversed_pieces[::-1]


def unigram_step(scores: Mapping[str, float]) -> Step:
    """Build a unigram step function that maximises the total score, breaking ties by the longest last piece."""
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    proper_suffixes = {
        piece[start:] for piece in scores for start in range(1, len(piece))
    }

    def step(word: str, end: int, stack: list[State]) -> State:
        best = -math.inf, ""
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece in scores or start == end - 1:
                if (
                    score := stack[start][0] + scores.get(piece, unknown_score)
                ) >= best[0]:
                    best = score, piece
            if piece not in proper_suffixes:
                break
        return best

    return step


def bpe_step(scores: Mapping[str, float]) -> Step:
    """Build a BPE step function based on valid transitions, since BPE scores only rank merges and cannot be summed.

    A transition is valid if merging the characters of both pieces (highest score first, leftmost on ties) reproduces
    those pieces. Exactly one path has only valid transitions: the BPE encoding (Berglund and van der Merwe, 2023).
    """

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_transition(left: str, right: str) -> bool:
        parts = list(left + right)
        while merges := [
            (-scores[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])

    def step(word: str, end: int, stack: list[State]) -> State:
        start, piece = end - 1, word[end - 1]
        while not (
            (piece in scores or start == end - 1)
            and is_valid_transition(stack[start][1], piece)
        ):
            start -= 1
            piece = word[start] + piece
        return 0.0, piece

    return step
