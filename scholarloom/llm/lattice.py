"""Word segmentation lattices over a fixed vocabulary of pieces, marginalised with the forward algorithm.

The computation is vectorised across words and advances one byte position at a time.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from scholarloom.llm.batches import concat_ranges, to_utf8

# Maximum span length, chosen so that a span's probability does not underflow a double.
SPAN_BYTES = 40
_WORD_START = "▁"


class Vocabulary(NamedTuple):
    """A byte trie of UTF-8 pieces. ``steps[n]`` is the transition to node ``n + 1``, encoded as ``256 * parent + byte``.

    ``bridged[a, b]`` is true if byte ``b`` follows byte ``a`` within any piece.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    size: int
    bridged: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary from all 256 bytes (a fallback for any word), then ``pieces``. A space marks a word start."""
        distinct_pieces = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *pieces]
        )
        transitions = {}
        terminal_nodes = []
        bridged = np.zeros((256, 256), bool)
        for piece in distinct_pieces:
            for pair in pairwise(piece):
                bridged[pair] = True
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        return cls(np.array(list(transitions)), piece_at, len(terminal_nodes), bridged)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.IsControl, model.IsUnknown, model.IsByte)
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return cls.of(
            model.IdToPiece(piece_id).replace(_WORD_START, " ").encode()
            for piece_id in regular_ids
        )


class _Arcs(NamedTuple):
    """Lattice arcs from byte ``start`` to byte ``end``: the spans that match a piece there, and the piece ids."""

    start: int
    end: int
    spans: np.ndarray
    pieces: np.ndarray


def _compute_span_bounds(
    vocabulary: Vocabulary, data: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    """Return the word boundaries plus splits that cap spans at ``SPAN_BYTES``, as needed for scripts without spaces.

    A long word is split wherever no piece can cross, so its likelihood is exactly the product of its parts' likelihoods.
    Only spans that are still too long get a forced split, which omits the segmentations with a piece crossing it.
    """
    lengths = np.diff(word_bounds)
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = (
        np.repeat(lengths > SPAN_BYTES, lengths)[1:]
        & ~vocabulary.bridged[data[:-1], data[1:]]
    )
    is_bound[word_bounds] = True
    bounds = np.flatnonzero(is_bound)
    span_counts = -(-np.diff(bounds) // SPAN_BYTES)
    return np.append(
        np.repeat(bounds[:-1], span_counts)
        + SPAN_BYTES * concat_ranges(np.zeros_like(span_counts), span_counts),
        len(data),
    )


class Lattice:
    """All segmentations of a batch of words into vocabulary pieces."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, word_bounds = to_utf8(pc.utf8_replace_slice(words, 0, 0, " "))
        span_bounds = _compute_span_bounds(vocabulary, data, word_bounds)
        starts, lengths = span_bounds[:-1], np.diff(span_bounds)
        self._words = len(words)
        self._word_of = np.searchsorted(word_bounds, starts, side="right") - 1

        # Sort by descending length so the spans that reach a given position always form a prefix of the array.
        order = np.argsort(-lengths, kind="stable")
        self._word_of, starts = self._word_of[order], starts[order]
        self._reaching = np.cumsum(
            np.bincount(lengths, minlength=SPAN_BYTES + 2)[::-1]
        )[::-1]
        byte_columns = [
            data[starts[:count] + offset]
            for offset, count in enumerate(self._reaching[1:])
        ]
        transitions = pd.Index(vocabulary.steps)
        self._arcs = []
        for start in range(SPAN_BYTES):
            spans = np.arange(len(byte_columns[start]), dtype=np.int32)
            nodes, end = np.zeros(len(spans), np.int64), start
            while len(spans):
                nodes = (
                    transitions.get_indexer(256 * nodes + byte_columns[end][spans]) + 1
                )
                end = end + 1
                pieces = vocabulary.piece_at[nodes]
                self._arcs.append(
                    _Arcs(start, end, spans[pieces >= 0], pieces[pieces >= 0])
                )
                can_extend = (nodes > 0) & (spans < len(byte_columns[end]))
                spans = spans[can_extend]
                nodes = nodes[can_extend]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under one language's piece probabilities, marginalised over segmentations."""
        return np.bincount(
            self._word_of,
            np.log(self._totals(self._forward(probabilities))),
            self._words,
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count, weighted by ``word_counts``, using the forward-backward algorithm."""
        forward = self._forward(probabilities)
        weights = word_counts[self._word_of] / self._totals(forward)
        backward = [weights[:count].copy() for count in self._reaching[:-1]]
        for values, n_longer_spans in zip(backward, self._reaching[1:]):
            values[:n_longer_spans] = 0
        counts = np.zeros(len(probabilities))
        for start, end, spans, pieces in reversed(self._arcs):
            suffix_weights = probabilities[pieces] * backward[end][spans]
            backward[start][spans] += suffix_weights
            np.add.at(counts, pieces, forward[start][spans] * suffix_weights)
        return counts

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Compute the forward probabilities at each byte position, for every span that reaches it."""
        forward = [np.zeros(count) for count in self._reaching[:-1]]
        forward[0][:] = 1
        for start, end, spans, pieces in self._arcs:
            forward[end][spans] += forward[start][spans] * probabilities[pieces]
        return forward

    def _totals(self, forward: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                values[n_longer_spans:]
                for values, n_longer_spans in zip(forward, self._reaching[1:])
            ][::-1]
        )
