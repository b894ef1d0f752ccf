"""Shingling, tensored MinHash signatures, and exact Jaccard verification for a bounded number of shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarloom.llm.batches import lengths_to_offsets, hash_texts, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048
_CANDIDATES_PER_STEP = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of at least
    ``min_percent``. A signature has two collections of ``half_keys`` half-keys, each combining ``minhashes`` values, and
    an LSH table key pairs one half-key from each collection (Christiani, 2019). The defaults give 256 tables with keys
    of 6 minhashes while computing only 96 minhashes instead of 1,536. The false negative rate is 2 in 100,000 pairs at
    80 percent similarity, and under 1 in a million at 85 percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 16
    minhashes: int = 3
    seed: int = 1

    def candidate_chance(self, jaccard: float) -> float:
        """Return the probability that two documents with this Jaccard similarity share an LSH table key."""
        return (1 - (1 - jaccard**self.minhashes) ** self.half_keys) ** 2

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Any text with a word yields at least one."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_texts(words.vocabulary)[words.codes]
        text_offsets = lengths_to_offsets(words.per_text)
        words_remaining = text_offsets[words.rows + 1] - np.arange(len(word_hashes))
        shingles = word_hashes
        for offset in range(1, self.shingle_words):
            shingles = np.where(
                offset < words_remaining,
                _mix_hashes(shingles) + np.roll(word_hashes, -offset),
                shingles,
            )
        counts = np.maximum(words.per_text - self.shingle_words + 1, words.per_text > 0)
        return [
            _distinct(shingles[start : start + count])
            for start, count in zip(text_offsets, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each shingle set's signature as two collections of half-keys."""
        shape = (2, self.half_keys, self.minhashes)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(np.prod(shape), 1), dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_STEP
                ].astype(np.uint32)
                np.minimum(row, permuted.min(axis=1), out=row)
        half_keys = np.arange(2 * self.half_keys, dtype=np.uint64).reshape(shape[:2])
        for values in np.moveaxis(min_hashes.reshape(-1, *shape), -1, 0):
            half_keys = _mix_hashes(half_keys) + values
        return _mix_hashes(half_keys).view(np.int64)

    def spanning_links(
        self, sets: list[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the component pairs that form a spanning forest of the near-duplicate graph.

        Two sets are compared only if they share an LSH table key, their sizes allow them to reach the threshold, and
        they are not already connected. Within a group of near-duplicates, each set is therefore compared about once.
        """
        components = components.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self.signatures(sets)
        for i, shingles in enumerate(sets):
            min_sizes = np.minimum(sizes[:i], len(shingles))
            max_sizes = np.maximum(sizes[:i], len(shingles))
            candidates = np.flatnonzero(
                (components[:i] != components[i])
                & (100 * min_sizes >= self.min_percent * max_sizes)
            )
            shared_keys = (
                (signatures[candidates] == signatures[i]).sum(axis=2).prod(axis=1)
            )
            pending = candidates[np.argsort(-shared_keys, kind="stable")][
                : np.count_nonzero(shared_keys)
            ]
            batch_size = 1
            while len(pending):
                batch = pending[:batch_size]
                overlaps = _intersection_sizes(shingles, [sets[j] for j in batch])
                linked = batch[
                    100 * overlaps
                    >= self.min_percent * (len(shingles) + sizes[batch] - overlaps)
                ]
                for component in np.unique(components[linked]):
                    yield components[i], component
                    components[components == components[i]] = component
                pending = pending[batch_size:][
                    components[pending[batch_size:]] != components[i]
                ]
                batch_size = min(4 * batch_size, _CANDIDATES_PER_STEP)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _intersection_sizes(
    shingles: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidates)
    is_match = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(
        is_match,
        lengths_to_offsets([len(candidate) for candidate in candidates])[:-1],
        dtype=np.int64,
    )
