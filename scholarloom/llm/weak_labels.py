"""Weak supervision: heuristic quality labellers and a label model that infers their accuracy from agreement alone."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scholarloom.llm.batches import TokenisedTexts, matches
from scholarloom.llm.text_statistics import (
    count_character_classes,
    is_first_occurrence,
    count_lines,
    count_repeated_words,
)

BAD, GOOD, ABSTAIN = 0, 1, 2
_MAX_EM_STEPS = 200
_EM_TOLERANCE = 1e-7
# Pseudo-counts that give each labeller a prior accuracy of 90%. This breaks the symmetry between the two classes.
_PRIOR_VOTES = np.array([[9, 1, 10], [1, 9, 10]]) / 10

Signals = Mapping[str, np.ndarray]
Labeller = Callable[[Signals], np.ndarray]


def compute_signals(texts: pa.Array, words: TokenisedTexts) -> Signals:
    """Compute the labellers' inputs for each text: its ``words`` count and its character, word and line ratios."""
    class_counts, (line_count, repeated_lines) = count_character_classes(
        texts
    ), count_lines(texts)
    char_count = np.maximum(sum(class_counts.values()), 1)
    word_count = np.maximum(words.per_text, 1)
    is_plain = matches(
        words.vocabulary, r"""^["'(¿¡«]?[\p{L}\p{M}'’-]+["')»]?[.,;:?!]?$"""
    )
    return {name: counts / char_count for name, counts in class_counts.items()} | {
        "words": words.per_text,
        "plain_words": words.total(is_plain[words.codes]) / word_count,
        "new_words": words.total(is_first_occurrence(words)) / word_count,
        "repeated_words": count_repeated_words(words) / word_count,
        "repeated_lines": repeated_lines / np.maximum(line_count, 1),
    }


def vote(
    *, good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _max_defect_ratio(signals: Signals) -> np.ndarray:
    return np.maximum.reduce(
        [1 - signals["plain_words"], signals["repeated_words"], signals["upper"]]
    )


LABELLERS: Mapping[str, Labeller] = {
    "symbols": lambda signals: vote(bad=signals["symbol"] > 0.04),
    "shouting": lambda signals: vote(
        bad=(signals["upper"] > 0.3) & (signals["words"] > 5)
    ),
    "numbers": lambda signals: vote(bad=signals["digit"] > 0.3),
    "repeated_lines": lambda signals: vote(bad=signals["repeated_lines"] > 0.3),
    "repeated_phrases": lambda signals: vote(bad=signals["repeated_words"] > 0.5),
    "length": lambda signals: vote(
        good=signals["words"] >= 300, bad=signals["words"] < 20
    ),
    "prose": lambda signals: vote(
        good=_max_defect_ratio(signals) < 0.2, bad=_max_defect_ratio(signals) > 0.35
    ),
    "variety": lambda signals: vote(
        good=signals["new_words"] * signals["plain_words"] > 0.45,
        bad=(signals["new_words"] * signals["plain_words"] < 0.3)
        & (signals["words"] < 1000),
    ),
    "sentences": lambda signals: vote(
        good=(signals["stop"] > 0.01)
        & (signals["stop"] < 0.06)
        & (signals["symbol"] + signals["punctuation"] < 0.03),
        bad=(signals["stop"] < 0.002)
        | (signals["symbol"] + signals["punctuation"] > 0.07),
    ),
}


def apply_labellers(
    texts: pa.Array, words: TokenisedTexts, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    signals = compute_signals(texts, words)
    return np.column_stack(
        [labeller(signals) for labeller in labellers.values()]
    ).astype(np.int8)


class LabelModel(NamedTuple):
    """Bad and good class priors (``shares``) and each labeller's vote probabilities per class (``behaviour``)."""

    shares: np.ndarray
    behaviour: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on distinct vote patterns and their counts."""
        one_hot = np.eye(3)[votes]
        p_good = (one_hot[..., GOOD].sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        for _ in range(_MAX_EM_STEPS):
            weights = np.array([1 - p_good, p_good]) * counts
            confusion = np.einsum("cr,rlv->lcv", weights, one_hot) + _PRIOR_VOTES
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                confusion / confusion.sum(axis=2, keepdims=True),
            )
            previous_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - previous_p_good).max(initial=0) < _EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        joint = (
            self.behaviour[np.arange(len(self.behaviour)), :, votes].prod(axis=1)
            * self.shares
        )
        return joint[:, GOOD] / joint.sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = (self.behaviour * self.shares[:, None])[:, :, :ABSTAIN]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
