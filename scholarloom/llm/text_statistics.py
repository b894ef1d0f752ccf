"""Vectorised text statistics, computed per batch and used by the quality filters."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scholarloom.llm.batches import TokenisedTexts, matches, to_utf8

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
_CLASS_BY_CHARACTER = (
    dict.fromkeys(" \t\n\v\f\r", "space")
    | dict.fromkeys(".,", "stop")
    | dict.fromkeys(SYMBOLS, "symbol")
)


def count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the code points per text in each of the ``CHARACTER_CLASSES``."""
    data, _ = to_utf8(texts)
    code_points = np.frombuffer(
        data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    unique_codes = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_lookup = np.zeros(unique_codes.max(initial=0) + 1, np.uint8)
    class_lookup[unique_codes] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code))) for code in unique_codes
    ]
    classes_per_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).fill_null(0))[:-1]
    )
    counts = np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_per_text
        ]
    )
    return dict(zip(CHARACTER_CLASSES, counts.T))


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines per text, and how many of them duplicate an earlier line in that text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_blank = matches(lines.flatten(), r"[^\x20\x09-\x0D]")
    rows = np.repeat(np.arange(len(texts)), lines.value_lengths())[is_non_blank]
    codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_non_blank]
    is_duplicate = pd.Index(codes.astype(np.int64) * len(texts) + rows).duplicated()
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_duplicate], minlength=len(texts)
    )


def count_repeated_words(words: TokenisedTexts, ngram_size: int = 3) -> np.ndarray:
    """Count the words per text that are covered by an n-gram occurring more than once in that text."""
    starts = np.arange(len(words.codes))
    ngram_ids = words.rows
    for offset in range(ngram_size):
        in_bounds = starts + offset < np.cumsum(words.per_text)[words.rows[starts]]
        starts = starts[in_bounds]
        ngram_ids = ngram_ids[in_bounds]
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.per_text))


def is_first_occurrence(words: TokenisedTexts) -> np.ndarray:
    """Return a mask marking the first occurrence of each word within its text."""
    return ~pd.Index(words.rows * len(words.vocabulary) + words.codes).duplicated()


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    category_class = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return _CLASS_BY_CHARACTER.get(character, category_class)
