"""Tokenise documents and split the token ids into pieces that fit a training context window."""

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from scholarloom.llm.batches import (
    BroadcastModel,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
)
from scholarloom.llm.columns import empty_if_null
from scholarloom.operators.partitioning import repartition_if_needed

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
ID_BYTES = 4
# Pre-tokenisation pattern for byte-level BPE. The group keeps most of the pattern out of regex backtracking.
_BYTE_LEVEL_SPLITS = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenise_into_pieces(
    documents: DataFrame, tokenizer_path: str, window_size: int, separator_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``separator_id`` and split the ids into full windows plus any remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the separator. Every row is tokenised in full,
    including duplicates and rows with a null id; other columns are ignored. The tokenizer definition is broadcast to
    the executors, so only the driver needs access to the file.
    """
    encoder = BroadcastModel(
        documents.sparkSession,
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                np.append(encoder.value.encode(text), np.uint32(separator_id))
                for text in batch["text"].to_pylist()
            ]
            yield _split_into_pieces(
                batch["doc_id"],
                np.concatenate(ids, dtype="<u4"),
                np.array(list(map(len, ids))),
                window_size,
            )

    texts = documents.select(
        col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    return map_batches(repartition_if_needed(texts), tokenise_batches, PIECE_SCHEMA)


class Encoder:
    """Encodes text as token ids using a ``tokenizers`` JSON definition.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self.by_ranks = _to_tiktoken_encoding(definition)

    def encode(self, text: str) -> np.ndarray:
        if self.by_ranks:
            # tiktoken's regex fails on a run of a million spaces, so fall back to ``tokenizers`` on error.
            with suppress(ValueError):
                return self.by_ranks.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _to_tiktoken_encoding(definition: str) -> tiktoken.Encoding | None:
    """Convert the tokenizer to a ``tiktoken`` encoding, or return None if that could change its output.

    Token ids must increase in merge order, and BPE must encode each vocabulary entry as a single token.
    """
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        not (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(tokenizer.model, models.BPE)
        )
        or (
            pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or tokenizer.normalizer
        )
        or any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
    ):
        return None
    vocab = {
        token: token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
    merge_ids = [
        vocab["".join(pair).replace(" ", "")]
        for pair in json.loads(definition)["model"]["merges"]
    ]
    if merge_ids != sorted(merge_ids) or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in vocab
    ):
        return None
    # The byte-level alphabet maps unprintable bytes, in order, to code points starting at U+0100.
    unprintable = set(range(256)) - set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(zip(count(256), sorted(unprintable)))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    special = {token.content: token_id for token_id, token in added_tokens.items()}
    return tiktoken.Encoding(
        "byte level",
        pat_str=_BYTE_LEVEL_SPLITS,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, window_size: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-doc_tokens // window_size)
    rows = np.repeat(np.arange(len(doc_tokens)), pieces_per_doc)
    starts = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * window_size
    lengths = np.minimum(doc_tokens[rows] - starts, window_size)
    buffers = [
        None,
        pa.py_buffer((lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
    columns = [doc_ids.take(rows), starts, lengths, doc_tokens[rows], packed_ids]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
