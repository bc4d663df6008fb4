"""Tokenize texts on the executors and split the token ids into pieces that fit the sequence length."""

import re
import string
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from afterfill.llm.batches import (
    sizes_to_offsets,
    dictionary_encode_words,
    concat_ranges,
    slice_batches,
    flatten_text_bytes,
)
from afterfill.llm.corpus import documents, share

# Each worker caches the token ids of at most this many words, each up to MAX_CACHED_WORD_LENGTH characters long.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40
SLICE_BYTES = 4 << 20

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = (
    f" {_LETTERS} Words{_PUNCTUATION} it's  12\tapart.\r\ncamelCase, "
    + " ".join(f"end{mark}" for mark in _PUNCTUATION)
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` JSON definition, without adding special tokens.

    If a probe shows that the tokenizer drops whitespace and splits trailing punctuation from letters, texts are encoded
    word by word through a cache, which is many times faster. Otherwise each text is passed to the tokenizer in full.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _lexicon(self) -> "_Lexicon":
        return _Lexicon(Tokenizer.from_str(self._definition))

    @cached_property
    def goes_by_words(self) -> bool:
        return self._lexicon.whole(_PROBE_TEXT) == b"".join(
            self._lexicon[word] for word in _PROBE_TEXT.split()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if self.goes_by_words:
            words, codes, word_offsets = dictionary_encode_words(texts)
            encoded = list(
                map(self._lexicon.__getitem__, words.to_numpy(zero_copy_only=False))
            )
            id_bytes, offsets = flatten_text_bytes(
                pa.array(encoded, pa.large_binary()).take(codes)
            )
            offsets = offsets[word_offsets]
        else:
            id_bytes, offsets = flatten_text_bytes(
                pa.array(
                    [self._lexicon.whole(text or "") for text in texts.to_pylist()]
                )
            )
        return id_bytes.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


class _Lexicon(dict):
    """Lazy cache of packed token ids per word. Runs of Latin letters go directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}

    def whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self.whole(word)
        elif plain_match[2]:
            ids = self[plain_match[1]] + self[plain_match[2]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _spelled(self, letter: str) -> str:
        """Apply the normalizer and pre-tokenizer to a letter, returning the form that the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of ``max_length``; only the last may be shorter.

    Returns doc_id, piece (0-based), start (token offset in the document), length, ids_crc32 and, if ``with_ids``,
    ``ids`` as little-endian uint32. A null or empty text gives one piece containing only ``eos_id``. Every row is
    encoded, including duplicates and rows with a null id. ``tokenizer_path`` only needs to exist on the driver.
    """
    encoder = share(
        docs.sparkSession,
        TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_length, max_length
            )
            pieces = [
                piece.tobytes()
                for piece in np.split(ids, sizes_to_offsets(lengths)[1:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
            }
            yield pa.record_batch(
                columns | ({"ids": pa.array(pieces, pa.binary())} if with_ids else {})
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (
        ", ids binary" if with_ids else ""
    )
    return documents(docs).select("doc_id", "text").mapInArrow(tokenize_batches, schema)
