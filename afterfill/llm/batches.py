"""Arrow and NumPy helpers for operators that process record batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Texts are processed in slices of about this many bytes to keep intermediate arrays small.
SLICE_BYTES = 1 << 19


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    row_bytes: int = 256,
) -> Iterator[pa.RecordBatch]:
    """Slice batches by ``text`` column size plus ``row_bytes`` of overhead per row. A text is never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + row_bytes
        )
        start = 0
        while start < len(batch):
            limit = (cumulative_bytes[start - 1] if start else 0) + max_bytes
            stop = max(
                start + 1, int(np.searchsorted(cumulative_bytes, limit, "right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lower_and_pad(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(padding, texts.type) for padding in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        prefix, pc.utf8_lower(texts.fill_null("")), suffix, separator
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and each text's word offsets.

    A text with no words produces a single empty word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets that delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for all ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def eight_byte_windows(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
