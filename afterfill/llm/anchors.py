"""Select a sparse set of suffixes that covers every window of a text, using minimizers as anchors.

A window is a substring of the minimum repeat length. Its anchor is the position where the hash of the following bytes
is smallest, so identical windows have their anchors at the same offset. Adjacent windows usually share an anchor, so
one suffix, stored with its preceding bytes, represents all of them. Every window is covered.
"""

from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from afterfill.llm.batches import eight_byte_windows

MIN_WINDOW_BYTES = 16
# Minimum bytes from an anchor to the end of its window, if the window is that long. Suffixes are partitioned by
# this core.
CORE_BYTES = 64

_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for ``length``-byte windows. ``crowded`` holds hot keys: core hashes with too many suffixes."""

    length: int
    crowded: Container[int] = frozenset()

    @cached_property
    def reaches(self) -> list[int]:
        """The number of possible anchor offsets in a window, initially and after each split of a hot key."""
        offset_counts = [max(self.length - CORE_BYTES, 0) + 1]
        while offset_counts[-1] > 1:
            offset_counts.append(-(-offset_counts[-1] // 7))
        return offset_counts

    @property
    def core_bytes(self) -> int:
        return self.length - self.reaches[0] + 1

    def suffixes(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Yield (text index, position in text, suffix, preceding bytes) per anchor, spanning the anchor's windows."""
        for start in range(0, len(content) - self.length + 1, _CHUNK_WINDOWS):
            chunk = content[start : start + _CHUNK_WINDOWS + self.length - 1]
            anchors, first_windows, last_windows = self._stretches(chunk)
            rows = np.searchsorted(offsets, start + anchors, "right") - 1
            text_starts = offsets[rows] - start
            text_ends = offsets[rows + 1] - start
            first_windows = np.maximum(first_windows, text_starts)
            last_windows = np.minimum(last_windows, text_ends - self.length)
            spans = np.column_stack(
                [rows, text_starts, anchors, first_windows, last_windows + self.length]
            )
            data = chunk.tobytes()
            for row, text_start, anchor, span_start, span_end in spans[
                first_windows <= last_windows
            ].tolist():
                yield row, anchor - text_start, data[anchor:span_end], data[
                    span_start:anchor
                ]

    def routes(
        self, suffix: bytes, preceding: bytes, position: int, level: int = 0
    ) -> list[tuple[int, bytes, bytes, int]]:
        """Return the (core hash, suffix, preceding bytes, position) records used to partition a suffix.

        A suffix whose core is a hot key is split into several that start earlier, cover fewer windows each and so have
        longer cores. This spreads different contexts across keys, while identical windows still share a key.
        """
        core_hash = (
            xxh3_64_intdigest(suffix[: self.length - self.reaches[level] + 1]) >> 1
        )
        if core_hash not in self.crowded or self.reaches[level] == 1:
            return [(core_hash, suffix, preceding, position)]
        context = preceding + suffix
        step = self.reaches[level + 1]
        records = []
        for anchor in range(len(preceding), -1, -step):
            first = max(anchor - step + 1, 0)
            last = min(anchor, len(context) - self.length)
            if first <= last:
                new_position = position - len(preceding) + anchor
                records += self.routes(
                    context[anchor : last + self.length],
                    context[first:anchor],
                    new_position,
                    level + 1,
                )
        return records

    def _stretches(
        self, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor positions in ``chunk`` and the first and last window that share each anchor."""
        words = eight_byte_windows(chunk).copy()
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        hashes = ((words[:-8] * multiplier >> np.uint64(16)) + words[8:]) * multiplier
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < self.reaches[0]:
            step = min(covered, self.reaches[0] - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizers = minimizers[: len(chunk) - self.length + 1]
        run_starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        return (
            (minimizers[run_starts] & _POSITION_MASK).astype(np.int64),
            run_starts,
            np.append(run_starts[1:], len(minimizers)) - 1,
        )
