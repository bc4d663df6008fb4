"""Weighted word shingles, ProbMinHash sketches (Ertl, 2020) and exact probability Jaccard similarity.

The similarity of two bags with weights x and y is the sum, over their shared shingles i, of
1 / sum over j of max(x[j] / x[i], y[j] / y[i]). If no shingle repeats, this equals the standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterfill.llm.batches import (
    sizes_to_offsets,
    dictionary_encode_words,
    hash_words,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Bags:
    """Sorted distinct shingle hashes and their counts for a batch of texts. ``bounds`` holds the per-text offsets."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags from lowercased, whitespace-delimited words. A text with too few words forms a single shingle."""
        vocabulary, codes, word_offsets = dictionary_encode_words(pc.utf8_lower(texts))
        word_hashes = np.insert(
            hash_words(vocabulary).take(codes),
            np.repeat(word_offsets[1:], shingle_size),
            0,
        )
        window_hashes = np.zeros(len(word_hashes) - shingle_size, np.uint64)
        for position in range(shingle_size):
            window_hashes = (
                window_hashes * _GOLDEN_GAMMA
                + word_hashes[position : position + len(window_hashes)]
            )
        shingle_counts = np.maximum(np.diff(word_offsets) - shingle_size + 1, 1)
        shingles = window_hashes[
            concat_ranges(
                word_offsets[:-1] + shingle_size * np.arange(len(texts)), shingle_counts
            )
        ]
        offsets = sizes_to_offsets(shingle_counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first = np.append(True, shingles[1:] != shingles[:-1])
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        return cls(
            shingles[first_indices],
            np.diff(first_indices, append=len(shingles)),
            np.searchsorted(first_indices, offsets),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def shares(self) -> np.ndarray:
        """Return the weights normalised to sum to 1 within each text."""
        return (
            self.weights
            / np.add.reduceat(self.weights, self.bounds[:-1])[
                offsets_to_segment_ids(self.bounds)
            ]
        )

    def sketches(self, n_registers: int) -> np.ndarray:
        """Return one sketch per text. Two sketches match in a register with probability equal to their similarity.

        Each shingle is a Poisson process with its weight as the rate. Every arrival goes to a random register, which
        keeps the shingle that arrives first. Sampling stops for a shingle once its arrival time exceeds those of all
        registers of its text, so most shingles of a long text are sampled only once or twice.
        """
        min_times = np.full(len(self) * n_registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        shingles = self.shingles
        rates = self.weights.astype(float)
        text_ids = offsets_to_segment_ids(self.bounds)
        last_times, n_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            draw_indices = np.arange(
                n_draws, n_draws + max(1, n_draws // 3), dtype=np.uint64
            )[:, None]
            random_bits = splitmix64(shingles + draw_indices * _GOLDEN_GAMMA).view(
                np.int64
            )
            intervals = -np.log(((random_bits >> 24 & 2**40 - 1) + 0.5) / 2**40)
            times = (
                last_times
                + (intervals.cumsum(axis=0) if len(draw_indices) > 1 else intervals)
                / rates
            )
            registers = (
                text_ids * n_registers + ((random_bits & 2**24 - 1) * n_registers >> 24)
            ).ravel()
            np.minimum.at(min_times, registers, times.ravel())
            min_indices = np.flatnonzero(times.ravel() == min_times[registers])
            signatures[registers[min_indices]] = shingles[min_indices % len(shingles)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_ids]
            )
            shingles = shingles[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_times = times[-1][active]
            n_draws += len(draw_indices)
        return signatures.reshape(-1, n_registers)

    def band_keys(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one row per text containing the hash of each LSH band of its sketch."""
        n_registers = n_bands * rows_per_band
        register_hashes = splitmix64(
            self.sketches(n_registers) + np.arange(n_registers, dtype=np.uint64)
        )
        return (
            register_hashes.reshape(-1, n_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the exact similarity of two texts. Sorting shingles by weight ratio resolves each max term."""
        left, right = (
            slice(*self.bounds[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.shingles[right][:-1], self.shingles[left])
        is_shared = self.shingles[right][positions] == self.shingles[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[left].sum() - x.cumsum() + x
        y_prefix_sums = self.weights[right].sum() - y.sum() + y.cumsum() - y
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())

    def similarity_ceilings(self, step: int = 2048) -> np.ndarray:
        """Return an upper bound on the similarity of every pair of texts. The bound is tight if no shingle repeats.

        If the shared shingles make up fractions a and b of the two texts' weights, it is 1 / (1 / a + 1 / b - 1).
        """
        text_ids = offsets_to_segment_ids(self.bounds)
        normalised_weights = self.shares()
        order = np.argsort(self.shingles)
        is_duplicate = np.append(False, np.diff(self.shingles[order]) == 0)
        is_shared = is_duplicate | np.append(is_duplicate[1:], False)
        order = order[is_shared]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1
        overlap = np.full((len(self), len(self)), 1e-12)
        split_points = np.flatnonzero(np.diff(columns // step)) + 1
        for entries, block_columns in zip(
            np.split(order, split_points), np.split(columns % step, split_points)
        ):
            block = np.zeros((len(self), block_columns.max(initial=0) + 1))
            block[text_ids[entries], block_columns] = normalised_weights[entries]
            overlap += block @ np.sign(block).T
        return 1 / (1 / overlap + 1 / overlap.T - 1)
