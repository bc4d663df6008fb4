"""Sum the term weights of each text, using a lookup table of any size.

A bounded number of frequent terms is broadcast and summed map-side, which resolves most lookups. The remaining terms
are resolved with a join, after a fixed-size Bloom filter drops most terms that are not in the table. Weights are
quantised to binary fixed point, so their sums are exact and do not depend on the frequent/rare cutoff.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from afterfill.llm.corpus import share
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import new_scratch_folder, materialize

_QUANTISATION_SCALE = 2**16
# A term modulo these coprime numbers gives its word index in the Bloom filter and its bit positions in that word.
_BLOOM_FILTER_WORDS = 1_000_003
_BLOOM_FILTER_MODULI = (64, 63, 61)

# Splits batches into slices and yields (slice, terms, term index of each occurrence, per-text offsets) for each.
TermReader = Callable[
    [Iterable[pa.RecordBatch]],
    Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]],
]


@dataclass(frozen=True)
class FrequentTerms:
    """Sorted frequent terms, their weights with a trailing zero row, and a Bloom filter of the rare terms."""

    terms: np.ndarray
    weights: np.ndarray
    sieve: np.ndarray

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of ``terms`` (zero for misses) and a mask of the misses that may be in the rare table."""
        indices = np.searchsorted(self.terms, terms)
        is_unresolved = (
            self.terms.take(indices, mode="clip") != terms
            if len(self.terms)
            else np.ones(len(terms), bool)
        )
        indices[is_unresolved], misses = len(self.terms), terms[is_unresolved]
        bits = np.bitwise_or.reduce(
            [1 << misses % modulus for modulus in _BLOOM_FILTER_MODULI]
        )
        is_unresolved[np.flatnonzero(is_unresolved)] = (
            self.sieve[misses % len(self.sieve)] & bits == bits
        )
        return self.weights.take(indices, axis=0), is_unresolved


@dataclass(frozen=True)
class TermTable:
    """The weight column names, the broadcast ``FrequentTerms``, and a DataFrame of the rare terms, if any."""

    columns: Sequence[str]
    frequent: Broadcast
    rare: DataFrame | None

    @classmethod
    def of(
        cls, terms: DataFrame, columns: Sequence[str], max_broadcast: int
    ) -> "TermTable":
        """Write ``terms`` (term, occurrences and ``columns``) to Parquet and broadcast the top frequency buckets that fit."""
        spark = terms.sparkSession
        folder = new_scratch_folder(terms.sparkSession, "terms")
        quantised = {
            name: f"float(rint({name} * {_QUANTISATION_SCALE}) / {_QUANTISATION_SCALE})"
            for name in columns
        }
        bucketed = project(
            terms, "term", level="int(log2(occurrences) * 16)", **quantised
        )
        bucketed.write.parquet(folder)
        stored = spark.read.schema(bucketed.schema).parquet(folder)

        bucket_sizes = aggregate_by(stored, ["level"], n_terms="count(*)")
        over_limit = with_columns(
            bucket_sizes, n_above="sum(n_terms) OVER (ORDER BY level DESC)"
        ).filter(f"n_above > {max_broadcast}")
        cutoff = over_limit.selectExpr("coalesce(max(level), -1)").first()[0]
        rare = (
            stored.filter(f"level <= {cutoff}").drop("level") if cutoff >= 0 else None
        )
        frequent = (
            stored.filter(f"level > {cutoff}").drop("level").toArrow().sort_by("term")
        )
        weights = np.column_stack(
            [np.pad(frequent[name].to_numpy(), (0, 1)) for name in columns]
        )
        return cls(
            columns,
            share(
                spark,
                FrequentTerms(
                    frequent["term"].to_numpy(), weights, _build_bloom_filter(rare)
                ),
            ),
            rare,
        )

    def totals(self, texts: DataFrame, read_terms: TermReader) -> DataFrame:
        """Replace the ``text`` column with ``n_terms`` (including unknown terms) and the sum of each weight column."""
        frequent_sums = self._frequent_totals(texts, read_terms)
        if self.rare is None:
            return frequent_sums.drop("asker", "open_terms")
        frequent_sums = materialize(frequent_sums)
        # Force a sort-merge join: the exploded rows look small enough to broadcast, but they grow with the corpus.
        rare_matches = project(frequent_sums, "asker", term="explode(open_terms)").join(
            self.rare.hint("merge"), "term"
        )
        rare_sums = aggregate_by(
            rare_matches,
            ["asker"],
            **{f"rare_{name}": f"sum({name})" for name in self.columns},
        )
        joined = frequent_sums.drop("open_terms").join(rare_sums, "asker", "left")
        total_exprs = {
            name: f"{name} + coalesce(rare_{name}, 0)" for name in self.columns
        }
        return with_columns(joined, **total_exprs).drop(*rare_sums.columns)

    def _frequent_totals(self, texts: DataFrame, read_terms: TermReader) -> DataFrame:
        """Sum the broadcast weights. To avoid hot keys, only a text's first row per task (``asker``) lists ``open_terms``."""
        frequent, columns = self.frequent, self.columns

        def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_row_by_hash: dict[int, int] = {}
            for batch, terms, term_indices, offsets in read_terms(batches):
                row_ids = batch["row"].to_numpy()
                first_row_ids = np.fromiter(
                    map(
                        first_row_by_hash.setdefault,
                        batch["content"].to_pylist(),
                        row_ids.tolist(),
                    ),
                    np.int64,
                )
                weights, is_unresolved = frequent.value.look_up(terms)
                sums = np.add.reduceat(
                    weights.take(term_indices, axis=0), offsets[:-1], dtype=float
                )
                lookup_positions = np.flatnonzero(
                    is_unresolved[term_indices]
                    & np.repeat(first_row_ids == row_ids, np.diff(offsets))
                )
                unresolved_terms = pa.ListArray.from_arrays(
                    np.searchsorted(lookup_positions, offsets),
                    terms[term_indices[lookup_positions]],
                )
                passthrough = batch.drop_columns(["text", "row", "content"])
                yield pa.record_batch(
                    [
                        *passthrough.columns,
                        first_row_ids,
                        unresolved_terms,
                        np.diff(offsets),
                        *sums.T.copy(),
                    ],
                    [
                        *passthrough.column_names,
                        "asker",
                        "open_terms",
                        "n_terms",
                        *columns,
                    ],
                )

        fields = [f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"]
        fields += [
            "asker long",
            "open_terms array<long>",
            "n_terms long",
            *(f"{name} double" for name in columns),
        ]
        keyed_texts = with_columns(
            texts, row="monotonically_increasing_id()", content="xxhash64(text)"
        )
        return keyed_texts.mapInArrow(sum_weights, ", ".join(fields))


def _build_bloom_filter(terms: DataFrame | None) -> np.ndarray:
    if terms is None:
        return np.zeros(1, np.int64)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(pmod(term, {modulus})))" for modulus in _BLOOM_FILTER_MODULI
    )
    indexed_terms = with_columns(terms, word=f"int(pmod(term, {_BLOOM_FILTER_WORDS}))")
    words = aggregate_by(
        indexed_terms, ["word"], bits=f"bit_or({bitmask_expr})"
    ).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter
