"""Pack token pieces into as few sequences as possible using the minimum bin slack heuristic.

Follows Gupta and Ho (1999), seeding each bin with the longest remaining piece as in Fleszar and Hindi (2002).
Pieces of equal length are interchangeable, so bins are planned on the length histogram, whose size is bounded by the
capacity regardless of corpus size. A single global plan covers all pieces, which avoids underfilled bins in each
partition. Spark then ranks the pieces within each length and assigns them to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.llm.corpus import with_running_total, select_and_cast
from afterfill.operators.relational.frames import project, aggregate_by
from afterfill.workspace import materialize

PIECE_COLUMNS = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
}

_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_turn",
        "end_turn",
        "per_bin",
        "first_sequence",
        "first_offset",
    )
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from ``tokens.tokenize_into_pieces`` a ``sequence_id`` (contiguous from 0) and an ``offset``.

    Pieces of equal length are assigned in hash order, so the result is deterministic. Duplicate rows each get their
    own slot. Pieces without a positive length contain no tokens and are dropped.
    """
    columns = PIECE_COLUMNS | ({"ids": "binary"} if "ids" in pieces.columns else {})
    pieces = materialize(select_and_cast(pieces, columns).filter("length > 0"))
    histogram = materialize(aggregate_by(pieces, ["length"], n_pieces="count(*)"))
    length_counts = dict(histogram.take(capacity + 1))
    if max(length_counts, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(length_counts)} tokens does not fit a sequence of {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            list(_plan_placements(length_counts, capacity)), _PLACEMENT_SCHEMA
        )
    )

    # Salt each length into sqrt(count) buckets to avoid skew when ranking the most common lengths.
    salt_expr = "pmod(xxhash64(doc_id, piece, ids_crc32), ceil(sqrt(n_pieces)))"
    pieces_with_counts = pieces.join(broadcast(histogram), "length")
    ranked = with_running_total(
        pieces_with_counts,
        ["length"],
        salt_expr,
        "doc_id, piece, ids_crc32",
        "1",
        "turn",
    )
    return project(
        ranked.join(broadcast(placements), "length").filter(
            "turn >= first_turn AND turn < end_turn"
        ),
        *columns,
        sequence_id="first_sequence + (turn - first_turn) DIV per_bin",
        offset="first_offset + (turn - first_turn) % per_bin * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with the pieces' doc_ids and offsets."""
    grouped = aggregate_by(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return project(
        grouped,
        "sequence_id",
        ids="aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack ``length_counts`` (pieces per length) into bins, yielding each combination of lengths and its bin count.

    A combination remains the best fit while enough pieces are left, so all of its bins are allocated in one step. Each
    step at least halves the count of some length and leaves less than one bin's worth of it, so the number of steps is
    a small multiple of the capacity.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = find_best_combination(remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def find_best_combination(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the pieces with the largest total length within ``capacity``, using a bitset subset-sum search.

    ``length_counts`` must be ordered longest first. Bit n is set if some combination sums to n. The search stops at an
    exact fit, which saves short pieces for later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length in dropwhile(lambda length: length > capacity, length_counts):
        for _ in range(min(length_counts[length], capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield a row per planned combination and length, mapping a range of piece ranks to sequences and offsets."""
    assigned_counts, sequence_id = Counter(), 0
    for combination, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            end_rank = assigned_counts[length] + count * n_bins
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (
                        length,
                        assigned_counts[length],
                        end_rank,
                        count,
                        sequence_id,
                        offset,
                    ),
                )
            )
            assigned_counts[length] = end_rank
            offset += length * count
        sequence_id += n_bins
