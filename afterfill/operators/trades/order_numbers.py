"""Assign order numbers that are unique within a trade date."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice, product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame

from afterfill.functions.text import number_to_letters
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import look_up, semi_join
from afterfill.operators.relational.ordering import add_row_number_by_block
from afterfill.operators.trades.allocation import LEG_KEY

# Number rows in blocks of 2^16 consecutive order IDs to avoid skew on frequently used references.
_BLOCK_BITS = 16


def assign_order_refs(trades: DataFrame) -> DataFrame:
    """Add ``order_number``: the reference in the notes, falling back to the order ID. Stage ``trades`` first.

    Duplicate references within a day get the suffixes b, c and so on, skipping any value that is itself a reference
    that day or was assigned to an earlier trade. Such collisions can only occur between references that share a stem
    (they differ only in trailing lowercase letters), so only the keys of those groups are processed sequentially.
    All other suffixes are derived from a row number.
    """
    reference = "coalesce(nullif(replace(substring_index(notes, '|', 1), '#'), ''), string(emsx_sequence))"
    with_reference = with_columns(trades, reference=reference)
    group_keys = ["trade_date", "stem"]
    leg_refs = project(
        with_reference,
        *LEG_KEY,
        "reference",
        stem=f"trim(TRAILING '{ascii_lowercase}' FROM reference)",
    )
    shared_stems = aggregate_by(
        leg_refs, group_keys, is_mixed="min(reference) <> max(reference)"
    ).filter("is_mixed")
    resolved_numbers = (
        semi_join(leg_refs, shared_stems, group_keys)
        .groupBy(*group_keys)
        .applyInArrow(
            _assign_unique_order_numbers,
            "trade_date date, emsx_sequence bigint, leg_no int, order_number string",
        )
    )
    block = f"shiftright(emsx_sequence, {_BLOCK_BITS})"
    numbered = add_row_number_by_block(
        with_reference,
        ["trade_date", "reference"],
        block,
        "emsx_sequence, leg_no",
        "use_no",
    )
    order_number = f"coalesce(order_number, reference || IF(use_no = 1, '', {number_to_letters('use_no')}))"
    return project(
        look_up(numbered, resolved_numbers, *LEG_KEY),
        *trades.columns,
        order_number=order_number,
    )


def _assign_unique_order_numbers(family: pa.Table) -> pa.Table:
    family = family.sort_by([(key, "ascending") for key in LEG_KEY])
    references = family["reference"].to_pylist()
    reserved = set(references)
    seen = set()
    suffixes = defaultdict(_generate_suffixes)
    order_numbers = []
    for reference in references:
        candidate = reference
        while reference in seen and candidate in reserved:
            candidate = reference + next(suffixes[reference])
        seen.add(reference)
        reserved.add(candidate)
        order_numbers.append(candidate)
    return family.select(LEG_KEY).append_column(
        "order_number", pa.array(order_numbers, pa.string())
    )


def _generate_suffixes() -> Iterator[str]:
    return islice(
        (
            "".join(letters)
            for length in count(1)
            for letters in product(ascii_lowercase, repeat=length)
        ),
        1,
        None,
    )
