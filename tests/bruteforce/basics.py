"""Helpers for the reference implementation: records, null-safe arithmetic and weekday offsets."""

import re
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import prod

import pyarrow.parquet as pq


class Record(dict):
    """A row with attribute access that returns None for missing fields."""

    __getattr__ = dict.get

    def but(self, **overrides):
        return Record(self, **overrides)

    def key(self, columns):
        return tuple(self.get(column) for column in columns.split())


class Tables:
    def __init__(self, folder):
        self._folder, self._tables = folder, {}

    def table(self, name):
        """Return a table's rows, sorted by its first column."""
        if name not in self._tables:
            table = pq.read_table(f"{self._folder}/{name}.parquet")
            self._tables[name] = [
                Record(row) for row in table.sort_by(table.column_names[0]).to_pylist()
            ]
        return self._tables[name]

    def reference(self, kind):
        return [row for row in self.table("ref_data") if row.ref_kind == kind]


def group_rows(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row.key(columns)].append(row)
    return groups


def group_by_columns(rows, columns):
    """Return a ``(key, rows)`` pair for each group, with the key as a ``Record``."""
    return [
        (Record(zip(columns.split(), key)), group)
        for key, group in group_rows(rows, columns).items()
    ]


def index_first_by_key(rows, key_fn):
    index = {}
    for row in rows:
        index.setdefault(key_fn(row), row)
    index.pop(None, None)
    return index


def first(*values):
    return next((value for value in values if value is not None), None)


def total(values):
    return sum(value for value in values if value is not None)


def null_safe_product(*factors):
    return None if None in factors else prod(factors)


def over(numerator, denominator):
    return None if numerator is None or not denominator else numerator / denominator


def null_safe_subtract(left, right):
    return None if left is None or right is None else left - right


def null_safe_abs(value):
    return value and abs(value)


def remove_substring(text, substring):
    return text and text.replace(substring, "")


def truncate_sedol(text):
    return text and text[:6]


def parse_decimal(text):
    if text is None:
        return None
    if text == "-":
        return Decimal(0)
    if text.startswith("("):
        text = "-" + text[1:].replace(")", "")
    text = text.replace(",", "")
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def parse_float(text):
    value = parse_decimal(text)
    return None if value is None else float(value)


def cash(text):
    value = parse_decimal(text)
    return None if value is None else value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def add_weekdays(day, offset):
    step = timedelta(1 if offset > 0 else -1)
    for _ in range(abs(offset)):
        day += step
        while day.weekday() > 4:
            day += step
    return day
