"""Helpers for building SQL expressions from Python values and mappings."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

Value = str | int | float | Decimal | date | None


def literal(value: Value) -> str:
    """Render ``value`` as a safely escaped SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array_literal(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(literal, values))})"


def map_literal(entries: Mapping[str, str]) -> str:
    """Build a string-to-string map from a single JSON literal, which Spark constant-folds before execution."""
    return f"from_json({literal(json.dumps(entries))}, 'map<string,string>')"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so that it is evaluated once per row.

    Spark would inline a plain expression into every downstream filter and lambda that references it. A generator
    acts as an optimiser barrier.
    """
    return f"explode(array({expression}))"


def without_codegen(expression: str) -> str:
    """Exclude the projection containing ``expression`` from whole-stage code generation, without changing its value.

    A fused projection becomes one Java method, and the JVM never JIT-compiles a method of over 8,000 bytes. Spark does
    not fuse lambdas; it generates many small methods for such a projection instead.
    """
    return f"transform(array({expression}), same -> same)[0]"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def case_by_key(key: str, branches: Mapping[Value, str], default: str = "NULL") -> str:
    """Build a ``CASE`` expression on the value of ``key``. Keys with the same expression share a branch."""
    keys_by_branch = defaultdict(list)
    for value, branch in branches.items():
        if branch != default:
            keys_by_branch[branch].append(value)
    cases = " ".join(
        f"WHEN {is_in(key, values)} THEN {branch}"
        for branch, values in keys_by_branch.items()
    )
    return f"CASE {cases} ELSE {default} END" if cases else default


def map_codes(key: str, codes: Mapping[Value, Value], default: str = "NULL") -> str:
    """Look up ``key`` in a mapping of constants."""
    return case_by_key(
        key, {code: literal(value) for code, value in codes.items()}, default
    )


def first_matching_label(labels: Mapping[str, str]) -> str:
    """Return the first label whose condition is true, or null. Used for statuses and reject reasons."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(label)}' for label, condition in labels.items())} END"
