"""Lookup joins that preserve the row count, and related helpers.

Only ``broadcast_if_small`` forces a broadcast. Elsewhere Spark broadcasts a side that is under its size threshold, and
otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.operators.relational.frames import has_small_input, project, aggregate_by

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000

_MAX_PARTITIONS = 1 << 20


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if its input size or row count is small.

    ``keys_df`` should be a narrow projection of one table that is cheap to compute. Without the hint, Spark would
    overestimate its size and shuffle the wide side of the join.
    """
    return (
        broadcast(keys_df)
        if has_small_input(keys_df) or keys_df.count() <= BROADCAST_ROWS
        else keys_df
    )


def build_lookup(
    df: DataFrame, keys: dict[str, str], order: str, /, **values: str
) -> DataFrame:
    """Build a lookup table from the first row per key by the unique ``order``, dropping rows with a null key column.

    ``keys`` and ``values`` map output names to expressions, so the result can be joined by column name.
    """
    keyed_df = project(df, **keys, **values, _order=order).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return aggregate_by(
        keyed_df, list(keys), **{name: f"min_by({name}, _order)" for name in values}
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, *keys: str, **renamed_keys: str
) -> DataFrame:
    """Left-join a lookup table with unique keys. ``renamed_keys`` maps its key columns to columns of ``df``."""
    if renamed_keys:
        lookup_df = lookup_df.withColumnsRenamed(renamed_keys)
    return _skew_aware_join(df, lookup_df, [*keys, *renamed_keys.values()], "left")


def top_row_per_group(
    df: DataFrame, keys: Sequence[str], order: str, keep_ties: bool = False
) -> DataFrame:
    """Return the first row of each group. Spark prunes each group before the shuffle, so hot keys stay cheap."""
    rank_function = "rank()" if keep_ties else "row_number()"
    ranked_df = df.selectExpr(
        "*",
        f"{rank_function} OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _place",
    )
    return ranked_df.filter("_place = 1").drop("_place")


def anti_join(df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or absent from ``dimension_df``."""
    return _skew_aware_join(
        df, dimension_df.select(*keys).distinct(), list(keys), "left_anti"
    )


def semi_join(df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``dimension_df``. Duplicate dimension keys do not duplicate rows."""
    return _skew_aware_join(
        df, dimension_df.select(*keys).distinct(), list(keys), "left_semi"
    )


def _skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key of ``left_df`` across tasks.

    AQE only does this if both sides come directly from a shuffle, and a table that was just grouped by the join
    keys would reuse its existing partitioning. Coalescing to more partitions than it has moves no data but
    hides that partitioning from the planner.
    """
    return left_df.join(right_df.coalesce(_MAX_PARTITIONS), keys, how)
