"""Window operators that depend on row order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from afterfill.operators.relational.frames import with_columns, project, aggregate_by


def running_window(keys: Sequence[str], order: str) -> str:
    """Return a SQL window spec covering the start of the partition through the current row."""
    return f"(PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: str, columns: Mapping[str, str]
) -> DataFrame:
    """Set each named column to the last non-null value of its expression at or before the current row."""
    window = running_window(keys, order)
    return with_columns(
        df,
        **{
            name: f"last({expression}, true) OVER {window}"
            for name, expression in columns.items()
        },
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: str, output_col: str = "rank_no"
) -> DataFrame:
    """Number the rows of each group from 1. Intended for small groups, such as one row per security in a report."""
    return with_columns(
        df,
        **{
            output_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
        },
    )


def add_row_number_by_block(
    df: DataFrame, keys: Sequence[str], block_expr: str, order: str, output_col: str
) -> DataFrame:
    """Number the rows of each group consecutively from 1, scaling to groups of any size.

    Rows are ordered by ``block_expr`` and then by ``order``. Each block is numbered independently and offset by
    the sizes of the preceding blocks, so the per-group sort only sees one row per block. ``df`` is read twice.
    """
    with_block_df = df.selectExpr(
        "*",
        f"struct(struct({', '.join(keys)}) AS `group`, {block_expr} AS place) AS _block",
    )
    block_sizes_df = aggregate_by(with_block_df, ["_block"], size="count(*)")
    window = running_window(["_block.group"], "_block.place")
    offsets_df = project(
        block_sizes_df, "_block", _offset=f"sum(size) OVER {window} - size"
    )
    numbered_df = with_block_df.withColumn(
        "_within", expr(f"row_number() OVER (PARTITION BY _block ORDER BY {order})")
    )
    return numbered_df.join(offsets_df, "_block").selectExpr(
        *df.columns, f"_offset + _within AS {output_col}"
    )


def cumulative_share(
    df: DataFrame, keys: Sequence[str], value: str, tie_breaker: str
) -> DataFrame:
    """Rank by ``value`` descending and add the running sum as a share of the maximum running sum.

    The maximum running sum is the total of the positive values, so the share peaks at 1 and then declines over
    the negative values. Each group is sorted in one task, so aggregate to one row per security first.
    """
    order = f"{value} DESC, {tie_breaker}"
    running_sum_df = with_columns(
        add_row_number(df, keys, order),
        _running=f"sum({value}) OVER {running_window(keys, order)}",
    )
    max_running_sum = f"max(_running) OVER (PARTITION BY {', '.join(keys)})"
    return with_columns(
        running_sum_df, cumulative_share=f"try_divide(_running, {max_running_sum})"
    ).drop("_running")
