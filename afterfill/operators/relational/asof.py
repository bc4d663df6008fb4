"""As-of and date range joins, implemented with equi-joins and explodes.

Each operator first reduces one side to its distinct dates. There are at most 366 per year regardless of
row count, so they are safe to broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.operators.relational.frames import with_columns, project, aggregate_by


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date | None]:
    """Return the distinct dates in ``date_col`` in ascending order, with None first if the column has nulls."""
    return [
        row[0]
        for row in aggregate_by(
            df, [], dates=f"sort_array(collect_set(struct({date_col})))"
        )
        .first()
        .dates
    ]


def _aggregate_sorted_dates(dates_df: DataFrame) -> DataFrame:
    return aggregate_by(
        dates_df, [], dates=f"sort_array(collect_set({dates_df.columns[0]}))"
    )


def attach_effective_date(
    df: DataFrame, date_col: str, dates_df: DataFrame
) -> DataFrame:
    """Add the latest date in ``dates_df`` on or before each row's ``date_col``.

    ``dates_df`` has a single column, whose name is used for the output column.
    """
    output_col = dates_df.columns[0]
    date_array_df = _aggregate_sorted_dates(dates_df)
    periods_df = date_array_df.selectExpr(
        f"posexplode(dates) AS (place, {output_col})", "dates"
    )
    calendar_df = project(
        periods_df,
        output_col,
        _day=f"explode(sequence({output_col}, coalesce(get(dates, place + 1) - 1, {output_col})))",
    )
    capped_df = df.withColumn(
        "_last_day", date_array_df.selectExpr("array_max(dates)").scalar()
    )
    capped_df = capped_df.selectExpr(
        "*", f"IF({date_col} > _last_day, _last_day, {date_col}) AS _day"
    )
    return capped_df.join(broadcast(calendar_df), "_day", "left").drop(
        "_day", "_last_day"
    )


def explode_matching_dates(
    df: DataFrame, dates_df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Repeat each row for every date in the single-column ``dates_df`` that satisfies ``condition``."""
    date_col = dates_df.columns[0]
    with_dates_df = df.withColumn("_dates", _aggregate_sorted_dates(dates_df).scalar())
    return with_dates_df.selectExpr(
        *df.columns, f"explode(filter(_dates, {date_col} -> {condition})) AS {date_col}"
    )


def explode_date_range(
    df: DataFrame, dates_df: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Repeat each row for every date in the single-column ``dates_df`` from ``start_expr`` to ``end_expr`` inclusive.

    Dates outside a row's range are never evaluated.
    """
    date_col = dates_df.columns[0]
    calendar_df = dates_df.distinct()
    bounds_df = calendar_df.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last)"
    )
    with_bounds_df = df.withColumn("_all", bounds_df.scalar())
    clipped_df = with_columns(
        with_bounds_df,
        _first=f"greatest({start_expr}, _all.first)",
        _last=f"least({end_expr}, _all.last)",
    )
    exploded_df = clipped_df.selectExpr(
        *df.columns,
        f"explode(IF(_first <= _last, sequence(_first, _last), NULL)) AS {date_col}",
    )
    return exploded_df.join(broadcast(calendar_df), date_col, "left_semi")
