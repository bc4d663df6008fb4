"""Estimate financing spreads that are missing from broker reports.

A spread depends mostly on the security's borrow cost and the prime's terms, and it changes slowly. The
model therefore uses the historical median of the most specific group that has data.
"""

from pyspark.sql import DataFrame

from afterfill.operators.holdings.consolidated import IS_FINANCED_SWAP
from afterfill.operators.relational.frames import with_columns, aggregate_by
from afterfill.operators.relational.lookups import look_up

# Grouping keys for the median, from most to least specific.
FALLBACK_GROUP_KEYS = (
    ("z_sedol", "prime", "side"),
    ("z_sedol", "side"),
    ("prime", "side"),
    ("side",),
)


def split_train_test_by_date(holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split swaps into a training set (known spreads before the latest report date) and a test set (that date)."""
    swaps = holdings.filter(IS_FINANCED_SWAP)
    with_last_date = swaps.withColumn(
        "last_date", aggregate_by(swaps, [], day="max(report_date)").scalar()
    )
    return with_last_date.filter(
        "report_date < last_date AND ref_spread IS NOT NULL"
    ), with_last_date.filter("report_date = last_date")


def estimate_spreads(training: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``estimated_spread`` and ``baseline_spread``, the mean per side used to evaluate the model."""
    rows = look_up(
        positions,
        aggregate_by(training, ["side"], baseline_spread="avg(ref_spread)"),
        "side",
    )
    median_columns = {
        f"median_by_{'_'.join(keys)}": keys for keys in FALLBACK_GROUP_KEYS
    }
    for name, keys in median_columns.items():
        rows = look_up(
            rows,
            aggregate_by(
                training, keys, **{name: "percentile_approx(ref_spread, 0.5, 1000)"}
            ),
            *keys,
        )
    return with_columns(
        rows, estimated_spread=f"coalesce({', '.join(median_columns)}, 0)"
    ).drop(*median_columns)


def compute_estimation_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline over rows with a known spread."""
    return aggregate_by(
        estimates,
        [],
        known_spreads="count(ref_spread)",
        model_error="avg(abs(estimated_spread - ref_spread))",
        baseline_error="avg(abs(coalesce(baseline_spread, 0) - ref_spread))",
    )
