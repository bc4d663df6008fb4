"""Shared lookups against reference data and fund accounts."""

from pyspark.sql import DataFrame

from afterfill.functions.sql import literal, is_in
from afterfill.operators.relational.asof import attach_effective_date
from afterfill.operators.relational.frames import with_columns, aggregate_by
from afterfill.operators.relational.lookups import build_lookup, look_up


def filter_reference_data(reference_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter the combined reference table to the given ``ref_kind`` values."""
    return reference_df.filter(is_in("ref_kind", kinds))


def attach_fx(
    df: DataFrame, reference_df: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Add ``rate_date`` and ``fx``, the units of ``currency`` per US dollar.

    The rate date is the latest on or before ``date_col`` across all currencies, so they all use the same fixing.
    A currency missing from that fixing gets null rather than a stale rate.
    """
    rates_df = filter_reference_data(reference_df, "fx")
    dated_df = attach_effective_date(
        df, date_col, rates_df.selectExpr("ref_date AS rate_date")
    )
    fixings_df = build_lookup(
        rates_df, {"rate_date": "ref_date", "currency": "currency"}, "ref_id", fx="fx"
    )
    return with_columns(
        look_up(dated_df, fixings_df, "rate_date", "currency"),
        fx="IF(currency = 'USD', 1D, fx)",
    )


def attach_broker(
    df: DataFrame,
    reference_df: DataFrame,
    ref_kind: str,
    code_col: str,
    output_col: str,
) -> DataFrame:
    """Add the broker as ``output_col`` by looking up ``code_col`` in the ``prime_alias`` or ``broker_code`` list."""
    brokers_df = build_lookup(
        filter_reference_data(reference_df, ref_kind),
        {code_col: "match_text"},
        "ref_id",
        **{output_col: "broker"},
    )
    return look_up(df, brokers_df, code_col)


def flag_own_accounts(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add ``is_own``: whether a report line's account belongs to the folder's fund at that broker.

    Brokers send one report for all the funds of a manager, and sometimes other clients' lines as well.
    """
    join_keys = ("fund", "broker", "account")
    return with_columns(
        look_up(df, aggregate_by(accounts_df, join_keys, is_own="true"), *join_keys),
        is_own="is_own IS TRUE",
    )


def attach_account(
    df: DataFrame, accounts_df: DataFrame, role_expr: str, broker: str | None = None
) -> DataFrame:
    """Add ``account``: the fund's minimum account ID for the role given by ``role_expr``, or null if it has none."""
    eligible_df = (
        accounts_df.filter(f"broker = {literal(broker)}") if broker else accounts_df
    )
    min_account_df = aggregate_by(
        eligible_df, ["fund", "account_role"], account="min(account)"
    )
    return look_up(
        with_columns(df, account_role=role_expr), min_account_df, "fund", "account_role"
    ).drop("account_role")
