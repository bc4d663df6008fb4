"""Identifier resolution: cleaning, filling missing values, and mapping traded lines to their primary listing."""

from pyspark.sql import DataFrame

from afterfill.functions.identifiers import (
    composite_ticker,
    generic_ticker,
    sedol_key,
    append_sedol_check_digit,
    strip_sedol_check_digit,
    ticker_from_words,
)
from afterfill.functions.sql import evaluate_once, without_codegen
from afterfill.functions.text import null_if_missing
from afterfill.operators.relational.frames import with_columns, aggregate_by
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.securities.master import (
    INDIA_FUTURE_PRIORITY,
    build_security_aliases,
)

# Order matters: targets are filled in sequence, each from the first lookup key that yields a value.
FILL_TARGETS = ("bb_code", "sedol", "isin", "fs_id_r", "z_bb_code")
FILL_LOOKUP_KEYS = ("bb_code", "sedol", "isin", "z_bb_code")

_ALIAS_ORDER = "struct(priority, master_id)"


def clean_identifiers(df: DataFrame, ticker: str, sedol: str, isin: str) -> DataFrame:
    """Add ``bb_code``, ``generic_code``, ``sedol`` and ``isin`` by normalising raw columns to the master's format."""
    ticker, sedol, isin = (
        null_if_missing(f"trim({column})") for column in (ticker, sedol, isin)
    )
    trimmed_df = with_columns(
        df,
        _given=evaluate_once(
            f"struct(split({ticker}, ' +') AS words, {sedol} AS sedol, {isin} AS isin)"
        ),
    )
    return with_columns(
        with_columns(
            trimmed_df, bb_code=evaluate_once(ticker_from_words("_given.words"))
        ),
        generic_code=generic_ticker("bb_code"),
        sedol=strip_sedol_check_digit("_given.sedol"),
        isin="_given.isin",
    ).drop("_given")


def add_sedol_check_digit(df: DataFrame, sedol_col: str = "sedol") -> DataFrame:
    """Add ``sedol7``, the SEDOL with its check digit, and ``is_valid``. An invalid SEDOL only affects its own row."""
    return with_columns(
        with_columns(df, sedol7=append_sedol_check_digit(sedol_col)),
        is_valid="sedol7 IS NOT NULL",
    )


def fill_missing_identifiers(
    cleaned_df: DataFrame, current_master_df: DataFrame
) -> DataFrame:
    """Fill nulls in ``clean_identifiers`` output from the master, and add ``fs_id_r``, ``z_bb_code`` and ``z_sedol``.

    Later steps use the values filled by earlier ones. One join fetches every target for a key, so a key is
    rejoined only after it has itself been filled.
    """
    aliases_df = build_security_aliases(current_master_df).filter("sedol IS NOT NULL")
    lookups = {key: _build_alias_lookup(key, aliases_df) for key in FILL_LOOKUP_KEYS}
    df = with_columns(
        cleaned_df, fs_id_r="CAST(NULL AS string)", z_bb_code="generic_code"
    )
    output_cols, joined_keys = df.columns, set()
    for target in FILL_TARGETS:
        keys = [key for key in FILL_LOOKUP_KEYS if key != target]
        for key in (key for key in keys if key not in joined_keys):
            df = look_up(df.drop(*lookups[key].columns[1:]), lookups[key], key)
        df = with_columns(
            df,
            **{
                target: f"coalesce({target}, {', '.join(f'{target}_by_{key}' for key in keys)})"
            },
        )
        joined_keys = set(keys)
    primary_sedols_df = build_lookup(
        current_master_df.filter("sedol_hist_0 IS NOT NULL"),
        {"fs_id_r": "fs_id_r"},
        "master_id",
        z_sedol="sedol_hist_0",
    )
    df = look_up(
        with_columns(df.select(*output_cols), fs_id_r="coalesce(fs_id_r, sedol)"),
        primary_sedols_df,
        "fs_id_r",
    )
    return df.selectExpr(*output_cols, "coalesce(z_sedol, sedol) AS z_sedol")


def resolve_primary_listing(df: DataFrame, current_master_df: DataFrame) -> DataFrame:
    """Add the primary listing's ``z_sedol`` and ``z_bb_code``, plus their ``_long`` and ``_short`` variants.

    ``sedol`` takes precedence over ``bb_code`` even if it is not in the master, and ``isin`` is the final fallback.
    """
    aliases_df = build_security_aliases(current_master_df).filter(
        f"priority < {INDIA_FUTURE_PRIORITY}"
    )
    ticker_expr = generic_ticker("bb_code")
    by_sedol_df = build_lookup(
        aliases_df,
        {"key": "sedol"},
        _ALIAS_ORDER,
        hit=f"struct(z_sedol, {ticker_expr} AS ticker)",
    )
    by_ticker_df = build_lookup(
        aliases_df, {"own_ticker": ticker_expr}, _ALIAS_ORDER, sedol_by_ticker="z_sedol"
    )
    ticker_fields = (
        f"""{generic_ticker(f"replace({column}, ' Equity')")} AS {column}"""
        for column in ("bb_code", "bb_code_long", "bb_code_short")
    )
    listing_struct = (
        f"struct(sedol_hist_0, sedol_long, sedol_short, {', '.join(ticker_fields)})"
    )
    by_isin_df = build_lookup(
        current_master_df, {"isin": "isin"}, "master_id", by_isin=listing_struct
    )

    resolved_df = with_columns(
        df,
        own_ticker=without_codegen(composite_ticker("bb_code")),
        own_sedol=sedol_key("sedol"),
    )
    resolved_df = look_up(
        look_up(resolved_df, by_sedol_df.toDF("own_sedol", "traded"), "own_sedol"),
        by_ticker_df,
        "own_ticker",
    )
    resolved_df = with_columns(
        resolved_df, parent_sedol="coalesce(traded.z_sedol, own_sedol, sedol_by_ticker)"
    )
    resolved_df = look_up(
        look_up(
            resolved_df, by_sedol_df.toDF("parent_sedol", "parent"), "parent_sedol"
        ),
        by_isin_df,
        "isin",
    )
    return resolved_df.selectExpr(
        *df.columns,
        "coalesce(parent_sedol, by_isin.sedol_hist_0) AS z_sedol",
        "coalesce(own_sedol, sedol_by_ticker, by_isin.sedol_long) AS z_sedol_long",
        "coalesce(own_sedol, sedol_by_ticker, by_isin.sedol_short) AS z_sedol_short",
        "coalesce(parent.ticker, own_ticker, by_isin.bb_code) AS z_bb_code",
        "coalesce(own_ticker, traded.ticker, by_isin.bb_code_long) AS z_bb_code_long",
        "coalesce(own_ticker, traded.ticker, by_isin.bb_code_short) AS z_bb_code_short",
    )


def _build_alias_lookup(key: str, aliases_df: DataFrame) -> DataFrame:
    first_non_null_exprs = {
        f"{target}_by_{key}": f"min_by({target}, {_ALIAS_ORDER}) FILTER (WHERE {target} IS NOT NULL)"
        for target in FILL_TARGETS
        if target != key
    }
    return aggregate_by(
        aliases_df.filter(f"{key} IS NOT NULL"), [key], **first_non_null_exprs
    )
