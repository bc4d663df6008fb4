"""Column mappings from each position layout to the holdings schema.

A rule lists only overrides: any other column copies the report field of the same name, or is null.
Besides report fields, rules use the columns that ``positions.py`` looks up, such as ``is_own``.
"""

from afterfill.functions.sql import literal, map_codes
from afterfill.sources.layouts.positions import EXPORT_SECTION_PRIMES

# Sources, in the order used to assign row IDs.
SOURCES = ("GS", "CS", "BOAML", "UBS", "JPM", "MS", "CICC", "BBG")


class PositionRule:
    """A layout's filter for position rows (``keep``) and the SQL expressions for its derived columns."""

    def __init__(self, src: str, keep: str, **columns: str):
        self.src = src
        self.keep = keep
        self.columns = {"src": literal(src), "prime": literal(src), **columns}


def _side(is_long: str) -> str:
    return f"IF({is_long}, 'L', 'S')"


def _signed(value: str, is_long: str) -> str:
    return f"IF({is_long}, {value}, 0 - {value})"


def _abs_columns(*columns: str) -> dict[str, str]:
    return {column: f"abs({column})" for column in columns}


_PHYSICAL, _SWAP = "'PHYSICAL'", "'SWAP'"
_SWAP_FUNDING_TYPE = "IF(swap_ff, 'SWAP_FF', 'SWAP')"
_SEDOL = "left(sedol, 6)"
_OWN_OPEN_POSITION_FILTER = "is_own AND quantity <> 0"
_SIDE_FROM_SIGN = _side("quantity >= 0")
_SIGNED_QUANTITY_FROM_FLAG = "IF(flag = 'S', -abs(quantity), abs(quantity))"
_ABSOLUTE_NOTIONALS = _abs_columns("net_notional_local", "net_notional_usd")
_IMPLIED_FX = "IF(net_price_usd > 0, try_divide(net_price_local, net_price_usd), NULL)"
# CS quotes the inverse FX rate for the Australian dollar.
_CS_FX = "IF(fx_rate > 0 AND curr_underlying = 'AUD', try_divide(1, fx_rate), fx_rate)"
# CS puts the exchange's numeric code in the SEDOL column for Japanese shares.
_CS_HAS_LOCAL_CODE = "length(sedol) < 6 AND curr_underlying = 'JPY'"
_CONTRACT_COUNT = "try_divide(balance, multiplier)"

POSITION_RULES = {
    "gs_swap": PositionRule(
        "GS",
        keep="bb_code IS NOT NULL OR ric IS NOT NULL",
        side=_side("flag = 'Long'"),
        on_swap=_SWAP_FUNDING_TYPE,
        bb_code="gs_ticker",
        sedol=_SEDOL,
        net_price_local="net_price_usd * fx_rate",
        net_notional_local="net_notional_usd * fx_rate",
        ref_rate="rate / 100",
        ref_spread=_signed("spread / 10000", "flag = 'Long'"),
    ),
    "gs_custody": PositionRule(
        "GS",
        keep="product IN ('EQ', 'FU')",
        side="flag",
        on_swap=_PHYSICAL,
        sedol="left(coalesce(sedol, sedol2), 6)",
        isin="coalesce(isin, isin2)",
        fx_rate="try_divide(1, inverse_fx)",
    ),
    "gs_custody_underlyer": PositionRule(
        "GS",
        keep="product IN ('EQ', 'FU') AND bb_code IS NOT NULL",
        side="flag",
        on_swap=_PHYSICAL,
        bb_code="replace(IF(product = 'FU', alt_code, bb_code), ' Equity')",
        sedol="left(coalesce(sedol, sedol2), 6)",
    ),
    "cs_swap": PositionRule(
        "CS",
        keep="is_own AND entity IS NOT NULL",
        side=_side("lower(flag) = 'long'"),
        on_swap=_SWAP,
        sedol=_SEDOL,
        fx_rate=_CS_FX,
        net_price_local=f"IF(fx_rate > 0, net_price_usd * {_CS_FX}, NULL)",
        ref_rate="rate / 100",
        ref_spread=_signed("spread / 10000", "lower(flag) = 'long'"),
        **_ABSOLUTE_NOTIONALS,
    ),
    "cs_physical": PositionRule(
        "CS",
        keep="is_own",
        side=_side("quantity > 0"),
        on_swap=_PHYSICAL,
        bb_code=f"IF({_CS_HAS_LOCAL_CODE}, sedol || ' JP', NULL)",
        sedol=f"IF({_CS_HAS_LOCAL_CODE}, NULL, {_SEDOL})",
        **_ABSOLUTE_NOTIONALS,
    ),
    "boaml_physical": PositionRule(
        "BOAML",
        keep="product = 'Equities' AND code = 'PHYSICAL'",
        side=_side("lower(flag) = 'l'"),
        on_swap=_PHYSICAL,
        sedol=_SEDOL,
        fx_rate=_IMPLIED_FX,
    ),
    "boaml_swap": PositionRule(
        "BOAML",
        keep=_OWN_OPEN_POSITION_FILTER,
        side=_SIDE_FROM_SIGN,
        on_swap=f"IF(product = 'Equity Index', {_SWAP}, {_SWAP_FUNDING_TYPE})",
        bb_code="replace(bb_code, ' Index')",
        sedol=_SEDOL,
        net_notional_local="net_price_local * quantity",
        net_notional_usd="net_price_usd * quantity",
        fx_rate=_IMPLIED_FX,
        ref_spread="spread / 100",
    ),
    "boaml_futures": PositionRule(
        "BOAML",
        keep="is_own AND balance <> 0",
        side=_side(f"{_CONTRACT_COUNT} >= 0"),
        on_swap=_PHYSICAL,
        quantity=_CONTRACT_COUNT,
        bb_code="future_ticker",
        reject_reason=f"IF({_CONTRACT_COUNT} IS NULL, 'future without a multiplier', NULL)",
    ),
    "ubs_swap": PositionRule(
        "UBS",
        keep=f"{_OWN_OPEN_POSITION_FILTER} AND name IS NOT NULL",
        side=_SIDE_FROM_SIGN,
        on_swap=_SWAP,
        bb_code="coalesce(bb_code, alt_code || ' IS')",
        sedol=_SEDOL,
        **_abs_columns("net_notional_usd"),
    ),
    "ubs_physical": PositionRule(
        "UBS",
        keep=f"{_OWN_OPEN_POSITION_FILTER} AND name IS NOT NULL AND in_physical_account",
        side=_SIDE_FROM_SIGN,
        on_swap=_PHYSICAL,
    ),
    "jpm_swap": PositionRule(
        "JPM",
        keep=f"{_OWN_OPEN_POSITION_FILTER} AND (bb_code IS NOT NULL OR sedol IS NOT NULL)",
        side=_SIDE_FROM_SIGN,
        on_swap=_SWAP,
        sedol=_SEDOL,
        ref_spread=_signed("spread / 100", "quantity >= 0"),
        ref_rate="rate / 100",
        **_abs_columns("net_notional_usd"),
    ),
    "jpm_physical": PositionRule(
        "JPM",
        keep=f"{_OWN_OPEN_POSITION_FILTER} AND sedol IS NOT NULL",
        side="flag",
        on_swap=_PHYSICAL,
        quantity=_SIGNED_QUANTITY_FROM_FLAG,
        sedol=_SEDOL,
        **_ABSOLUTE_NOTIONALS,
    ),
    "ms_positions": PositionRule(
        "MS",
        keep=_OWN_OPEN_POSITION_FILTER,
        side="flag",
        on_swap=map_codes("code", {"PB": "PHYSICAL", "EQS": "SWAP"}),
        quantity=_SIGNED_QUANTITY_FROM_FLAG,
        sedol=_SEDOL,
        net_price_local=f"try_divide(abs(net_notional_local), {_SIGNED_QUANTITY_FROM_FLAG})",
        net_price_usd=f"try_divide(abs(net_notional_usd), {_SIGNED_QUANTITY_FROM_FLAG})",
        **_ABSOLUTE_NOTIONALS,
    ),
    "cicc_swap": PositionRule(
        "CICC",
        keep=f"{_OWN_OPEN_POSITION_FILTER} AND (bb_code IS NOT NULL OR sedol IS NOT NULL)",
        side=_SIDE_FROM_SIGN,
        on_swap=_SWAP,
        bb_code="replace(bb_code, ' Equity')",
        sedol=_SEDOL,
        net_price_usd="try_divide(net_price_local, fx_rate)",
        ref_spread="IF(spread = 0 AND quantity < 0, NULL, spread / 10000)",
        ref_rate=_signed("rate / 100", "quantity >= 0"),
        **_abs_columns("net_price_local"),
        **_ABSOLUTE_NOTIONALS,
    ),
    "bbg_positions": PositionRule(
        "BBG",
        keep="flag IS NOT NULL AND NOT startswith(label, '{cash}') AND NOT startswith(label, '{accrual}')",
        prime=map_codes("section", EXPORT_SECTION_PRIMES),
        side=_SIDE_FROM_SIGN,
        on_swap=f"IF(flag = 'SWAP', {_SWAP}, {_PHYSICAL})",
        bb_code="replace(replace(replace(label, ' [NOSH]'), '['), ']')",
        net_price_usd="net_price_local * inverse_fx",
        net_notional_local="abs(quantity * net_price_local)",
        net_notional_usd="abs(quantity * (net_price_local * inverse_fx))",
    ),
}
