"""Normalisation of security identifiers: tickers, SEDOLs and RICs."""

from afterfill.functions.sql import literal, map_codes

# Maps local exchange codes to their country's composite code.
COMPOSITE_EXCHANGES = {
    **dict.fromkeys(("JT", "JM", "JS", "JF", "JI", "JJ", "JE", "JW", "JU"), "JP"),
    **dict.fromkeys(("IS", "IB"), "IN"),
    **dict.fromkeys(("AT", "AH"), "AU"),
    **dict.fromkeys(("KP", "KQ"), "KS"),
    **dict.fromkeys(("CG", "CS"), "CH"),
}
# Substrings that identify internal codes used in place of a SEDOL. These codes are never truncated.
SYNTHETIC_SEDOL_MARKERS = ("_CASH_", "_FRWD_", "_SWAP_")
# Weights of the six characters used to compute the SEDOL check digit.
SEDOL_WEIGHTS = (1, 3, 1, 7, 3, 9)
# Replacements, applied in order, that convert the administrator's swap identifier to a RIC.
ADMIN_RIC_REPLACEMENTS = (
    (".USDDEC30", ""),
    ("_N", "_n"),
    ("F.BK", "_f.BK"),
    ("N.BK", "_n.BK"),
)


def strip_equity_suffix(code: str) -> str:
    """Remove the trailing `` Equity`` from a ticker."""
    return f"IF(endswith({code}, ' Equity'), left({code}, length({code}) - 7), {code})"


def is_future(ticker: str) -> str:
    return f"contains({ticker}, '=')"


def generic_ticker(ticker: str) -> str:
    """Drop a future's contract month, e.g. ``ABC=Z4 IS`` becomes ``ABC= IS``. Other tickers are unchanged."""
    return f"IF({is_future(ticker)}, substring_index({ticker}, '=', 1) || '= IS', {ticker})"


def composite_ticker(ticker: str) -> str:
    """Map a ticker's exchange suffix to the composite exchange code. Futures return their generic ticker."""
    exchange = f"substring_index({ticker}, ' ', -1)"
    root = f"left({ticker}, length({ticker}) - length({exchange}))"
    composite = f"{root} || {map_codes(exchange, COMPOSITE_EXCHANGES, exchange)}"
    return f"IF({is_future(ticker)}, {generic_ticker(ticker)}, {composite})"


def ticker_from_words(tokens: str) -> str:
    """Build a ticker (root and composite exchange) from its tokens. Futures and bonds keep their second token."""
    root = f"get({tokens}, 0)"
    second = f"get({tokens}, 1)"
    exchange = f"upper({second})"
    return f"""CASE
        WHEN {second} IS NULL OR (size({tokens}) = 2 AND {exchange} = 'EQUITY') THEN {root}
        WHEN {is_future(root)} OR {second} = 'Corp' THEN {root} || ' ' || {second}
        ELSE {root} || ' ' || {map_codes(exchange, COMPOSITE_EXCHANGES, exchange)} END"""


def strip_sedol_check_digit(sedol: str) -> str:
    """Remove the check digit from a non-synthetic, seven-character SEDOL. Other values are unchanged."""
    return f"IF(length({sedol}) = 7 AND NOT contains({sedol}, '_'), left({sedol}, 6), {sedol})"


def sedol_key(sedol: str) -> str:
    """Return the security master join key for a SEDOL: its first six characters, or the full synthetic code."""
    is_synthetic = " OR ".join(
        f"contains({sedol}, {literal(marker)})" for marker in SYNTHETIC_SEDOL_MARKERS
    )
    return f"IF({is_synthetic}, {sedol}, left({sedol}, 6))"


def append_sedol_check_digit(sedol: str) -> str:
    """Append the check digit. Synthetic codes are unchanged, and an invalid SEDOL returns null."""
    weighted_sum = " + ".join(
        f"{weight} * CAST(conv(substring({sedol}, {position}, 1), 36, 10) AS int)"
        for position, weight in enumerate(SEDOL_WEIGHTS, 1)
    )
    return (
        f"CASE WHEN startswith({sedol}, '_') THEN {sedol} "
        rf"WHEN {sedol} RLIKE r'^[0-9A-Z&&[^AEIOU]]{{6}}\z' THEN {sedol} || CAST(pmod(-({weighted_sum}), 10) AS string) END"
    )


def normalise_thai_ric(ric: str, ticker: str) -> str:
    """Convert the RICs of Thai foreign-board shares and depositary receipts to the form brokers report."""
    root = f"substring_index({ric}, '.BK', 1)"
    return (
        f"CASE WHEN NOT contains({ric}, '.BK') THEN {ric} "
        f"WHEN contains({ticker}, '/F TB') THEN {root} || '_f.BK' "
        f"WHEN contains({ticker}, '-R TB') THEN {root} || '_n.BK' ELSE {ric} END"
    )


def admin_id_to_ric(security_id: str) -> str:
    """Convert the administrator's swap identifier to a RIC."""
    for old, new in ADMIN_RIC_REPLACEMENTS:
        security_id = f"replace({security_id}, {literal(old)}, {literal(new)})"
    return security_id
