"""Parsing, casting and formatting of accounting amounts."""

MONEY_TYPE = "decimal(20,4)"

_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_amount(text: str, number_type: str = "double") -> str:
    """Parse a trimmed amount string: ``(1,234.50)`` is negative, a single dash is zero, and invalid input is null."""
    signed = (
        f"CASE WHEN {text} = '-' THEN '0' "
        f"WHEN startswith({text}, '(') THEN '-' || replace(substring({text}, 2), ')') ELSE {text} END"
    )
    return f"try_cast(regexp_extract(replace({signed}, ','), r'{_DECIMAL_PATTERN}', 0) AS {number_type})"


def to_money(number: str) -> str:
    """Cast ``number`` to the decimal type used for cash and quantities, rounding half up to four places."""
    return f"CAST({number} AS {MONEY_TYPE})"


def format_plain_number(number: str) -> str:
    """Format ``number`` without an exponent, thousands separators or trailing zeros, as external loaders expect."""
    return f"format_number({number}, '0.##########')"
