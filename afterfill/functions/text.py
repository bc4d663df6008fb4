"""String functions shared by report, security master and mail processing."""

from string import ascii_lowercase, ascii_uppercase

from afterfill.functions.sql import is_in

# Placeholders that brokers and data vendors use for missing values.
MISSING_TOKENS = ("", "nan", "NULL", "NO_ID", "@NA", "#N/A", "Inf", "-Inf")


def null_if_missing(text: str) -> str:
    """Replace missing-value placeholders with null."""
    return f"IF({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return (
        f"IF(octet_length({text}) = length({text}), lower({text}), "
        f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )


def number_to_letters(number: str, max_letters: int = 9) -> str:
    """Convert a number to spreadsheet column letters: 1 is a, 26 is z, 27 is aa. Nine letters cover over 5 * 10^12."""
    letters = []
    for position in reversed(range(max_letters)):
        offset = sum(26**exponent for exponent in range(position + 1))
        letters.append(
            f"IF({number} >= {offset}, chr(97 + (({number} - {offset}) DIV {26**position}) % 26), '')"
        )
    return f"concat({', '.join(letters)})"
