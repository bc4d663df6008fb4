"""Weekday arithmetic and parsing of manually entered dates. Weekdays are Monday to Friday; holidays are ignored."""

from datetime import date, timedelta

from afterfill.functions.sql import array_literal

# Activity up to this time of day still belongs to the previous weekday's session.
OVERNIGHT_END = "06:25:00"
# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"
# Eight-digit values are parsed as yyyyMMdd only within this year range.
FIRST_YEAR, LAST_YEAR = 1976, 2099
# Two-digit years at or above this value are in the 1900s.
CENTURY_PIVOT = 69
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def _calendar_day_offset(weekday: int, count: int) -> int:
    """Return the calendar-day offset from a day of the week (Monday is 0) to ``count`` weekdays after or before it."""
    if count == 0:
        return 0
    anchor = min(weekday, 4 if count > 0 else 5)
    return anchor - weekday + count + 2 * ((anchor + count) // 5)


def shift_weekdays(day: date, count: int) -> date:
    """Shift a Python date by ``count`` weekdays. The equivalent of ``add_weekdays`` for run parameters."""
    return day + timedelta(_calendar_day_offset(day.weekday(), count))


def add_weekdays(day: str, count: int) -> str:
    """Add ``count`` weekdays to ``day``; a negative count moves backwards."""
    return f"date_add({day}, {array_literal(_calendar_day_offset(weekday, count) for weekday in range(7))}[weekday({day})])"


def is_weekday(day: str) -> str:
    return f"(weekday({day}) < 5)"


def is_month_end(day: str, last_weekday: bool = False) -> str:
    """Check whether ``day`` is the last calendar day of its month, or the last weekday if ``last_weekday`` is set."""
    if last_weekday:
        return f"({day} = {add_weekdays(f'date_add(last_day({day}), 1)', -1)})"
    return f"({day} = last_day({day}))"


def previous_month_label(day: str) -> str:
    """Format the month before ``day`` as a label, e.g. ``Oct 24``."""
    return f"date_format(add_months({day}, -1), 'MMM yy')"


def format_compact_date(day: str) -> str:
    return f"date_format({day}, 'yyyyMMdd')"


def timestamp_at(day: str, time_of_day: str) -> str:
    """Build a ``timestamp_ntz`` from a date and time of day. Hours may exceed 24 to roll over to the next day."""
    return f"(CAST({day} AS timestamp_ntz) + INTERVAL '{time_of_day}' HOUR TO SECOND)"


def trading_date(timestamp: str) -> str:
    """Return the trading date of a timestamp. Overnight and weekend activity belongs to the previous weekday."""
    day = f"CAST({timestamp} AS date)"
    return f"IF({is_weekday(day)} AND {timestamp} > {timestamp_at(day, OVERNIGHT_END)}, {day}, {add_weekdays(day, -1)})"


def split_date_text(text: str) -> str:
    """Truncate a date string at its first space and split it on slash, hyphen or backslash, in that precedence."""
    token = f"substring_index(trim({text}), ' ', 1)"
    return (
        f"CASE WHEN contains({token}, '/') THEN split({token}, '/') "
        rf"WHEN contains({token}, '-') THEN split({token}, '-') ELSE split({token}, r'\\') END"
    )


def parse_date_parts(parts: str, month_first: bool = False) -> str:
    """Parse the output of ``split_date_text`` as yyyyMMdd, a spreadsheet serial, d-MMM-y, y-M-d, or d-M-y / M-d-y."""
    first, second, third = (f"get({parts}, {index})" for index in range(3))
    month_from_name = (
        f"CAST(array_position({array_literal(MONTHS)}, lower({second})) AS string)"
    )
    day, month = (second, first) if month_first else (first, second)
    return rf"""CASE
        WHEN size({parts}) = 1 AND {first} RLIKE r'^[0-9]{{8}}\z'
            THEN IF(left({first}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}', try_to_date({first}, 'yyyyMMdd'), NULL)
        WHEN size({parts}) = 1 AND {first} RLIKE r'^[0-9]{{1,5}}\z'
            THEN date_add(DATE '{SERIAL_EPOCH}', try_cast({first} AS int))
        WHEN size({parts}) <> 3 THEN NULL
        WHEN {second} RLIKE r'^[A-Za-z]{{3}}\z' THEN {_date_from_digits(third, month_from_name, first)}
        WHEN length({first}) = 4 THEN {_date_from_digits(first, second, third)}
        ELSE {_date_from_digits(third, month, day)} END"""


def _date_from_digits(year: str, month: str, day: str) -> str:
    century = f"CASE WHEN length({year}) <> 2 THEN '' WHEN {year} >= '{CENTURY_PIVOT}' THEN '19' ELSE '20' END"
    text = f"concat({century}, {year}, '-', {month}, '-', {day})"
    return rf"try_cast(regexp_extract({text}, r'^(?!0000)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}\z', 0) AS date)"
