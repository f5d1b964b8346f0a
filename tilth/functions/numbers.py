"""Helpers for parsing formatted numbers (``1.25M``, ``<0.1%``) and calculating percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_substr,
    replace,
    rint,
    substring_index,
    try_divide,
    when,
)

from tilth.functions.columns import ColumnOrName, as_column

# Matches a number within text, with optional minus, thousands separators, decimals and exponent.
NUMBER_PATTERN = r"-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
# Patterns for validating an entire field as a decimal number or a year.
DECIMAL_PATTERN = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
YEAR_PATTERN = r"\d{1,4}"

MILLION = 1e6


def extract_first_number(
    text: ColumnOrName, expected_suffix: str | None = None
) -> Column:
    """Extract the first number from a string, or return null if there is none.

    Suffixes never scale the number: ``850K`` parses as 850. ``expected_suffix`` (``M`` or ``%``)
    does not affect the result. It enables a fast path for plain numbers with that suffix, skipping
    the regex search that would otherwise dominate scan time.
    """
    text = as_column(text)
    matched_text = regexp_substr(text, lit(NUMBER_PATTERN))
    regex_value = replace(matched_text, lit(",")).try_cast("double")
    if expected_suffix is None:
        return regex_value
    # Casts also accept "NaN" and "0x1p3", so require a leading digit (":" sorts right after "9")
    # and exclude hex prefixes.
    is_decimal = (
        text.between("0", ":") & ~text.startswith("0x") & ~text.startswith("0X")
    )
    use_fast_path = text.endswith(expected_suffix) & is_decimal & ~text.contains(",")
    fast_path_value = substring_index(text, expected_suffix, 1).try_cast("double")
    return coalesce(when(use_fast_path, fast_path_value), regex_value)


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage string, e.g. ``12.5%`` as 12.5."""
    return extract_first_number(text, "%")


def parse_millions(text: ColumnOrName) -> Column:
    """Parse an acreage expressed in millions, such as ``1.25M``, into acres."""
    return extract_first_number(text, "M") * MILLION


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, with no trailing newline allowed."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return try_divide(part, total) * 100


def amount_from_percent(base: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return the given percentage of ``base``."""
    return as_column(base) * as_column(percent) / 100


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round half to even (banker's rounding) to match the published reports."""
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale
