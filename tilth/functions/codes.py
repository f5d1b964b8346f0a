"""Helpers for hydrologic unit codes (HUCs): digit strings with significant leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    rint,
    substring,
    trim,
    when,
)

from tilth import domain
from tilth.functions.columns import ColumnOrName, as_column
from tilth.functions.numbers import is_full_match

# Matches a code that a spreadsheet coerced to a number, with optional fraction and exponent.
_NUMERIC_CODE_PATTERN = r"\A(\d+(?:\.\d+)?)(?:[eE][-+]?\d+)?\z"


def is_valid_code(code: ColumnOrName, digits: int = domain.WATERSHED_DIGITS) -> Column:
    """Check whether a code is exactly ``digits`` ASCII digits. Return null for a null code."""
    return is_full_match(code, rf"\d{{{digits}}}")


def get_parent_code(
    code: ColumnOrName, digits: int = domain.WATERSHED_DIGITS
) -> Column:
    """Return the code of the parent hydrologic unit, at the watershed level by default."""
    return substring(code, 1, digits)


def id_as_text(number: ColumnOrName) -> Column:
    """Format a numeric ID as digits, avoiding a direct cast's E notation (``1.0230003E7``)."""
    return as_column(number).cast("decimal(20, 0)").cast("string")


def repair_code(code: ColumnOrName, digits: int = domain.WATERSHED_DIGITS) -> Column:
    """Restore a code that was coerced to a number, or return null if it is unrecoverable.

    ``7010203``, ``7010203.0`` and ``7.010203E6`` all become ``07010203``; valid codes are
    unchanged. The exact value must be an integer with ``digits`` or ``digits - 1`` digits.
    """
    code = as_column(code)
    mantissa = replace(regexp_extract(code, _NUMERIC_CODE_PATTERN, 1), lit("."))
    # Limit the significant digits so that the cast cannot round a fraction to an integer.
    is_safe_cast = length(trim(mantissa, lit("0"))).between(1, digits)
    value = code.try_cast("double")
    can_repair = (
        is_safe_cast
        & (value == rint(value))
        & value.between(10 ** (digits - 2), 10**digits - 1)
    )
    return when(is_valid_code(code, digits), code).when(
        can_repair, lpad(id_as_text(value), digits, "0")
    )
