"""Sets of years encoded as integer bitmasks.

A bitmask is partially aggregated before the shuffle and takes eight bytes regardless of group size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    zip_with,
)

from tilth.domain import YearSpan
from tilth.functions.columns import ColumnOrName, as_column

_MAX_YEARS = 62


def collect_year_set(year: ColumnOrName, span: YearSpan) -> Column:
    """Aggregate a group's years into a bitmask, ignoring years outside the span."""
    if len(span.years) > _MAX_YEARS:
        raise ValueError(f"a year set holds at most {_MAX_YEARS} years, not {span}")
    year = as_column(year)
    bit = call_function("shiftleft", lit(1).cast("bigint"), year - span.first)
    return bit_or(when(year.between(*span), bit).otherwise(0))


def has_year(years: ColumnOrName, year: ColumnOrName, span: YearSpan) -> Column:
    """Return whether the year set contains the given year."""
    year = as_column(year)
    return when(year.between(*span), getbit(years, year - span.first) == 1).otherwise(
        False
    )


def get_missing_years(years: ColumnOrName, span: YearSpan) -> Column:
    """Return a bitmask of the years in the span that are missing from the set."""
    return as_column(years).bitwiseXOR(2 ** len(span.years) - 1)


def find_year_runs(years: ColumnOrName, span: YearSpan) -> Column:
    """Return the runs of consecutive years, in order, as (length, first_year, last_year)."""
    years = as_column(years)

    def find_run_boundaries(neighbour_mask: Column) -> Column:
        boundary_mask = years.bitwiseAND(bitwise_not(neighbour_mask))
        all_years = sequence(lit(span.first), lit(span.last))
        return F.filter(all_years, lambda year: has_year(boundary_mask, year, span))

    return zip_with(
        find_run_boundaries(shiftleft(years, 1)),
        find_run_boundaries(shiftright(years, 1)),
        lambda first, last: struct(
            (last - first + 1).alias("length"),
            first.alias("first_year"),
            last.alias("last_year"),
        ),
    )
