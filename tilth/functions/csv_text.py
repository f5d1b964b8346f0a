"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader applies one header to all files in a scan and does not expose each record's
field count. Delivered exports need per-file headers and field counts, so they are parsed with
these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

from tilth import domain
from tilth.functions.columns import ColumnOrName, as_column

_PADDING = " \t"
_BYTE_ORDER_MARK = "\ufeff"
# A field may start with a quoted section, which can contain commas, newlines and doubled quotes.
# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack.
_FIELD = r'[ \t]*+(?:"[^"]*+")*+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: ColumnOrName) -> Column:
    """Split file contents into records, header first, dropping line endings and blank lines."""
    text = ltrim(text, lit(_BYTE_ORDER_MARK))
    quoted_lines = regexp_extract_all(text, lit(_RECORD), 0)
    lines = when(text.contains('"'), quoted_lines).otherwise(split(text, "\n"))
    records = transform(lines, lambda line: rtrim(line, lit("\r")))
    return F.filter(records, lambda record: rtrim(record) != "")


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes and whitespace."""
    record = as_column(record)
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def trim_padding(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return trim(text, lit(_PADDING))


def field_text(field: ColumnOrName) -> Column:
    """Unquote a raw field, then trim it."""
    field = as_column(field)
    inner_text = regexp_replace(field, r'(?s)\A[ \t]*"(.*)"[ \t]*\z', "$1")
    unquoted = replace(inner_text, lit('""'), lit('"'))
    return trim_padding(when(field.contains('"'), unquoted).otherwise(field))


def missing_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings and the CSV null marker to null."""
    text = as_column(text)
    return when(~text.isin("", domain.MISSING_TEXT), text)
