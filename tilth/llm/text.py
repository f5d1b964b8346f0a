"""ASCII-only text normalisation, so results do not depend on the Unicode version."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII-only text, ``lower`` gives the same result and is much faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return regexp_replace(text, f"[{WHITE_SPACE}]", "")


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)
