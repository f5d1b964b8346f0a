"""Helpers for recoding crop and class labels. Matching is case- and whitespace-sensitive."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    translate,
    try_element_at,
    when,
)

from tilth import domain
from tilth.functions.columns import ColumnOrName, as_column


def report_crop(crop: ColumnOrName) -> Column:
    """Map a crop to its reporting category, grouping small grain under "Other"."""
    crop = as_column(crop)
    return when(crop == domain.SMALL_GRAIN, domain.OTHER_CROP).otherwise(crop)


def is_cover_crop(winter_cover: ColumnOrName = "winter_cover") -> Column:
    """Check whether a winter-cover label indicates a cover crop."""
    return as_column(winter_cover) == domain.COVER_CROP


def is_cover_crop_practice(practice_name: ColumnOrName = "practice_name") -> Column:
    """Check whether a cost-share practice name contains the cover-crop label."""
    return as_column(practice_name).contains(domain.COVER_CROP)


def merge_conservation(tillage_method: ColumnOrName) -> Column:
    """Map labels for over 30% residue to conservation tillage, leaving others unchanged."""
    label = as_column(tillage_method)
    return when(
        label.contains(domain.CONSERVATION_MARKER), domain.CONSERVATION
    ).otherwise(label)


def is_conservation(tillage_method: ColumnOrName = "tillage_method") -> Column:
    """Check whether a tillage label counts as conservation tillage."""
    return merge_conservation(tillage_method) == domain.CONSERVATION


def restrict_to(label: ColumnOrName, levels: Iterable[str]) -> Column:
    """Return the label if it is in ``levels``, otherwise null."""
    label = as_column(label)
    return when(label.isin(*levels), label)


def residue_class(tillage_method: ColumnOrName = "tillage_method") -> Column:
    """Map a tillage label to one of the three reporting classes, or null if none matches."""
    return restrict_to(
        merge_conservation(tillage_method), domain.RESIDUE_CLASSES.values()
    )


def level_rank(label: ColumnOrName, levels: Iterable[str]) -> Column:
    """Return the label's 1-based position in ``levels`` as a sort key, or null if not found."""
    return nullif(array_position(lit(list(levels)), as_column(label)), lit(0))


def leading_words(text: ColumnOrName, count: int) -> Column:
    """Return the first ``count`` words, split on single spaces, or null if there are fewer."""
    has_enough_words = substring_index(text, " ", count - 1) != as_column(text)
    return when(has_enough_words, substring_index(text, " ", count))


def join_words(*parts: ColumnOrName) -> Column:
    """Concatenate the parts with spaces, writing nulls as ``NA`` instead of skipping them."""
    return concat_ws(" ", *[coalesce(part, lit(domain.MISSING_TEXT)) for part in parts])


def underscored(text: ColumnOrName) -> Column:
    """Replace every space with an underscore."""
    return replace(text, lit(" "), lit("_"))


def acres_column_name(label: ColumnOrName) -> Column:
    """Build the pivot column name for a class, e.g. ``acres_no_cover`` for "No Cover Crop".

    Null and single-word labels map to ``acres_na``. Only ASCII letters are lowercased.
    """
    name = underscored(join_words(lit("acres"), leading_words(label, 2)))
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def normalise_label(label: ColumnOrName) -> Column:
    """Normalise a label for matching by keeping only ASCII letters and digits, lowercased."""
    return lower(regexp_replace(label, "[^A-Za-z0-9]", ""))


def canonicalise_label(label: ColumnOrName, known_labels: Sequence[str]) -> Column:
    """Map a spelling variant to its canonical label, leaving unmatched labels unchanged."""
    label_map = map_from_arrays(
        array(*[normalise_label(lit(text)) for text in known_labels]),
        lit(list(known_labels)),
    )
    canonical_label = try_element_at(label_map, normalise_label(label))
    return coalesce(restrict_to(label, known_labels), canonical_label, label)
