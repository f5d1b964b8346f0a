"""Audits for duplicate and revised exports, which are double-counted when rows are unioned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tilth.functions.aggregates import (
    known_sum,
    strict_mean,
    strict_sum,
    strict_sum_where,
)
from tilth.functions.labels import is_cover_crop
from tilth.operators.joins import natural_join
from tilth.operators.ordering import with_previous_row
from tilth.plans.editions import WATERSHED_YEAR, distinct_exports, flag_latest_export
from tilth.plans.measures import union_practices
from tilth.plans.reports.watershed import cover_crop_metrics, prepare_report_rows
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS

# Each row's two hashes are summed in chunks of this width, so 2**42 rows per file cannot overflow.
_DIGEST_CHUNK_BITS = 21
# Relative tolerance, well above the floating-point error caused by summation order.
_ACRES_TOLERANCE = 1e-9


def _file_digests(df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return each file's earliest export time, ``row_count`` and order-independent ``digest``."""
    data_columns = [
        name
        for name in df.columns
        if name not in (*file_keys, *EXPORT_METADATA_COLUMNS)
    ]
    # xxhash64 skips nulls, so add a null flag per column to capture which values are missing.
    hash_inputs = [*data_columns, *map(isnull, data_columns)]
    hashes = {f"hash_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    chunk_sums = [
        F.sum(shiftright(name, shift).bitwiseAND(2**_DIGEST_CHUNK_BITS - 1))
        for name in hashes
        for shift in (0, _DIGEST_CHUNK_BITS, 2 * _DIGEST_CHUNK_BITS)
    ]
    return (
        df.withColumns(hashes)
        .groupBy(*file_keys)
        .agg(
            F.min("exported_at").alias("exported_at"),
            count("*").alias("row_count"),
            concat_ws("-", *chunk_sums).alias("digest"),
        )
    )


def find_duplicate_files(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Find files with the same multiset of rows as an earlier file for the same practice.

    Files are matched on row count and a 126-bit digest that is partially aggregated before the
    shuffle, which avoids collecting a file's rows or comparing files pairwise.
    """
    digests = _file_digests(
        union_practices(cover, tillage), ["practice", "source_file"]
    )
    export = struct(*EXPORT_METADATA_COLUMNS)
    by_digest = digests.groupBy("practice", "row_count", "digest")
    originals = by_digest.agg(F.min(export).alias("original"))
    original_file = col("original.source_file").alias("original_file")
    return (
        natural_join(digests, originals, "inner")
        .filter(export != col("original"))
        .select("practice", "source_file", original_file, "row_count")
    )


def latest_cover_crop_report(cover: DataFrame) -> DataFrame:
    """Build the cover-crop report from only the latest export of each watershed-year.

    ``superseded_acres`` is the acreage that older exports add in the report over all exports.
    """
    export_totals = (
        prepare_report_rows(cover.filter(is_cover_crop()))
        .groupBy(*WATERSHED_YEAR, "crop", *EXPORT_METADATA_COLUMNS)
        .agg(
            strict_sum("acres").alias("acres"),
            strict_mean("cropland_acres").alias("cropland_acres"),
            F.sum("acres").alias("known_acres"),
        )
    )
    is_newest = col("is_newest")
    return (
        flag_latest_export(export_totals, distinct_exports(cover))
        .groupBy(col("huc8").alias("id_huc8"), "year", "crop")
        .agg(
            bool_or(is_newest).alias("in_newest"),
            F.max(when(is_newest, col("acres"))).alias("acres"),
            F.max(when(is_newest, col("cropland_acres"))).alias("cropland_acres"),
            known_sum("known_acres", ~is_newest).alias("superseded_acres"),
        )
        .filter("in_newest")
        .select("id_huc8", "year", "crop", *cover_crop_metrics(), "superseded_acres")
    )


def _change_type() -> Column:
    """Classify a cell as added, removed or changed between two exports, or null if unchanged."""
    old, new = col("old_acres"), col("new_acres")
    exceeds_tolerance = F.abs(new - old) > _ACRES_TOLERANCE * greatest(
        F.abs(old), F.abs(new)
    )
    return (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when((old.isNull() != new.isNull()) | exceeds_tolerance, "changed")
    )


def find_revisions(tillage: DataFrame) -> DataFrame:
    """Find the cells (crop and class) added, removed or changed by each watershed-year export.

    Each export is compared with the previous one. Its rows join to at most two export pairs, and
    old and new totals are computed in a single aggregation. Watershed-years with only one export
    are therefore never summed, and the data rows are never sorted.
    """
    cell_keys = ("crop", "tillage_method")
    exports = distinct_exports(tillage)
    pair_sides = array(
        struct(
            "previous.exported_at", "previous.source_file", lit(False).alias("is_new")
        ),
        struct("exported_at", "source_file", lit(True).alias("is_new")),
    )
    export_pairs = with_previous_row(
        exports, WATERSHED_YEAR, EXPORT_METADATA_COLUMNS
    ).select(
        *WATERSHED_YEAR,
        col("source_file").alias("new_file"),
        col("exported_at").alias("new_at"),
        col("previous.source_file").alias("previous_file"),
        inline(pair_sides),
    )
    group_keys = [*WATERSHED_YEAR, "new_file", "new_at", *cell_keys, "previous_file"]
    is_new = col("is_new")
    return (
        tillage.join(export_pairs.hint("shuffle_hash"), exports.columns)
        .groupBy(*group_keys)
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            strict_sum_where("area_acres", ~is_new).alias("old_acres"),
            strict_sum_where("area_acres", is_new).alias("new_acres"),
        )
        .select(
            *group_keys, _change_type().alias("change_kind"), "old_acres", "new_acres"
        )
        .filter(col("change_kind").isNotNull())
        .withColumnsRenamed({"new_file": "source_file", "new_at": "exported_at"})
    )
