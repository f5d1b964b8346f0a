"""Spelling consistency checks for labels and watershed names across the exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit, when

from tilth import domain
from tilth.functions.aggregates import known_sum, most_frequent
from tilth.functions.columns import nested_literal
from tilth.functions.labels import normalise_label
from tilth.operators.joins import natural_join
from tilth.plans.measures import CLASS_COLUMNS, union_practices
from tilth.workspace import checkpoint_rows


def find_label_variants(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Return each crop and class label with its row count, acres and most frequent variant.

    Variants differ only in case and in characters other than ASCII letters and digits.
    """
    totals = (
        union_practices(cover, tillage)
        .groupBy("practice", "crop", "class_label")
        .agg(count("*").alias("rows"), F.sum("area_acres").alias("acres"))
    )
    class_column = nested_literal(CLASS_COLUMNS, "map<string, string>")[col("practice")]
    labels = create_map(lit("crop"), "crop", class_column, "class_label")
    variants = checkpoint_rows(
        totals.select(
            "practice", explode(labels).alias("column_name", "label"), "rows", "acres"
        )
        .groupBy("practice", "column_name", "label")
        .agg(F.sum("rows").alias("row_count"), known_sum("acres").alias("known_acres"))
        .withColumn("spelling", normalise_label("label"))
    )
    canonical_labels = variants.groupBy("practice", "column_name", "spelling").agg(
        most_frequent("label", "row_count").alias("usual_label")
    )
    return natural_join(variants, canonical_labels, "inner").drop("spelling")


def build_watershed_directory(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Return one row per watershed code with its most frequent name, year range and file counts.

    Grouping sets produce each watershed's per-name and per-file rows in a single scan, and a
    final aggregation counts both.
    """
    mapped_year = when(col("year").between(*domain.MAPPED_YEARS), col("year"))
    coverage_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.max("last_exported_at").alias("last_exported_at"),
    ]
    names_and_files = (
        union_practices(cover, tillage)
        .filter(col("huc8").isNotNull())
        .groupBy("huc8", "huc8_name", "practice", "source_file")
        .agg(
            count("*").alias("rows"),
            F.min(mapped_year).alias("first_year"),
            F.max(mapped_year).alias("last_year"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .groupingSets(
            [["huc8", "huc8_name"], ["huc8", "practice", "source_file"]],
            "huc8",
            "huc8_name",
            "practice",
            "source_file",
        )
        .agg(F.sum("rows").alias("rows"), *coverage_aggs)
    )
    first_year, last_year, last_exported_at = coverage_aggs
    return names_and_files.groupBy("huc8").agg(
        most_frequent("huc8_name", "rows").alias("huc8_name"),
        count("huc8_name").alias("name_count"),
        first_year,
        last_year,
        count_if(col("practice") == domain.COVER).alias("cover_files"),
        count_if(col("practice") == domain.TILLAGE).alias("tillage_files"),
        last_exported_at,
    )
