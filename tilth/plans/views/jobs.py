"""Views of individual pipeline steps, for tracing how a report value was derived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tilth import domain
from tilth.functions import codes, labels, numbers
from tilth.functions.aggregates import strict_mean
from tilth.operators.areas import roll_up
from tilth.operators.headers import rename_by_position, select_column_range
from tilth.operators.joins import natural_join
from tilth.operators.reshape import spread, union_by_name
from tilth.plans.funding import with_report_keys
from tilth.plans.measures import MEASURES, measure_district_rows, with_class_label
from tilth.plans.reports import comparison, watershed, wide, writer
from tilth.sources.csv_files import read_csv, write_csv
from tilth.sources.deliveries import delivered_exports
from tilth.sources.exports import export_rows
from tilth.sources.schemas import (
    COST_SHARE,
    DISTRICT_COVER,
    DISTRICT_TILLAGE,
    EXPORT_METADATA_COLUMNS,
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
    Table,
)
from tilth.sources.sinks import publish, read_back, write_table
from tilth.sources.tables import DataDir, read_table, read_tables
from tilth.workspace import new_workspace_path, resolve_output_path

# File input and output


def chosen_exports(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the paths and sizes of the files that the jobs read: all non-empty exports."""
    with delivered_exports(spark, data_dir) as exports:
        manifest = exports.select("file_path", "file_bytes")
        return write_table(
            manifest, resolve_output_path(spark, out_dir, "chosen_exports.parquet")
        )


def delivered_tillage(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the delivered tillage records as read, parsing each file with its own header."""
    with delivered_exports(spark, data_dir, domain.TILLAGE) as exports:
        rows = export_rows(exports).drop("winter_cover")
        return write_table(
            rows, resolve_output_path(spark, out_dir, "delivered_tillage.parquet")
        )


def district_rows_as_csv(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write district tillage to CSV with numeric measures for spreadsheets, and read it back."""
    table = Table(
        "district_tillage_in_acres",
        {"year": "int", "tillage_method": "string", "crd_name": "string"}
        | dict.fromkeys(MEASURES, "double"),
    )
    parsed = measure_district_rows(read_table(spark, data_dir, DISTRICT_TILLAGE))
    path = resolve_output_path(spark, out_dir, f"{table.name}.csv")
    write_csv(parsed.select(*table.columns), path)
    return read_csv(spark, path, table)


def published_model_input(
    spark: SparkSession, data_dir: DataDir, publish_dir: str | None = None
) -> DataFrame:
    """Publish the high-residue model input to the shared destination as Parquet."""
    report = watershed.high_residue_report(source_class_cells(spark, data_dir))
    destination = publish_dir or new_workspace_path(spark)
    return read_back(
        report, publish(report, destination, writer.HIGH_RESIDUE.name, "parquet")
    )


# Report input rows


def cover_crop_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cover rows classified as cover crop."""
    return read_table(spark, data_dir, WATERSHED_COVER).filter(labels.is_cover_crop())


def corn_and_bean_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the tillage rows for the crops included in the model input."""
    tillage = read_table(spark, data_dir, WATERSHED_TILLAGE)
    return tillage.filter(col("crop").isin(*domain.MODEL_CROPS))


def cover_crop_cost_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cost-share rows for cover-crop practices."""
    return read_table(spark, data_dir, COST_SHARE).filter(
        labels.is_cover_crop_practice()
    )


def compared_cost_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cost-share rows for the years that are compared with observed acres."""
    cost_share = read_table(spark, data_dir, COST_SHARE)
    return cost_share.filter(col("applied_year").between(*domain.COMPARED_YEARS))


def cost_share_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each cost-share row with the watershed, year and amount that the reports use."""
    return with_report_keys(read_table(spark, data_dir, COST_SHARE)).select(
        "record_id", col("practice_name").alias("practice"), "id_huc8", "year", "amount"
    )


def record_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count cost-share rows per record ID, with IDs as text for sharing with the other office."""
    cost_share = read_table(spark, data_dir, COST_SHARE)
    row_counts = cost_share.groupBy("record_id").agg(count("*").alias("row_count"))
    return row_counts.withColumn("record_id", codes.id_as_text("record_id"))


def tillage_provenance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the watershed, year and source export of each tillage row."""
    return read_table(spark, data_dir, WATERSHED_TILLAGE).select(
        "huc8", "year", *EXPORT_METADATA_COLUMNS
    )


def tillage_as_exported(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the tillage rows without the export metadata columns."""
    return read_table(spark, data_dir, WATERSHED_TILLAGE).drop(*EXPORT_METADATA_COLUMNS)


def districts_with_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add a state column to the district cover rows so they can be unioned with other states."""
    return read_table(spark, data_dir, DISTRICT_COVER).withColumn(
        "state", lit(domain.STATE)
    )


def all_district_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union both district exports by column name, filling missing columns with nulls."""
    return union_by_name(read_tables(spark, data_dir, DISTRICT_COVER, DISTRICT_TILLAGE))


def all_watershed_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union both watershed tables with a common class label column."""
    tables = read_tables(spark, data_dir, WATERSHED_COVER, WATERSHED_TILLAGE)
    return union_by_name(rows.transform(with_class_label) for rows in tables)


def districts_in_plain_words(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the district tillage export with descriptive column names."""
    names = [
        "year",
        "class_label",
        "district",
        "area_millions",
        "cropland_millions",
        "percent",
    ]
    return rename_by_position(read_table(spark, data_dir, DISTRICT_TILLAGE), names)


# Label and code mappings


def _crosswalk(rows: DataFrame, column: str, mapped_value: Column) -> DataFrame:
    """Return each distinct value of a column with its row count and mapped value."""
    return (
        rows.groupBy(column)
        .agg(count("*").alias("row_count"))
        .select("*", mapped_value)
    )


def crop_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each crop label to the crop group used in the reports."""
    crop = labels.report_crop("crop").alias("report_crop")
    return _crosswalk(read_table(spark, data_dir, WATERSHED_TILLAGE), "crop", crop)


def merged_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each tillage label to its value after the conservation labels are merged."""
    merged = labels.merge_conservation("tillage_method").alias("merged_label")
    return _crosswalk(
        read_table(spark, data_dir, WATERSHED_TILLAGE), "tillage_method", merged
    )


def label_classes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each tillage label to its residue class, or null if it has none."""
    residue_class = labels.residue_class().alias("residue_class")
    return _crosswalk(
        read_table(spark, data_dir, WATERSHED_TILLAGE), "tillage_method", residue_class
    )


def practice_kinds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each cost-share practice with a flag for whether it is a cover crop."""
    is_cover_crop = labels.is_cover_crop_practice().alias("is_cover_crop")
    return _crosswalk(
        read_table(spark, data_dir, COST_SHARE), "practice_name", is_cover_crop
    )


def short_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each tillage label to its two-word short form for wide tables."""
    short_label = labels.leading_words("tillage_method", 2).alias("short_label")
    return _crosswalk(
        read_table(spark, data_dir, WATERSHED_TILLAGE), "tillage_method", short_label
    )


def cover_headings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each winter-cover label to its acreage column heading for printed tables."""
    words = labels.leading_words("winter_cover", 2)
    heading = labels.join_words(lit("Acres"), words).alias("heading")
    return _crosswalk(
        read_table(spark, data_dir, WATERSHED_COVER), "winter_cover", heading
    )


def watershed_file_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each watershed name to an underscored form for file and sheet names."""
    name = labels.underscored("huc8_name").alias("file_name")
    return _crosswalk(read_table(spark, data_dir, WATERSHED_COVER), "huc8_name", name)


def subwatershed_parents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each cost-share subwatershed code to its parent watershed."""
    parent = codes.get_parent_code("huc12_code").alias("id_huc8")
    return _crosswalk(read_table(spark, data_dir, COST_SHARE), "huc12_code", parent)


# Row-level calculations


def measured_cover_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cover rows prepared for reporting, with measures parsed and crops regrouped."""
    prepared = watershed.prepare_report_rows(
        read_table(spark, data_dir, WATERSHED_COVER)
    )
    return prepared.select("huc8", "year", "crop", "winter_cover", *MEASURES)


def recomputed_percents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each cover row's reported percent alongside the percent recomputed from its acres."""
    percent = numbers.percent_of("acres", "cropland_acres")
    return measured_cover_rows(spark, data_dir).withColumn(
        "recomputed_percent", percent
    )


def rounded_percents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add each cover row's recomputed percent rounded half to even, as in the reports."""
    rounded = numbers.round_half_even("recomputed_percent")
    return recomputed_percents(spark, data_dir).withColumn("rounded_percent", rounded)


def district_rows_in_acres(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert the district cover rows from millions of acres to acres."""
    parsed = measure_district_rows(read_table(spark, data_dir, DISTRICT_COVER))
    return parsed.select("crd_name", "year", "crop", "winter_cover", *MEASURES)


def implied_district_acres(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each district cover row's acres alongside those implied by its reported percent."""
    implied = numbers.amount_from_percent("cropland_acres", "reported_percent")
    return district_rows_in_acres(spark, data_dir).withColumn("implied_acres", implied)


# Intermediate aggregates


def observed_cover_acres(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum cover-crop acres by watershed and year: the observed side of the comparison."""
    return comparison.observed_acres(read_table(spark, data_dir, WATERSHED_COVER))


def funded_cover_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum cover-crop cost share by watershed and year: the funded side of the comparison."""
    return comparison.funded_amounts(read_table(spark, data_dir, COST_SHARE))


def observed_or_funded(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the full outer join of observed acres and funded amounts across all years."""
    observed = observed_cover_acres(spark, data_dir)
    funded = funded_cover_amounts(spark, data_dir)
    return natural_join(observed, funded, "full")


def mean_croplands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Average the cropland acres repeated across tillage rows, by watershed and year."""
    cropland = strict_mean(numbers.parse_millions("lod_map_acres")).alias(
        "cropland_acres"
    )
    tillage = read_table(spark, data_dir, WATERSHED_TILLAGE)
    return tillage.groupBy(col("huc8").alias("id_huc8"), "year").agg(cropland)


def observed_with_cropland(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join observed cover-crop acres with the mean cropland acres from the tillage map."""
    observed = observed_cover_acres(spark, data_dir)
    croplands = mean_croplands(spark, data_dir)
    return natural_join(observed, croplands, "left")


def source_class_cells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate acres, cropland and percent by watershed, year, source class and crop."""
    return watershed.tillage_cells(read_table(spark, data_dir, WATERSHED_TILLAGE))


def high_residue_cells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the high-residue source-class totals for all crops."""
    is_high_residue = col("tillage_method").contains(domain.HIGH_RESIDUE_MARKER)
    return source_class_cells(spark, data_dir).filter(is_high_residue)


def residue_class_cells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the source-class totals by residue class, before any rounding."""
    return watershed.merge_classes(source_class_cells(spark, data_dir))


def state_winter_cover(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up districts to state level for every winter-cover class, not only cover crop."""
    return roll_up(
        district_rows_in_acres(spark, data_dir), ["year", "winter_cover"], "crd_name"
    )


def tillage_report_acres(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select the tillage report columns used in the wide report."""
    report = watershed.tillage_report(source_class_cells(spark, data_dir))
    return select_column_range(report, "id_huc8", "tillage_acres")


def tillage_side_by_side(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pivot the tillage report's acres to one column per class, excluding cover crop."""
    acres = tillage_report_acres(spark, data_dir)
    keys = ["id_huc8", "year", "crop"]
    return spread(acres, keys, "tillage_method", "tillage_acres", wide.TILLAGE_COLUMNS)


def cover_report_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cover-crop report sorted for publishing, without writing it."""
    report = watershed.cover_crop_report(read_table(spark, data_dir, WATERSHED_COVER))
    return writer.COVER_CROP.in_order(report)


def tillage_report_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the tillage report sorted for publishing (classes by residue), without writing it."""
    return writer.TILLAGE.in_order(
        watershed.tillage_report(source_class_cells(spark, data_dir))
    )
