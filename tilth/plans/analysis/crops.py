"""Cover-crop and conservation tillage adoption by crop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilth import domain
from tilth.functions.aggregates import known_sum, sum_where
from tilth.functions.labels import is_conservation, is_cover_crop, report_crop
from tilth.functions.numbers import percent_of
from tilth.plans.measures import union_practices


def adoption_by_crop(cover: DataFrame, tillage: DataFrame) -> DataFrame:
    """Compute the percentage of acres in cover crops and conservation tillage by year and crop.

    A null year or crop marks a subtotal over that dimension. The cube runs on a few hundred
    pre-aggregated rows, so the exports are scanned and grouped only once.
    """

    def adoption_percent(practice: str, is_adopted: Column) -> Column:
        is_practice = col("practice") == practice
        return percent_of(
            known_sum("acres", is_practice & is_adopted),
            sum_where("acres", is_practice),
        )

    is_mapped_year = col("year").between(*domain.MAPPED_YEARS)
    return (
        union_practices(cover, tillage)
        .filter(is_mapped_year & col("crop").isNotNull() & (col("area_acres") > 0))
        .groupBy("year", report_crop("crop").alias("crop"), "practice", "class_label")
        .agg(F.sum("area_acres").alias("acres"))
        .cube("year", "crop")
        .agg(
            adoption_percent(domain.COVER, is_cover_crop("class_label")).alias(
                "cover_crop_percent"
            ),
            adoption_percent(domain.TILLAGE, is_conservation("class_label")).alias(
                "conservation_percent"
            ),
        )
    )
