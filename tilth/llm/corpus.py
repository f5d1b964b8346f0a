"""Corpus table helpers and the document key used to join results back to their source rows."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``NAME.parquet`` from the data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(name, lit("")).alias(name)


def document_key() -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text`` of each row."""
    return documents.select(document_key(), text_or_empty())


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns in ``row`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
