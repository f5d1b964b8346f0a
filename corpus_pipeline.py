"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the document schema. Each output is written as Parquet to the shared
workspace before the next stage reads it, so executor loss never recomputes a completed stage.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tilth.llm import decontamination, language, line_dedup, near_dedup, packing
from tilth.llm.corpus import read_corpus_table
from tilth.llm.jobs import PACKED_END_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from tilth.llm.minhash import Similarity
from tilth.llm.tokens import Encoder
from tilth.sources.sinks import write_table
from tilth.workspace import new_workspace_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts in unknown languages."""
    return language.filter_by_language_score(docs, language.train(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents."""
    return line_dedup.drop_common_lines(docs, min_documents=10, keep_first=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return near_dedup.drop_near_duplicates(docs, Similarity(percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    ngrams = decontamination.build_benchmark_ngrams(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, ngrams)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, then pack the chunks into training sequences."""
    encoder = Encoder.named(TOKENIZER_FILE, PACKED_END_ID)
    return packing.pack(
        packing.tokenise_and_split(docs, encoder, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace_dir = new_workspace_path(spark)
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), posixpath.join(workspace_dir, f"{name}.parquet")
        )
    return docs
