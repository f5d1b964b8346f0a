"""Corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    equal_null,
    least,
    length,
    lit,
    lower,
    octet_length,
    size,
    struct,
    unhex,
)

from tilth.folders import Folder
from tilth.llm import (
    decontamination,
    exact_dedup,
    extraction,
    language,
    line_dedup,
    packing,
    token_shards,
    warc,
)
from tilth.llm.corpus import read_corpus_table, text_or_empty
from tilth.llm.minhash import Similarity
from tilth.llm.near_dedup import find_near_duplicate_clusters
from tilth.llm.sharding import assign_shards
from tilth.llm.text import sha256_hex
from tilth.llm.tokens import Encoder
from tilth.llm.warc_derivatives import derive_records
from tilth.workspace import resolve_output_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# The end-of-document token id used for packing, and the tokenizer's own end-of-text token id.
PACKED_END_ID, END_OF_TEXT_ID = 2, 50256
SEQUENCE_TOKENS = 1024
N_SHARDS = 40
# Per-row overhead in a shard, in addition to the text.
ROW_BYTES = 16


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream input files and pick a canonical document among duplicates, ignoring whitespace."""
    output_path = resolve_output_path(spark, out_dir, "exact_duplicates")
    exact_dedup.start(spark, data_dir, output_path).awaitTermination()
    canonical = exact_dedup.select_canonical_documents(
        exact_dedup.decisions(spark, output_path)
    )
    return canonical.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity on 5-word shingles and flag each lowest id."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = find_near_duplicate_clusters(documents, Similarity(percent=85))
    return clusters.withColumn("kept", equal_null("doc_id", "component_id"))


def training_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled token shards and return one row per written sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_path = resolve_output_path(spark, out_dir, "training_order")
    encoder = Encoder.named(TOKENIZER_FILE, END_OF_TEXT_ID)
    layout = token_shards.write_token_shards(
        documents, output_path, encoder, key="first epoch"
    )
    remaining_tokens = layout.n_tokens - col("sequence_no") * layout.sequence_length
    return token_shards.load_token_shards(spark, output_path).select(
        "slot",
        "shard",
        (col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        "sequence_no",
        least(remaining_tokens, lit(layout.sequence_length)).alias("n_tokens"),
        crc32("ids").alias("bytes_crc32"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return a summary per document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.build_keep_bitmaps(
        documents, min_documents=10, keep_first=False
    )
    return line_dedup.apply_bitmaps(documents, bitmaps).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha256_hex(col("kept_text")).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark_ngrams = decontamination.build_benchmark_ngrams(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    n_contaminated_words = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return decontamination.find_contaminated_spans(documents, benchmark_ngrams).select(
        "row.doc_id",
        "n_words",
        n_contaminated_words.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha256_hex(array_join("item_ids", ",")).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))
    model = language.train(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.column(spark, col("text")).alias("found"),
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def derived_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write metadata and text records derived from the WARCs in ``archives``, and list them."""
    output_path = resolve_output_path(spark, out_dir, "derived_archives")
    responses = warc.read_archives(spark, Folder(spark, data_dir).child("archives"))
    warc.write_archives(derive_records(responses), output_path)
    return warc.read_archives(spark, output_path).select(
        "warc_file",
        "record_no",
        warc.get_header_field("WARC-Type").alias("warc_type"),
        warc.get_header_field("WARC-Refers-To").alias("refers_to"),
        warc.get_header_field("WARC-Target-URI").alias("target_uri"),
    )


def page_texts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of every page.

    The extractor is trained on ``labelled`` if given, otherwise on the ``labelled_pages`` table.
    If neither exists, labels are derived from pages whose markup identifies the article.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if labelled is None and Folder(spark, data_dir).has("labelled_pages.parquet"):
        labelled = read_corpus_table(spark, data_dir, "labelled_pages")
    elif labelled is None:
        labelled = extraction.label_by_markup(
            extraction.sample_pages(pages.select("html"))
        )
    extracted = extraction.extract_main_text(pages, extraction.train(labelled))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into the fewest 1,024-token sequences, splitting only long documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoder = Encoder.named(TOKENIZER_FILE, PACKED_END_ID)
    chunks = packing.tokenise_and_split(documents, encoder, SEQUENCE_TOKENS)
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the documents into forty shards of near-equal bytes, with equal texts together."""
    document_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + ROW_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        unhex(sha256_hex(text_or_empty())).alias("digest"),
    )
    sort_key = struct("doc_id", "text_crc32")
    return assign_shards(
        document_metadata, N_SHARDS, col("digest"), col("size"), sort_key
    ).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
