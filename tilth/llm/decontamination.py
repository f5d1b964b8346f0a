"""Benchmark contamination detection using an Aho-Corasick automaton.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased.
The automaton indexes the word n-grams of every question and answer. Each document is normalised
the same way and scanned once, and matches are mapped back to offsets in the original text.
"""

import string
from collections.abc import Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tilth.llm.text import lower_ascii
from tilth.workspace import checkpoint_rows

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lowercases the UTF-8 bytes of words and maps all other bytes to a space.
_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
_MATCH_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)

Span = tuple[int, int, int, int]


def build_benchmark_ngrams(
    benchmark: DataFrame, text_columns: Sequence[str] = ("text",), ngram_size: int = 10
) -> DataFrame:
    """Return distinct pairs of ``window`` (a word n-gram) and ``item_id``, both as strings.

    Each text column, such as question or answer, is processed separately. A text shorter than
    ``ngram_size`` words yields one n-gram, or none if it has no words. Null ids become empty strings.
    """
    texts = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        explode(array(*text_columns)).alias("text"),
    )
    tokenised = texts.withColumn(
        "words", regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0)
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    non_empty = tokenised.filter(size("words") > 0)
    return non_empty.select(explode(ngrams).alias("window"), "item_id").distinct()


def _find_word_offsets(text: bytes, normalised: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets in the original text, in code points."""
    in_word = np.frombuffer(normalised, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return boundaries[0::2], boundaries[1::2]


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans."""
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = (merged[-1][0], span[1], merged[-1][2], span[3])
    return merged


class _NgramMatcher:
    """Matches text against benchmark n-grams. The automaton is built lazily, once per process."""

    def __init__(self, ngrams: pa.Table):
        items_by_ngram = ngrams.group_by("window").aggregate([("item_id", "list")])
        self._windows = items_by_ngram["window"].cast(pa.binary()).to_pylist()
        self._items = items_by_ngram["item_id_list"].to_pylist()
        self._n_words = np.array([ngram.count(b" ") + 1 for ngram in self._windows])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        # The automaton matches bytes. Pad each n-gram with spaces so that only whole words match.
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(self._windows):
            automaton.add_word(f" {ngram.decode('latin-1')} ", ngram_id)
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> tuple[int, set[str], list[Span]]:
        """Return the text's word count, the matched item ids and one span per match."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        padded = b" ".join([b"", *words, b""])
        matches = (
            list(self._automaton.iter(padded.decode("latin-1")))
            if self._windows
            else []
        )
        if not matches:
            return len(words), set(), []
        match_ends, ngram_ids = np.array(matches).T
        space_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
        end_words = np.searchsorted(space_offsets, match_ends)
        first_words = end_words - self._n_words[ngram_ids]
        starts, ends = _find_word_offsets(text, normalised)
        spans = np.column_stack(
            [first_words, end_words, starts[first_words], ends[end_words - 1]]
        )
        item_ids = {
            item_id
            for ngram_id in np.unique(ngram_ids)
            for item_id in self._items[ngram_id]
        }
        return len(words), item_ids, list(map(tuple, spans.tolist()))


def _match_ngrams(ngrams: DataFrame, text: Column, previous_matches: Column) -> Column:
    """Match the n-grams against the text and merge the result with ``previous_matches``."""
    broadcast_matcher = ngrams.sparkSession.sparkContext.broadcast(
        _NgramMatcher(ngrams.toArrow())
    )

    @arrow_udf(_MATCH_SCHEMA)
    def scan_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
        results = []
        for content, previous in zip(
            texts.cast(pa.binary()), matches.to_pylist(), strict=True
        ):
            n_words, item_ids, spans = broadcast_matcher.value.scan(
                content.as_py() or b""
            )
            if previous:
                item_ids.update(previous["item_ids"])
                spans += [tuple(span.values()) for span in previous["spans"]]
            results.append((n_words, sorted(item_ids), _merge_spans(spans)))
        return pa.array(results, matches.type)

    return scan_texts(text, previous_matches)


def find_contaminated_spans(
    documents: DataFrame, ngrams: DataFrame, automaton_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``n_words``, ``item_ids`` and ``spans``.

    Item ids are sorted lexicographically. A span is a maximal run of matched words, given as word
    indices and as code point offsets into the original text; both are zero-based and
    end-exclusive. Null text has no words.

    An automaton uses about 50 bytes of memory per byte of n-grams. If the n-grams exceed
    ``automaton_bytes``, they are hash-partitioned across several automata, each needing a scan.
    """
    ngrams = checkpoint_rows(ngrams)
    total_bytes = ngrams.agg(F.sum(octet_length(concat("window", "item_id")))).first()[
        0
    ]
    n_buckets = -(-(total_bytes or 1) // automaton_bytes)
    ngram_bucket = pmod(xxhash64("window", "item_id"), lit(n_buckets))
    result = documents.select(
        struct("*").alias("row"), lit(None).cast(_MATCH_SCHEMA).alias("found")
    )
    for bucket in range(n_buckets):
        matches = _match_ngrams(
            ngrams.filter(ngram_bucket == bucket), col("row.text"), col("found")
        )
        result = (checkpoint_rows(result) if bucket else result).withColumn(
            "found", matches
        )
    return result.select("row", "found.*")


def drop_contaminated(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    return (
        find_contaminated_spans(documents, ngrams)
        .filter(size("spans") == 0)
        .select("row.*")
    )
