"""Language identification by sparse multinomial logistic regression on character n-grams.

Text is lowercased, and each run of non-letters is replaced with one space. The features are hashed
n-grams of one to four characters, TF-IDF weighted and L2-normalised. The weights are trained with
FTRL, and the scores are then calibrated by temperature scaling on held-out texts.
"""

import sys
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod, xxhash64

from tilth.functions.columns import nested_literal
from tilth.llm.batches import Batches
from tilth.llm.ftrl import Example, Ftrl
from tilth.workspace import checkpoint_rows

UNDETERMINED = "und"
OPTIMISER = Ftrl(rate=2.0, smoothing=0.05, l1=0.02, l2=0.01, epochs=3)

# Each n-gram length has its own range of hash buckets.
_LONGEST, _BUCKET_BITS = 4, 16
_N_FEATURES = _LONGEST << _BUCKET_BITS
# The model is broadcast and takes 1 MB per language.
_MAX_LANGUAGES = 256
# Augment each full text with excerpts of these lengths, since short texts are hardest to classify.
_EXCERPT_LENGTHS = (12, 30, 80)
# For languages with enough examples, hold out one in five for calibration.
_ENOUGH_EXAMPLES, _CALIBRATE_ONE_IN = 20, 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to its lowercase form if it is a letter or mark, otherwise to a space."""
    folded = (
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(map(ord, folded), np.uint32)


def _to_normalised_code_points(text: str) -> np.ndarray:
    code_points = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask]


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, as one array per n-gram length."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(min(_LONGEST, len(code_points))):
        # Fibonacci hashing: multiplying by 2**32 / golden ratio distributes the high bits evenly.
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        yield hashes >> (32 - _BUCKET_BITS) | offset << _BUCKET_BITS


def _compute_tfidf(
    code_points: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalised TF-IDF vector as bucket indices and values."""
    buckets, counts = np.unique(
        np.concatenate(list(_hash_ngrams(code_points))), return_counts=True
    )
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _gradient(values: np.ndarray, label: int, weights: np.ndarray) -> np.ndarray:
    errors = _softmax(values @ weights)
    errors[label] -= 1
    return np.outer(values, errors)


def _generate_augmented_examples(
    batch: pa.RecordBatch, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the features and label for each full text and for short excerpts of it."""
    for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
        code_points = _to_normalised_code_points(text.as_py())
        yield *_compute_tfidf(code_points, idf), label
        for length in _EXCERPT_LENGTHS:
            if length < len(code_points):
                start = zlib.crc32(code_points, length) % (len(code_points) - length)
                yield *_compute_tfidf(code_points[start : start + length], idf), label


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with per-bucket IDF, bucket-by-language weights and a temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability.

        The result is ``UNDETERMINED`` with a score of 0 if the text is null or has no letters, or
        if the model has no languages. Ties go to the earliest entry in ``languages``.
        """
        if not (self.languages and any(map(str.isalpha, text or ""))):
            return UNDETERMINED, 0.0
        buckets, values = _compute_tfidf(_to_normalised_code_points(text), self.idf)
        logits = values @ self.weights.take(buckets, axis=0)
        probabilities = _softmax(logits.astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def column(self, spark: SparkSession, text: Column) -> Column:
        """Apply ``predict`` to a text column, returning a struct of ``lang`` and ``score``."""
        broadcast_model = spark.sparkContext.broadcast(self)
        result_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])

        @arrow_udf("struct<lang: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_model.value.predict(scalar.as_py()) for scalar in texts],
                result_type,
            )

        return predict_language(text)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF, pre-aggregating per partition before the shuffle."""

    def count_document_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(_N_FEATURES, np.int64)
        for text in (text for batch in batches for text in batch["text"]):
            for buckets in _hash_ngrams(_to_normalised_code_points(text.as_py())):
                # NumPy increments a repeated index only once, so a text counts once per bucket.
                counts[buckets] += 1
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n_texts": counts[nonzero_buckets]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_document_frequencies, "bucket bigint, n_texts bigint"
    )
    buckets, counts = map(
        np.asarray, partial_counts.groupBy("bucket").sum("n_texts").toArrow().columns
    )
    frequencies = np.bincount(buckets, counts, _N_FEATURES)
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search the temperature that minimises log loss, smoothing targets as in Platt scaling."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_losses(batches: Batches) -> Batches:
        label_loss, uniform_loss, count = np.zeros((3, len(_TEMPERATURES)))
        for batch in batches:
            for buckets, values, label in _generate_augmented_examples(
                batch, broadcast_model.value.idf
            ):
                logits = (
                    values
                    @ broadcast_model.value.weights[buckets]
                    / _TEMPERATURES[:, None]
                )
                nll = np.logaddexp.reduce(logits, axis=1, keepdims=True) - logits
                label_loss = label_loss + nll[:, label]
                uniform_loss = uniform_loss + nll.mean(axis=1)
                count = count + 1
        yield pa.record_batch(
            [_TEMPERATURES, label_loss, uniform_loss, count],
            ["heat", "own", "mean", "count"],
        )

    partial_losses = examples.mapInArrow(
        compute_losses, "heat double, own double, mean double, count double"
    )
    loss = F.sum("own") + F.sum("mean") / (F.sum("count") + 1)
    total_losses = (
        partial_losses.filter(col("count") > 0).groupBy("heat").agg(loss.alias("loss"))
    )
    best = total_losses.orderBy("loss", "heat").first()
    return best.heat if best else 1.0


def train(
    labelled: DataFrame, examples_per_language: int = 2000, optimiser: Ftrl = OPTIMISER
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The IDF is computed over all those rows. The weights and temperature are fitted on a hash-based
    sample of about ``examples_per_language`` distinct texts per language.
    """
    texts = (
        labelled.select("text", col("lang").cast("string"))
        .dropna()
        .filter(_has_letter())
    )
    language_counts = dict(
        texts.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {_MAX_LANGUAGES} languages")
    languages = tuple(sorted(language_counts))
    idf = _compute_idf(texts, sum(language_counts.values()))
    if not languages:
        return LanguageModel(languages, idf, np.zeros((_N_FEATURES, 0), np.float32))

    n_available = nested_literal(language_counts, "map<string, bigint>")[col("lang")]
    sampled_texts = texts.filter(
        pmod(xxhash64("text"), n_available) < examples_per_language
    ).distinct()
    in_holdout_fold = pmod(F.hash("text"), lit(_CALIBRATE_ONE_IN)) == 0
    label = array_position(nested_literal(languages, "array<string>"), col("lang")) - 1
    is_calibration = in_holdout_fold & (n_available >= _ENOUGH_EXAMPLES)
    sample = checkpoint_rows(
        sampled_texts.select(
            "text", label.alias("label"), is_calibration.alias("calibrates")
        )
    )

    def generate_examples(batch: pa.RecordBatch) -> Iterator[Example]:
        for buckets, values, label in _generate_augmented_examples(batch, idf):
            yield buckets, partial(_gradient, values, label)

    shape = (_N_FEATURES, len(languages))
    weights = optimiser.fit(sample.filter(~sample.calibrates), generate_examples, shape)
    model = LanguageModel(languages, idf, weights)
    return replace(
        model, temperature=_fit_temperature(sample.filter("calibrates"), model)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least ``min_score``.

    Texts without letters are always dropped. A model with no languages keeps all other documents.
    """
    if not model.languages:
        return documents.filter(_has_letter())
    score = model.column(documents.sparkSession, col("text"))["score"]
    return documents.filter(score >= max(min_score, sys.float_info.min))
