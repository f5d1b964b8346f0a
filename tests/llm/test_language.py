"""Tests for the language classifier and its FTRL optimiser. The toy languages are synthetic."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows
from tests.llm.building import (
    generate_edge_case_documents,
    documents,
    generate_text,
    write_corpus,
)
from tilth.llm import jobs, language
from tilth.llm.corpus import read_corpus_table
from tilth.llm.ftrl import Ftrl

ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "el": "αβγδεζ"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(120)
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled)


def test_ftrl_update_matches_published_formula():
    optimiser = Ftrl(rate=0.5, smoothing=1.0, l1=0.3, l2=0.2, epochs=1)
    state = np.zeros((2, 3, 1))
    z = 0.0
    grad_sq_sum = 0.0
    weight = 0.0
    for target in (0.2, 2.0, -1.0, 3.0):
        optimiser.learn(
            state, (np.array([1]), lambda weights, target=target: weights - target)
        )
        gradient = weight - target
        z += (
            gradient
            - (math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum))
            / 0.5
            * weight
        )
        grad_sq_sum += gradient**2
        soft_thresholded = 0 if abs(z) <= 0.3 else math.copysign(0.3, z) - z
        weight = soft_thresholded / ((1 + math.sqrt(grad_sq_sum)) / 0.5 + 0.2)
        assert optimiser.weights(*state).ravel() == pytest.approx([0, weight, 0])


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        jobs.document_languages(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    assert len(rows) == ground_truth_df.count() and rows.score.between(0, 1).all()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.99


def test_temperature_scaling_calibrates_underconfident_model(labelled, model):
    seeds = range(500, 800)
    short_samples = [
        (generate_text(seed, 2, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in seeds
    ]

    def compute_calibration_error(classifier):
        predictions = [
            (*classifier.predict(text), lang) for text, lang in short_samples
        ]
        return abs(
            np.mean(
                [score - (lang_pred == lang) for lang_pred, score, lang in predictions]
            )
        )

    regularised_model = language.train(
        labelled, optimiser=replace(language.OPTIMISER, l2=5)
    )
    assert (
        compute_calibration_error(model) < 0.03
        and compute_calibration_error(regularised_model) < 0.03
    )
    assert compute_calibration_error(replace(regularised_model, temperature=1.0)) > 0.1


def test_l1_penalty_produces_sparse_weights(labelled, model):
    sparse_model = language.train(
        labelled, optimiser=replace(language.OPTIMISER, l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 5
    )
    assert sparse_model.predict("ΑΒΓ ΔΕ")[0] == "el"


def test_training_is_independent_of_partitioning(labelled, model):
    np.testing.assert_array_equal(
        language.train(labelled.repartition(3)).weights, model.weights
    )


def test_filter_drops_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 \u0301",
        generate_text(0, 30, "жзиклмн"),
        generate_text(999, 30, "αβγδεζ"),
    ]
    assert_rows(
        language.filter_by_language_score(documents(spark, texts), model),
        [(4, texts[4])],
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(30)]
    rows = [
        (n, generate_text(n, 20), "no" if is_held_out else "aa")
        for n, is_held_out in enumerate(held_out)
    ]
    predictions_df = jobs.document_languages(
        spark, write_corpus(tmp_path, rows, [], [])
    )
    assert_rows(predictions_df.select("lang_pred", "score").distinct(), [("aa", 1)])


def test_edge_case_rows_get_a_language_iff_text_has_letters(spark, awkward_corpus):
    predictions_df = jobs.document_languages(spark, awkward_corpus)
    expected = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, _ in generate_edge_case_documents()
    ]
    assert_rows(predictions_df.select("doc_id", col("lang_pred") != "und"), expected)


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, empty_corpus
):
    assert jobs.document_languages(spark, empty_corpus).isEmpty()
    docs = documents(spark, ["words", "123"]).withColumn(
        "lang", lit(None).cast("string")
    )
    untrained_model = language.train(docs)
    assert untrained_model.predict("words") == ("und", 0.0)
    assert_rows(
        language.filter_by_language_score(docs, untrained_model), [(0, "words", None)]
    )
