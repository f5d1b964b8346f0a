"""Tests for benchmark contamination detection and span offsets. All texts are synthetic."""

from tests.comparing import assert_rows
from tests.llm.building import documents, generate_text
from tilth.llm.decontamination import (
    build_benchmark_ngrams,
    drop_contaminated,
    find_contaminated_spans,
)


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def test_spans_use_code_point_offsets_into_original_text(spark):
    text = "\U0001f600 Él:  WHAT is...the answer? Forty-two! (what is the answering)"
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the answer", "forty two"), ("q2", "\U0001f600", None)],
        "item_id string, question string, answer string",
    )
    ngrams = build_benchmark_ngrams(benchmark_df, ("question", "answer"))
    result = find_contaminated_spans(documents(spark, [text]), ngrams).first()
    assert (result.n_words, result.item_ids) == (12, ["q1", "q2"])
    assert [(span.first_word, span.end_word) for span in result.spans] == [
        (0, 1),
        (2, 8),
    ]
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["\U0001f600", "WHAT is...the answer? Forty-two"]


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    words = generate_text(0, 30).split()
    texts = [
        " ".join(words[5:15]),
        " ".join(words[5:14]),
        "x" + " ".join(words[5:15]),
        None,
    ]
    docs = documents(spark, texts).selectExpr("*", "'mine' AS found")
    clean_df = drop_contaminated(
        docs, build_benchmark_ngrams(items(spark, " ".join(words)))
    )
    assert_rows(clean_df, [(doc_id, texts[doc_id], "mine") for doc_id in (1, 2, 3)])


def test_multiple_automata_match_single_automaton(spark):
    ngrams = build_benchmark_ngrams(
        items(spark, generate_text(0, 40), generate_text(1, 25), generate_text(2, 3))
    )
    docs = documents(
        spark,
        [
            f"{generate_text(0, 30)} é {generate_text(2, 9)} {generate_text(1, 25)}",
            generate_text(3, 50),
        ],
    )
    expected = find_contaminated_spans(docs, ngrams).collect()
    assert [len(row.spans) for row in expected] == [3, 0]
    assert (
        find_contaminated_spans(docs, ngrams, automaton_bytes=1000).collect()
        == expected
    )


def test_benchmark_without_words_yields_no_spans(spark):
    result_df = find_contaminated_spans(
        documents(spark, ["a b"]), build_benchmark_ngrams(items(spark, "...", None))
    )
    assert_rows(result_df.drop("row"), [(2, [], [])])
