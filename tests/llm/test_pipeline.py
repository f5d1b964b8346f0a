"""End-to-end tests of the five pipeline stages, on a synthetic corpus with a case for each."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.building import replace_words, generate_text, write_corpus
from tilth.llm.corpus import read_corpus_table
from tilth.sources.sinks import write_table


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, ids_of):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    clean |= {
        doc_id: generate_text(doc_id, 150, "qrstuvwxyz") for doc_id in range(30, 60)
    }
    injected = {doc_id: f"{clean[doc_id]}\nshare this page" for doc_id in range(12)}
    injected |= {
        100: "1 2 3",
        101: None,
        102: clean[20],
        103: replace_words(clean[21], 70),
    }
    injected[104] = f"{generate_text(104, 80)} {generate_text(900, 10)}"
    rows = [
        (n, text, "zz" if 30 <= n < 60 else "aa")
        for n, text in (clean | injected).items()
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, generate_text(900, 40))], [])

    df, removed_ids = read_corpus_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_table(stage(spark, df, data_dir), f"{tmp_path}/{name}")
        assert output_df.dtypes == df.dtypes
        removed_ids.append(
            sorted(row.doc_id for row in df.join(output_df, "doc_id", "anti").collect())
        )
        df = output_df
    assert removed_ids == [[100, 101], [], [102, 103], [104]]

    pieces = corpus_pipeline.STAGES[-1][1](spark, df, data_dir).collect()
    packed = {row.doc_id: np.frombuffer(row.ids, "<u2").tolist() for row in pieces}
    assert packed == {
        n: [*ids_of(text), 2] for n, text in (clean | {0: injected[0]}).items()
    }


@pytest.mark.parametrize("tables", ["awkward_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables):
    pieces_df = corpus_pipeline.run_pipeline(spark, request.getfixturevalue(tables))
    assert pieces_df.isEmpty() == (tables == "empty_corpus")
    assert (
        pieces_df.count()
        == pieces_df.select("sequence_id", "offset").distinct().count()
    )
