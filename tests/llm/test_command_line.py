"""Tests for the corpus job CLI. The WARC archive is synthetic."""

import pytest

from tests.comparing import assert_rows
from tests.llm.test_warc import PAGE, response, serialise_record
from tilth.llm import warc
from tilth.llm.__main__ import main


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "Deal the documents into forty shards" in capsys.readouterr().out


def test_page_texts_extracts_text_using_only_markup_labels(spark, sample_dir, tmp_path):
    main(["page_texts", "--data", sample_dir, "--out", str(tmp_path)])
    texts_df = spark.read.parquet(f"{tmp_path}/page_texts.parquet")
    assert_rows(
        texts_df.selectExpr("min(n_chars) > 0", "bool_or(text LIKE '%©%')"),
        [(True, False)],
    )


def test_derived_archives_writes_metadata_and_conversion_records(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    record = serialise_record(*response(PAGE.encode(), "Content-Type: text/html"))
    (tmp_path / "archives/crawl.warc").write_bytes(record)
    main(["derived_archives", "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
    manifest_df = spark.read.parquet(f"{tmp_path}/out/derived_archives.parquet")
    assert_rows(
        manifest_df.select("record_no", "warc_type"),
        [(0, "metadata"), (1, "conversion")],
    )
    records_df = warc.read_archives(spark, f"{tmp_path}/out/derived_archives")
    assert records_df.filter("record_no = 1").first().block == b"Menu\nTea & cake"
