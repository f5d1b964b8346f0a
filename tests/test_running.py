"""Tests for the CLI, job catalog, session configuration and shared workspace directory."""

import inspect
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.building import TILLAGE_HEADER, write_files
from tests.comparing import assert_rows
from tilth import cli, workspace
from tilth.catalog import JOBS
from tilth.domain import NO_TILL
from tilth.session import default_settings


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    for name, job in JOBS.items():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        assert f"  {name} " in listing and job.__doc__.splitlines()[0] in listing


def test_readme_describes_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["panel_gaps", "--data", "somewhere"],
        ["panel_gaps", "--input", "no_such_table=somewhere", "--out", "somewhere"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("panel_gaps", "panel_gaps.parquet"),
        ("state_practices_wide", "published/state_practices_wide.csv"),
    ],
)
def test_cli_writes_job_output(spark, awkward_dir, tmp_path, capsys, name, written):
    session_timezone = spark.conf.get("spark.sql.session.timeZone")
    cli.main([name, "--data", awkward_dir, "--out", str(tmp_path)])
    assert (tmp_path / written / "_SUCCESS").exists()
    assert "year" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.session.timeZone") == session_timezone


def test_cli_builds_main_report_from_exports_end_to_end(spark, tmp_path):
    # These files contain synthetic data.
    cover_header = TILLAGE_HEADER.replace("Tillage Method", "Winter Cover")
    files = {
        "inbox/a CoverCrop_Full.csv": f"{cover_header}\n07080205,,Corn,Cover Crop,2015,30,1M,1%",
        "inbox/a Tillage_Full.csv": f"{TILLAGE_HEADER}\n07080205,,Corn,{NO_TILL},2015,70,1M,1%",
        "other project/log.csv": (
            "practiceName,huc12Code,appliedYear,appliedAmountTotal\nCover Crop,070802050101,2015,9"
        ),
    }
    write_files(tmp_path, files)
    out_dir = f"{tmp_path}/out"
    for job in ("cover_crop_from_files", "tillage_from_files"):
        cli.main([job, "--input", f"export_files={tmp_path}/inbox", "--out", out_dir])
    cli.main(["watershed_practices_wide", "--data", out_dir, "--out", out_dir])
    (part_file,) = Path(out_dir, "watershed_practices_wide.csv").glob("part-*")
    assert part_file.read_text().splitlines()[1:] == [
        "07080205,2015,Corn,30.0,70.0,NA,NA,NA"
    ]

    report_arg = f"watershed_cover_crop={out_dir}/watershed_cover_crop.csv"
    log_arg = f"cost_share_records={tmp_path}/other project/log.csv"
    cli.main(
        [
            "cost_share_comparison",
            "--input",
            report_arg,
            "--input",
            log_arg,
            "--out",
            out_dir,
        ]
    )
    comparison_df = spark.read.parquet(f"{out_dir}/cost_share_comparison.parquet")
    assert_rows(comparison_df, [("07080205", 2015, 30, 9)])


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {user_key: "1", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "10000")


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(workspace.new_workspace_path(spark)).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = workspace.checkpoint_rows(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_cluster_session_does_not_fall_back_to_local_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)
