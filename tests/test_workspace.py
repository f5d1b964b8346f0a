"""Tests for shuffle file cleanup on the executors after checkpointing."""

import time
from pathlib import Path

from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tilth.workspace import checkpoint_rows, eager_shuffle_cleanup


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_checkpoint_leaves_no_shuffle_files_and_remains_readable(spark):
    existing_files = list_shuffle_files(spark)
    with eager_shuffle_cleanup(spark):
        checkpointed_df = checkpoint_rows(
            spark.range(100).groupBy(col("id") % 2).count()
        )
    # Executors delete shuffle files asynchronously, so poll until they are gone.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert_rows(checkpointed_df, [(0, 50), (1, 50)])
