"""Manage the shared directory where intermediate data is stored to survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tilth.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Let AQE coalesce cached plans; otherwise even a small DataFrame keeps every shuffle partition.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A cluster must name one. A session on a single machine falls back on a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tilth-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(shared_folder(spark), f"tilth-{uuid.uuid4().hex}")


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the output path for ``name`` under ``out_dir``, defaulting to a new workspace."""
    return posixpath.join(out_dir or new_workspace_path(spark), name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it on context exit."""
    scratch_dir = new_workspace_path(spark)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving partitions and order."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache a DataFrame and unpersist it on context exit.

    Unlike data written to storage, cached data retains its partitioning, so several steps can
    reuse one shuffle.
    """
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files once it completes.

    Use this for queries that write their results to storage. Executor disks then hold shuffle
    files for one query at a time instead of the whole job.
    """
    return default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
