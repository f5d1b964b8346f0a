"""Run one job on a data folder, or list the jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tilth.catalog import JOB_MODULES, JOBS, discover_jobs
from tilth.session import build_session
from tilth.sources import schemas
from tilth.sources.sinks import publish, read_back
from tilth.sources.tables import DataDir, Inputs

_TABLES = [
    table.name
    for table in (*schemas.INPUT_TABLES, schemas.COVER_REPORT, schemas.TILLAGE_REPORT)
]


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def format_job_list(modules: Sequence[ModuleType] = JOB_MODULES) -> str:
    """Format each job's name and docstring summary, grouped by module."""
    lines = []
    for module in modules:
        lines += ["", _get_doc_summary(module)]
        lines += [
            f"  {name:<30}{_get_doc_summary(job)}"
            for name, job in discover_jobs(module).items()
        ]
    return "\n".join(lines[1:])


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: DataDir,
    out_dir: str,
    publish_dir: str | None = None,
) -> DataFrame:
    """Run a job by name. If it writes no output of its own, save its result to ``NAME.parquet``."""
    job = JOBS[name]
    dirs = {"out_dir": out_dir, "publish_dir": publish_dir or f"{out_dir}/published"}
    dir_kwargs = {
        key: dirs[key] for key in dirs.keys() & inspect.signature(job).parameters
    }
    result = job(spark, data_dir, **dir_kwargs)
    return (
        result
        if dir_kwargs
        else read_back(result, publish(result, out_dir, name, "parquet"))
    )


def _parse_table_path(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if table not in _TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"give TABLE=PATH with one of {', '.join(_TABLES)}"
        )
    return table, path


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the job and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="tilth", description=__doc__)
    parser.add_argument("job", help="the job to run, or 'list' to see them all")
    parser.add_argument("--data", help="the folder with the input tables")
    parser.add_argument(
        "--input",
        action="append",
        type=_parse_table_path,
        default=[],
        metavar="TABLE=PATH",
        help="take this table from its own path (may be repeated)",
    )
    parser.add_argument(
        "--plain-csv",
        action="append",
        choices=_TABLES,
        default=[],
        metavar="TABLE",
        help="no field of this CSV table holds a line break, so it can be split (may be repeated)",
    )
    parser.add_argument("--out", help="the folder for results and stored tables")
    parser.add_argument(
        "--publish", help="the shared destination (default: OUT/published)"
    )
    parser.add_argument(
        "--master", help="the Spark master (default: as spark-submit sets it)"
    )
    args = parser.parse_args(argv)
    if args.job == "list":
        print(format_job_list())
    elif args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")
    elif not ((args.data or args.input) and args.out):
        parser.error("a job needs --data or --input, and --out")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tilth").setLevel(logging.INFO)
        spark = build_session(args.master)
        inputs = Inputs(args.data, dict(args.input), args.plain_csv)
        run_job(spark, args.job, inputs, args.out, args.publish).show(truncate=40)
