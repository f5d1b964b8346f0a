"""Run one corpus job on a data folder, and store its result as ``OUT/JOB.parquet``."""

import argparse
import inspect
from collections.abc import Sequence

from tilth.catalog import discover_jobs
from tilth.cli import format_job_list
from tilth.llm import jobs
from tilth.session import build_session
from tilth.sources.sinks import publish, read_back


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the job and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="tilth.llm",
        description=__doc__,
        epilog=format_job_list([jobs]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=discover_jobs(jobs), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for results, files and state"
    )
    parser.add_argument(
        "--master", help="the Spark master (default: as spark-submit sets it)"
    )
    args = parser.parse_args(argv)
    job = discover_jobs(jobs)[args.job]
    extra_args = [args.out] if "out_dir" in inspect.signature(job).parameters else []
    result = job(build_session(args.master), args.data, *extra_args)
    read_back(result, publish(result, args.out, args.job, "parquet")).show(truncate=40)


if __name__ == "__main__":
    main()
