"""CLI entry point: ``python -m sparkfit list`` and ``python -m sparkfit run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from sparkfit.plans.catalog import discover_jobs
from sparkfit.runtime.folders import Folder
from sparkfit.runtime.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sparkfit", description="Machine-learning jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="a name from the list",
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result and all that the job writes"
    )
    run_parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument in JSON; a dotted name overrides a training setting",
    )
    return parser


def parse_job_arguments(
    job: Callable, assignments: Sequence[str], output_dir: str | None
) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into job kwargs. Raise ``TypeError`` on unknown arguments."""
    job_kwargs: dict[str, Any] = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        (job_kwargs.setdefault("overrides", {}) if "." in name else job_kwargs)[
            name
        ] = value
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = output_dir
    signature.bind_partial(**job_kwargs)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and show its result, optionally saving it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print("\n".join(f"{name:30} {summaries[name]}" for name in sorted(summaries)))
        return

    job = discover_jobs()[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set, args.output)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkfit").setLevel(logging.INFO)
    spark = build_session(f"sparkfit {args.job}", args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df = Folder(spark, args.output).write_table("result", result_df)
    result_df.show()


if __name__ == "__main__":
    main()
