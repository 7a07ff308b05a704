"""Run any job from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tunerank.operators.lineage import scratch_scope
from tunerank.plans import (
    flow,
    graphs,
    indexing,
    ingest,
    judging,
    maintenance,
    playlists,
    ranks,
    reranking,
    searches,
    training,
)
from tunerank.session import build_session
from tunerank.sources.store import Store
from tunerank.streaming import catalogue, edges, judgements, requests

BATCH_MODULES = (
    flow,
    ingest,
    graphs,
    ranks,
    playlists,
    indexing,
    searches,
    judging,
    training,
    reranking,
    maintenance,
)
STREAM_MODULES = catalogue, edges, requests, judgements

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for module in (*BATCH_MODULES, *STREAM_MODULES)
    for job in module.JOBS
}


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the job's parameters and their defaults, excluding the Spark session and data directory."""
    _, _, *params = inspect.signature(job).parameters.values()
    return {param.name: param.default for param in params}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunerank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "output_dir",
            help="where outputs are stored, and where a later run looks for them",
        )
        help_text = ", ".join(
            f"{key}={value}"
            for key, value in _get_job_defaults(job).items()
            if key != "output_dir"
        )
        subparser.add_argument(
            "options",
            nargs="*",
            type=_option,
            metavar="NAME=VALUE",
            help=help_text or "none",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not run through spark-submit"
        )
        subparser.add_argument(
            "--keep-versions",
            type=int,
            metavar="N",
            help="from now on, retire older versions",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/<job>`` and print the output path."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.options)
    valid_options = _get_job_defaults(job).keys()
    unknown_options = sorted(options.keys() - valid_options)
    if unknown_options:
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    if "output_dir" in valid_options:
        options["output_dir"] = args.output_dir

    spark = build_session(args.master)
    store = Store(spark, args.output_dir)
    table_name = f"results/{args.job}"
    if args.keep_versions is not None:
        store.keep_versions(args.keep_versions)
    with scratch_scope(spark):
        store.write(table_name, job(spark, args.data_dir, **options))
    print(store.path(table_name))
