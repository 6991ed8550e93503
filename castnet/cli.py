"""Command-line interface: `python -m castnet JOB DATA_DIR [options]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from castnet.plans import (
    crawl,
    daily,
    discovery,
    extraction,
    listings,
    loads,
    models,
    network,
    records,
    streams,
)
from castnet.session import build_session
from castnet.site import SiteProfile
from castnet.sources.outputs import OutputFolder

_JOB_MODULES = (
    listings,
    extraction,
    crawl,
    records,
    loads,
    daily,
    discovery,
    network,
    models,
    streams,
)

JOBS: dict[str, Callable] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    signature = inspect.signature(job)
    options = dict(args.set)
    if args.site:
        options["site"] = SiteProfile.from_json(args.site.read_text("utf-8"))
    writes_tables = "output_dir" in signature.parameters
    if writes_tables:
        options["output_dir"] = args.output
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    spark = build_session(f"castnet {args.job}")
    result_df = job(spark, args.data_dir, **options)
    if args.output and not writes_tables:
        result_df = OutputFolder(spark, args.output).write(
            args.job, result_df, args.format
        )
    if args.show:
        result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="castnet",
        description="Run a job over a folder of captured pages and scraped records.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument("--output", metavar="DIR", help="the folder to write tables to")
    parser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="the format of the result, for jobs that write no tables of their own",
    )
    parser.add_argument(
        "--site", type=Path, metavar="FILE", help="a site profile as JSON"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is read as JSON if it can be",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
