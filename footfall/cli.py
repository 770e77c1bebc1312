"""Run footfall's reports, batch jobs and streaming jobs from the command line."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from footfall import catalog
from footfall.incremental.daily_conversion import DailyConversion
from footfall.incremental.session_summaries import SessionSummaries
from footfall.session import build_session
from footfall.sources.clickstream import Clickstream, InputError
from footfall.sources.files import write_table
from footfall.sources.scratch import scratch_scope
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from footfall.streaming.base import read_file_stream


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except InputError as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 1
    return 0


def _list_catalog(_: argparse.Namespace) -> None:
    """List the reports, jobs and streams."""
    registries = {
        "report": catalog.REPORTS,
        "job": catalog.JOBS,
        "stream": catalog.STREAMS,
    }
    for kind, entries in registries.items():
        for name, entry in sorted(entries.items()):
            print(f"{kind:7}{name:31}{entry.__doc__.splitlines()[0]}")


def _run_report(args: argparse.Namespace) -> None:
    """Run a report, write it if an output path is given, and show its first rows."""
    spark = build_session()
    with scratch_scope(spark):
        report_df = catalog.REPORTS[args.name](spark, args.data)
        if args.output:
            report_df = write_table(report_df, f"{args.output}/{args.name}")
        report_df.show(args.rows, truncate=80)


def _run_job(args: argparse.Namespace) -> None:
    """Run a job that writes tables, and show the first rows of its result."""
    spark = build_session()
    job = catalog.JOBS[args.name]
    options = (
        {"resume": args.resume} if "resume" in inspect.signature(job).parameters else {}
    )
    with scratch_scope(spark):
        job(spark, args.data, args.output, **options).show(args.rows, truncate=80)


def _merge_views(args: argparse.Namespace) -> None:
    """Merge a batch of page views into the stored session summaries."""
    clickstream = Clickstream(build_session(), args.data)
    clickstream.require(VIEWS)
    SessionSummaries(clickstream.spark, args.output).merge(clickstream.views)


def _refresh_daily_conversion(args: argparse.Namespace) -> None:
    """Apply a batch of sessions and orders to the stored daily conversion table."""
    clickstream = Clickstream(build_session(), args.data)
    clickstream.require(SESSIONS, ORDERS)
    DailyConversion(clickstream.spark, args.output).refresh(
        clickstream.sessions, clickstream.orders
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates its table as files arrive in the inbox directory."""
    job = catalog.STREAMS[args.name](
        Clickstream(build_session(), args.data), args.output
    )
    streams = [
        read_file_stream(
            job.spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
        )
        for table in job.inputs
    ]
    job.start(*streams, interval=args.interval).awaitTermination()
    job.result().show(args.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_list_catalog.__doc__).set_defaults(
        run=_list_catalog
    )

    def add_command(
        name: str,
        handler: Callable,
        choices: Sequence[str] = (),
        needs_output: bool = True,
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if choices:
            sub.add_argument(
                "name", choices=choices, metavar="NAME", help="see 'footfall list'"
            )
            sub.add_argument(
                "--rows", type=int, default=30, help="how many rows to show"
            )
        sub.add_argument(
            "--data", required=True, help="a folder of tables, or catalog:NAMESPACE"
        )
        sub.add_argument(
            "--output", required=needs_output, help="the folder to write into"
        )
        return sub

    add_command("report", _run_report, list(catalog.REPORTS), needs_output=False)
    add_command("job", _run_job, list(catalog.JOBS)).add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="keep nothing from a stopped run",
    )
    add_command("merge-views", _merge_views)
    add_command("refresh-days", _refresh_daily_conversion)
    stream = add_command("stream", _run_stream, list(catalog.STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="has a folder of Parquet files per table"
    )
    stream.add_argument(
        "--interval", help="like '1 minute'; without it, stop once caught up"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    return parser
