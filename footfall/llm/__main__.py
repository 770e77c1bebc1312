"""Apply a corpus operator to a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from footfall.llm import reports
from footfall.session import build_session
from footfall.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in reports.ALL:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
