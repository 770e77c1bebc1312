"""Writing a set of reports, each to a folder of its name."""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from footfall.functions.base import total
from footfall.jobs.parallel import run_concurrently
from footfall.sources import files
from footfall.sources.clickstream import Clickstream
from footfall.sources.scratch import create_literal_table, make_scratch_path
from footfall.sources.tables import Table

Report = Callable[[SparkSession, str], DataFrame]

_DELIVERED = "_DELIVERED"


def publish_reports(
    spark: SparkSession,
    data: str,
    output: str | None,
    reports: Sequence[Report],
    inputs: Sequence[Table],
    totals: Mapping[str, Sequence[str]] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write the reports, and describe each by its ``report`` name and the ``row_count`` read back.

    ``totals`` adds columns to that description: each sums the first of its listed columns that a
    report has, and is null for a report that has none.

    With ``resume``, the reports that a stopped run had finished are kept, provided that the files
    of the ``inputs`` and the library's code are known to be unchanged. Every other report is
    written anew, and so are all of them once a run has reached its end.
    """
    site = Clickstream(spark, data)
    site.require(*inputs)
    output = output or make_scratch_path(spark, "reports")
    totals = totals or {}
    fingerprint = site.fingerprint(*inputs)
    marker = f"_WRITTEN_{fingerprint}_{_code_digest()}"

    def left_by_stopped_run(folder: str) -> bool:
        finished = fingerprint is not None and files.exists(spark, f"{folder}/{marker}")
        return finished and not files.exists(spark, f"{folder}/{_DELIVERED}")

    def publish(report: Report) -> tuple:
        folder = f"{output}/{report.__name__}"
        if resume and left_by_stopped_run(folder):
            written = spark.read.parquet(folder)
        else:
            written = files.write_table(report(spark, data), folder)
            files.touch(spark, f"{folder}/{marker}")
        sums = [
            next((total(name) for name in names if name in written.columns), lit(None))
            for names in totals.values()
        ]
        return (report.__name__, *written.agg(count("*"), *sums).first())

    described = run_concurrently(spark, publish, reports)
    for report in reports:
        files.touch(spark, f"{output}/{report.__name__}/{_DELIVERED}")
    schema = ", ".join(
        ["report string", *(f"{name} bigint" for name in ("row_count", *totals))]
    )
    return create_literal_table(spark, described, schema)


@cache
def _code_digest() -> str:
    def sources(folder: Traversable) -> Iterator[bytes]:
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
            if entry.is_dir():
                yield from sources(entry)
            elif entry.name.endswith(".py"):
                yield entry.read_bytes()

    return hashlib.sha256(b"".join(sources(resources.files("footfall")))).hexdigest()[
        :16
    ]
