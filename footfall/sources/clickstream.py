"""Read and validate the input tables of a clickstream dataset."""

from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.sources import files, tables
from footfall.sources.tables import Table

CATALOG_PREFIX = "catalog:"

# Reader options per file format, in lookup order. CSV uses \N for null, as database dumps do, to
# distinguish nulls from empty strings.
FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "nullValue": r"\N",
        "escape": '"',
    },
}


class InputError(ValueError):
    """Raised when a job's input is invalid, for example when a table or column is missing."""


class MissingTableError(InputError):
    """Raised when a table does not exist in the dataset."""


class Clickstream:
    """The input tables of one site, loaded lazily with their declared schemas.

    ``location`` is either a directory containing ``<table>.<format>`` files or directories, or
    ``catalog:<namespace>`` for tables registered in a Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str, session_filter: Column | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._in_catalog = self.location.startswith(CATALOG_PREFIX)
        self._session_filter = session_filter

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read(tables.SESSIONS)

    @cached_property
    def views(self) -> DataFrame:
        return self.read(tables.VIEWS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(tables.ORDERS)

    @cached_property
    def funnel_steps(self) -> DataFrame:
        return self.read(tables.FUNNEL_STEPS)

    @cached_property
    def page_tests(self) -> DataFrame:
        return self.read(tables.PAGE_TESTS)

    @cached_property
    def channel_rules(self) -> DataFrame:
        return self.read(tables.CHANNEL_RULES)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, plus any partition columns.

        Raise ``InputError`` if a declared column is missing, since Spark would read it as null.
        """
        if self._in_catalog:
            catalog_df = self._catalog_table(table)
            self._check_columns(table, catalog_df.columns)
            casts = {
                field.name: col(field.name).cast(field.dataType)
                for field in table.schema
            }
            df = catalog_df.withColumns(casts)
        else:
            path, file_format = self._find(table)
            df = self.spark.read.load(
                path, file_format, table.schema, **FORMATS[file_format]
            )
            if version := files.get_first_input_file(df):
                self._check_columns(
                    table, _get_stored_columns(self.spark, path, file_format, version)
                )
        if self._session_filter is not None and table in tables.EXPORTS:
            return df.filter(self._session_filter)
        return df

    def where_session(self, condition: Column) -> "Clickstream":
        """Return a dataset whose ``tables.EXPORTS`` are filtered by a session ID predicate."""
        if self._session_filter is not None:
            condition &= self._session_filter
        return Clickstream(self.spark, self.location, condition)

    def require(self, *required_tables: Table) -> None:
        """Raise ``InputError`` unless the tables can be read. Jobs call this before writing."""
        for table in required_tables:
            self.read(table)

    def require_apart_from(self, output_dir: str) -> None:
        """Raise ``InputError`` if writing a data set to this folder would replace the input."""
        if self._in_catalog:
            return
        if files.qualify_path(self.spark, output_dir) == files.qualify_path(
            self.spark, self.location
        ):
            raise InputError(f"Writing to {output_dir} would replace the input")

    def copy_settings(self, output_dir: str) -> None:
        """Copy the dataset's config tables to ``output_dir``, skipping any that are missing."""
        for table in tables.CONFIG_TABLES:
            with suppress(MissingTableError):
                files.write_table(
                    self.read(table), f"{output_dir}/{table.name}.parquet"
                )

    def fingerprint(self, *input_tables: Table) -> int | None:
        """Return a hash of the tables' file listings for change detection.

        Return None for catalog tables, whose changes may not show up in a file listing.
        """
        if self._in_catalog:
            return None
        return files.compute_listing_digest(
            self.spark, [self._find(table)[0] for table in input_tables]
        )

    def _find(self, table: Table) -> tuple[str, str]:
        for file_format in FORMATS:
            path = f"{self.location}/{table.name}.{file_format}"
            if files.exists(self.spark, path):
                return path, file_format
        raise MissingTableError(
            f"Table {table.name} is missing: {self.location} has no "
            f"{table.name}.{{{','.join(FORMATS)}}}"
        )

    def _catalog_table(self, table: Table) -> DataFrame:
        name = f"{self.location.removeprefix(CATALOG_PREFIX)}.{table.name}"
        if not self.spark.catalog.tableExists(name):
            raise MissingTableError(
                f"Table {table.name} is missing: the catalog has no {name}"
            )
        return self.spark.table(name)

    def _check_columns(self, table: Table, stored_columns: Sequence[str]) -> None:
        available_columns = {name.lower() for name in stored_columns}
        if missing_columns := [
            name for name in table.columns if name not in available_columns
        ]:
            raise InputError(
                f"Table {table.name} in {self.location} lacks columns: {', '.join(missing_columns)}"
            )


@lru_cache(maxsize=64)
def _get_stored_columns(
    spark: SparkSession, path: str, file_format: str, version: tuple[str, int]
) -> tuple[str, ...]:
    """Return column names, cached per table version because schema inference runs a Spark job."""
    return tuple(spark.read.load(path, file_format, **FORMATS[file_format]).columns)
