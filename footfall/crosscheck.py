"""Reference SQL queries for validating Spark's report results against DuckDB.

The query for a report, job or stored table is in ``sql/<its name>.sql`` next to its module.
It can reference tables by name, the deduplicated exports as ``sessions``, ``views`` and
``purchases``, and any query in ``footfall.plans`` as the subquery ``$<name>``.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_DEDUP_CTES = """
WITH sessions AS (SELECT DISTINCT * FROM website_sessions),
     views AS (SELECT DISTINCT * FROM website_pageviews),
     purchases AS (SELECT DISTINCT * FROM web_orders)
"""


def has_sql(report: Callable) -> bool:
    """Return whether a report has reference SQL. Estimates and models have no SQL equivalent."""
    return "." in report.__module__ and _get_report_sql_file(report).is_file()


def get_report_sql(report: Callable) -> str:
    """Return a self-contained DuckDB query that produces the report's rows."""
    return render_sql(_get_report_sql_file(report).read_text())


def render_sql(statement: str) -> str:
    """Expand a statement's subquery placeholders and prepend the deduplication CTEs."""
    return f"{_DEDUP_CTES}SELECT * FROM {_as_subquery(statement)}"


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _get_report_sql_file(report: Callable) -> Traversable:
    snake_case = re.sub("(?<=[a-z])(?=[A-Z])", "_", report.__name__).lower()
    return _get_sql_file(report.__module__.rpartition(".")[0], snake_case)


def _as_subquery(statement: str) -> str:
    template = Template(statement)
    subqueries = {
        name: _as_subquery(_get_sql_file("footfall.plans", name).read_text())
        for name in template.get_identifiers()
    }
    return f"(\n{template.substitute(subqueries)}\n)"
