"""Column expressions for parsing and normalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)

from footfall.functions.base import ColumnOrName


def extract_host(url: ColumnOrName) -> Column:
    """Extract a URL's host, lowercasing ASCII letters and stripping one leading ``www.``.

    Returns null if the URL has no scheme or no host. Unlike ``parse_url``, this accepts the
    malformed referrers that browsers send.
    """
    host = regexp_extract(url, "://([^/:?#]*)", 1)
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return nullif(regexp_replace(lowercase_host, r"^www\.", ""), lit(""))


def extract_section(path: ColumnOrName) -> Column:
    """Extract the first path segment: ``/blog`` for ``/blog/post``, ``/search`` for any search."""
    return regexp_extract(path, "^/?[^/?#]*", 0)


def normalize_path(url: ColumnOrName) -> Column:
    """Trim and lowercase a path, and strip its query string, fragment and trailing slashes."""
    return regexp_replace(lower(trim(url)), r"(?s)/*(?:[?#].*)?\z", "")
