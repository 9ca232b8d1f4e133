"""Extract URL components. Parsing uses a regex, so a malformed URL never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, regexp_replace

_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without its port, or an empty string for a null URL."""
    return lower(regexp_replace(_extract_url_part(url, 1), ":[0-9]*$", ""))


def extract_path(url: Column) -> Column:
    """Return the path and query string without the fragment, or an empty string for a null URL."""
    return _extract_url_part(url, 2)


def extract_section(url: Column) -> Column:
    """Return the first directory of the path, or an empty string if there is none."""
    return regexp_extract(extract_path(url), "^/([^/?]*)/", 1)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
