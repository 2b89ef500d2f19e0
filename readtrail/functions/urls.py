"""Normalise raw URLs into the page paths and hosts that reports group by."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query(url: Column | str) -> Column:
    """Remove the first ``?`` and everything after it from a URL."""
    return F.substring_index(url, "?", 1)


def page_path(url: Column | str) -> Column:
    """Remove the query string and at most one trailing slash from a URL.

    Scheme, host, case and whitespace are preserved, as is a fragment not preceded by a query.
    """
    # Appending "?" ensures that any trailing slash comes directly before the first "?".
    return strip_query(F.replace(F.concat(url, F.lit("?")), F.lit("/?"), F.lit("?")))


def canonical_path(url: Column | str) -> Column:
    """Return the lowercase path without trailing slashes, so that URL variants compare equal."""
    path = F.regexp_extract(F.lower(url), r"^\s*(?:https?://[^/?#]*)?([^?#]*)", 1)
    return F.rtrim(path, F.lit("/ \t\r\n"))


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL, or null for an empty host or another scheme."""
    host = F.regexp_extract(url, r"^(?i:https?)://([^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))
