"""Column expressions for parsing URLs and converting listing page hrefs into request URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def origin(url: Column) -> Column:
    """Return the scheme and authority of a URL, or the whole string if it has no `://`."""
    return F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*|.*)", 1)


def host(url: Column) -> Column:
    """Return the lowercase host of a URL without the port, or null if it has no `://`."""
    return F.when(
        url.contains("://"), ascii_lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters, for URL comparison."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def classify_href(href: Column) -> Column:
    """Classify an href as `backslash`, `absolute`, `rooted` or `relative`."""
    return (
        F.when(href.startswith("\\"), "backslash")
        .when(href.startswith("http"), "absolute")
        .when(href.startswith("/"), "rooted")
        .otherwise("relative")
    )


def repair_url(href: Column, base_url: Column) -> Column:
    """Build the request URL: convert Windows separators and prepend `base_url` to relative paths.

    This deliberately uses concatenation instead of RFC 3986 resolution: `/a` becomes
    `base_url//a`. Ledgers store URLs in this form, and they are compared by exact match.
    """
    return (
        F.when(
            href.startswith("\\"),
            F.concat(base_url, F.replace(href, F.lit("\\"), F.lit("/"))),
        )
        .when(href.startswith("http"), href)
        .otherwise(F.concat(base_url, F.lit("/"), href))
    )
