"""File name expressions. A link's label identifies the file and is its last path segment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 255
STAGING_PREFIX = "staging"
KEY_PREFIX = "raw"

# The 29 characters that `str.strip` removes; Spark's `trim` removes only the ASCII space.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def clean_label(label: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from a label."""
    return F.btrim(label, F.lit(WHITESPACE))


def name_defect(name: Column) -> Column:
    """Return the reason a file name is invalid, or null if it is valid."""
    return (
        F.when(F.length(name) > MAX_NAME_LENGTH, "too_long")
        .when(name.isin("", ".", ".."), "no_name")
        .when(
            name.contains("/") | name.contains("\\") | name.contains("\0"),
            "bad_character",
        )
        .when(F.octet_length(name) > MAX_NAME_LENGTH, "too_many_bytes")
    )


def is_safe_name(name: Column) -> Column:
    """Return whether a name is a single valid path segment, which prevents path traversal."""
    return name_defect(name).isNull()


def hashed_name_for_url(name: Column, url: Column) -> Column:
    """Build a safe file name unique to the URL from its full SHA-256 and the label's extension."""
    return F.concat(
        F.sha2(url, 256), F.regexp_extract(name, r"\.[A-Za-z0-9]{1,16}\z", 0)
    )


def prefixed_key(prefix: str, name: Column) -> Column:
    """Build the key for a name under the directory `prefix`, which may be empty."""
    directory = prefix.strip("/")
    return F.concat(F.lit(f"{directory}/"), name) if directory else name


def staging_path(name: Column, prefix: str = STAGING_PREFIX) -> Column:
    """Return the staging path for a file name, or null if the name is unsafe."""
    return F.when(is_safe_name(name), prefixed_key(prefix, name))


def lake_key(name: Column, prefix: str = KEY_PREFIX) -> Column:
    """Return the lake object key for a file name."""
    return prefixed_key(prefix, name)


def prefix_pattern(prefix: Column) -> Column:
    """Build the LIKE pattern for names that start with `prefix`, which is itself a pattern.

    `%` and `_` are wildcards, and a backslash escapes the next character. Spark rejects a backslash
    before an ordinary character, so those backslashes are removed. Null matches every name.
    """
    pattern = F.concat(F.coalesce(prefix, F.lit("")), F.lit("%"))
    return F.regexp_replace(pattern, r"(?s)(\\[\\%_])|\\(.)", "$1$2")


def matches_prefix(name: Column, prefix: str | None) -> Column:
    """Return whether a name matches the prefix pattern. Literal prefixes get predicate pushdown."""
    return F.like(name, prefix_pattern(F.lit(prefix))) if prefix else F.lit(True)
