import pytest
from pyspark.sql import functions as F

from linklake.functions import content, names, statuses, urls
from tests.support import make_df, collect_rows


def assert_maps(spark, column_func, expected):
    input_df = make_df(spark, [(value,) for value in expected], "value string")
    assert (
        dict(collect_rows(input_df.select("value", column_func(F.col("value")))))
        == expected
    )


def test_clean_label_matches_python_strip(spark):
    whitespace = [chr(code) for code in range(0x110000) if chr(code).isspace()]
    labels = [f"{char}a {char}b{char}" for char in [*whitespace, "\u200b", "\ufeff"]]
    assert_maps(spark, names.clean_label, {label: label.strip() for label in labels})


def test_name_defect_classifies_invalid_names(spark):
    expected = {
        **dict.fromkeys(["a.zip", "...", ".a", "a b:c", "x" * 255]),
        **dict.fromkeys(["", ".", ".."], "no_name"),
        **dict.fromkeys(["../a", "a\\b", "a\0"], "bad_character"),
        "/" * 256: "too_long",
        "📦" * 255: "too_many_bytes",
    }
    assert_maps(spark, names.name_defect, expected)


def test_staging_path_is_null_for_unsafe_names(spark):
    assert_maps(spark, names.staging_path, {"a.zip": "staging/a.zip", "../a.zip": None})


@pytest.mark.parametrize(
    ("prefix", "key"), [("raw", "raw/a"), ("/x/y/", "x/y/a"), ("", "a")]
)
def test_lake_key_prepends_normalized_prefix(spark, prefix, key):
    assert_maps(spark, lambda name: names.lake_key(name, prefix), {"a": key})


def test_repair_url_concatenates_base_and_href(spark):
    expected = {
        "\\d\\a.zip": "http://h/d/a.zip",
        "\\\\d\\b.zip": "http://h//d/b.zip",
        "d\\c.zip": "http://h/d\\c.zip",
        "/d/e.zip": "http://h//d/e.zip",
        "https://o/f.zip": "https://o/f.zip",
        "HTTP://o/g.zip": "http://h/HTTP://o/g.zip",
        "httpdocs/h.zip": "httpdocs/h.zip",
        "": "http://h/",
    }
    assert_maps(spark, lambda href: urls.repair_url(href, F.lit("http://h")), expected)


def test_extracts_url_origin_and_host(spark):
    input_urls = [
        "http://A.example:80/x://y",
        "https://Ñ.example?q",
        "a/b://c#d",
        "no scheme/x",
    ]
    origins = ["http://A.example:80", "https://Ñ.example", "a/b://c", "no scheme/x"]
    assert_maps(spark, urls.origin, dict(zip(input_urls, origins)))
    assert_maps(
        spark, urls.host, dict(zip(input_urls, ["a.example", "Ñ.example", "c", None]))
    )


NAMES = ["ma1", "MA2", "mb3", "m_4", "m%", "m\\x", "m\ny", "📦z"]


@pytest.mark.parametrize(
    ("prefix", "selected"),
    [
        (None, NAMES),
        ("", NAMES),
        ("ma", ["ma1"]),
        ("m\\a", ["ma1"]),
        ("m\\_", ["m_4"]),
        ("m\\", ["m%"]),
        ("m\\\\", ["m\\x"]),
        ("m_y", ["m\ny"]),
        ("_z", ["📦z"]),
        ("%3", ["mb3"]),
        ("m.", []),
    ],
)
def test_matches_prefix_uses_like_semantics(spark, prefix, selected):
    expected = {name: name in selected for name in NAMES}
    assert_maps(spark, lambda name: names.matches_prefix(name, prefix), expected)


def test_decode_page_uses_declared_charset_and_replaces_invalid_bytes(spark):
    # The last body is synthetic, deliberately invalid UTF-8.
    rows = [
        (b"\xf1", "text/html; Charset=ISO-8859-1"),
        ("ñ".encode(), None),
        (b"a\xf1b", "text/html"),
    ]
    pages_df = make_df(spark, rows, "body binary, kind string")
    decoded_df = pages_df.select(content.decode_page(F.col("body"), F.col("kind")))
    assert collect_rows(decoded_df) == [("ñ",), ("ñ",), ("a\ufffdb",)]


def test_status_is_derived_from_step_and_error(spark):
    rows = [
        ("download", None, "staged"),
        ("download", "not_found", "error"),
        ("upload", None, "uploaded"),
        ("upload", "not_found", "missing"),
        ("upload", "denied", "error"),
    ]
    attempts_df = make_df(spark, rows, "step string, error string, status string")
    status_col = statuses.status_from_attempt(F.col("step"), F.col("error"))
    assert collect_rows(attempts_df.withColumn("status", status_col)) == rows
