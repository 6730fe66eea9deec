"""Tests for anchor extraction. The malformed and adversarial markup is synthetic."""

import re
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linklake.functions.html import find_anchors
from tests.support import read_table_rows


class ReferenceAnchorParser(HTMLParser):
    """Reference anchor parser using the standard library tokenizer and a stack of open elements."""

    def __init__(self):
        super().__init__()
        self.open, self.anchors = [], []

    def handle_starttag(self, tag, attrs):
        text_parts = []
        if tag == "a":
            self.anchors.append(
                ({name: value or "" for name, value in attrs}.get("href"), text_parts)
            )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append((tag, text_parts))

    def handle_endtag(self, tag):
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if self.open and self.open[-1][0] not in ("script", "style"):
            for _, text_parts in self.open:
                text_parts.append(data)


def parse_reference_anchors(html):
    parser = ReferenceAnchorParser()
    parser.feed(html)
    parser.close()
    return [(href, "".join(text_parts)) for href, text_parts in parser.anchors]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", []),
        ("<abbr>no</abbr><area href=x>", []),
        ('<a name="top">Top</a>', [(None, "Top")]),
        ("<a href>bare</a>", [("", "bare")]),
        ("<a href=\"1\" HREF='2'>two</a>", [("2", "two")]),
        ("<A\nHREF = j.zip>&nbsp;<b>j</b>.zip </A >", [("j.zip", "\xa0j.zip ")]),
        ('<a href=" x "><img src="i.png"></a>', [(" x ", "")]),
        ('<a title="a > b" data-href=no href=x>y</a>', [("x", "y")]),
        ('<img alt="<a href=no>"><a href=x>y</a>', [("x", "y")]),
        (
            '<a href="k?x=1&amp;y=2&copy=3">k&amp;l&#241;</a>',
            [("k?x=1&y=2&copy=3", "k&lñ")],
        ),
        ("<!-- <a>c</a> --><script>'<a>s</a>'</script><style><a></style>", []),
        ("<a href=x>one<!-- </a> -->two</a>", [("x", "onetwo")]),
        ("<p><a href=n>n.zip</p>tail", [("n", "n.zip")]),
        ("<a href=n>to the <b>end", [("n", "to the end")]),
        ("<a href=n>stray</i> tag</a>", [("n", "stray tag")]),
        ("<a href=1>one<a href=2>two</a>", [("1", "one"), ("2", "two")]),
        ('<a href="x"/>outside', [("x", "")]),
        ("<a href=x/>inside</a>", [("x/", "inside")]),
        ("<a href=x>1 < 2</a>", [("x", "1 < 2")]),
        ('<a href=x>whole</a><a href="cut', [("x", "whole")]),
    ],
)
def test_find_anchors_extracts_href_and_text(html, expected):
    assert find_anchors(html) == expected


@pytest.mark.parametrize(
    "before",
    [
        '<script src="x.js"/>',
        "<!-->",
        "<!-- c --!>",
        '<script title="</script>"><a href=n>N</a></script>',
    ],
)
def test_find_anchors_skips_irregular_comments_and_scripts(before):
    html = f"{before}<a href=a>A</a>"
    assert find_anchors(html) == parse_reference_anchors(html) == [("a", "A")]


@pytest.mark.parametrize("table", ["pages", "page_captures"])
def test_find_anchors_matches_reference_on_sample_data(sample_dir, table):
    for page in read_table_rows(sample_dir, table):
        assert find_anchors(page["html"] or "") == parse_reference_anchors(
            page["html"] or ""
        )


PLAIN_FRAGMENTS = "<td> </td> <B> </b> <br> <i/> </p> x &amp; &#160; <!--<a>--> <!----> <!--<a>--->".split()
SCRIPT_STYLE_FRAGMENTS = [
    "<script><a></script>",
    '<script src="x.js"/>',
    "<style/>",
    "<script src=x/><a></script>",
    '<script title="</script>"><a></SCRIPT >',
    "<style media='a > b/>'><a></style>",
]
# Browsers treat each of these as a closed comment, but some HTMLParser versions do not.
MALFORMED_COMMENTS = ["<!-->", "<!--->", "<!--<a>--!>"]
FILLER = st.lists(
    st.sampled_from(PLAIN_FRAGMENTS + SCRIPT_STYLE_FRAGMENTS + MALFORMED_COMMENTS),
    max_size=6,
).map("".join)
ANCHOR_TAG = st.sampled_from(
    ["<a>", "<A HREF=x>", "<a href='&lt;' id=\">\">", "<a href href=y>"]
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(FILLER, ANCHOR_TAG, FILLER).map("".join), max_size=4))
def test_find_anchors_matches_reference_on_unbalanced_markup(sections):
    html = "</a>".join(sections)
    assert find_anchors(html) == parse_reference_anchors(
        re.sub("|".join(MALFORMED_COMMENTS), "<!-- -->", html)
    )


@settings(deadline=None)
@given(st.text("<>a/!-=\"' &#;x1\0"))
def test_find_anchors_accepts_arbitrary_text(html):
    assert len(find_anchors(html)) <= html.count("<a")


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<!--", "<b>", "<a></b>", "<a x='", '<a href="', "<script ", "&#9"],
)
def test_find_anchors_runs_in_linear_time_on_adversarial_input(piece):
    start_time = time.process_time()
    find_anchors("<a>" + piece * 100_000)
    assert time.process_time() - start_time < 10
