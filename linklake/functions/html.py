"""Extract anchors from HTML pages.

Spark has no lenient HTML parser, and an unclosed anchor ends with its enclosing element, which
requires a stack of open elements. This step therefore runs in Python, as an Arrow UDF. A regular
expression skips from one anchor to the next, and the stack is built lazily, only when an anchor
needs it. Parsing is linear in the page length and accepts any input text.
"""

import re
from collections.abc import Iterator
from html import entities, unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_TAG_NAME = r"[a-z][^\s/>]*+"
_ATTRIBUTE_VALUE = r"""=\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ )"""
_ATTRIBUTES = rf"(?: [^>=]++ | {_ATTRIBUTE_VALUE} )*+"
# Matches the rest of a script or style tag after its name. The tag may be self-closing.
_RAW_TEXT_TAG_ATTRIBUTES = rf"(?=[\s/>]) (?: [^>=/]++ | /(?!>) | {_ATTRIBUTE_VALUE} )*+"
_COMMENT_OR_RAW_TEXT = rf"""!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | script {_RAW_TEXT_TAG_ATTRIBUTES} (?: /> | .*? (?: </script\s*> | \Z ) )
    | style  {_RAW_TEXT_TAG_ATTRIBUTES} (?: /> | .*? (?: </style\s*>  | \Z ) )"""
_TRUNCATED_TAG_OR_DECLARATION = r"/?[a-z].* | [!?/][^>]*+>?"

# Matches one markup token. For a tag, captures the leading slash, the name and the attributes.
_MARKUP = re.compile(
    rf"<(?: {_COMMENT_OR_RAW_TEXT} | (/?)({_TAG_NAME})({_ATTRIBUTES})> | {_TRUNCATED_TAG_OR_DECLARATION} )",
    _FLAGS,
)
# Matches everything up to the next anchor, its start tag, and the plain text that follows.
_UP_TO_ANCHOR = re.compile(
    rf"""(?: [^<]++ | <(?!a[\s/>])
             (?: {_COMMENT_OR_RAW_TEXT} | /?{_TAG_NAME}{_ATTRIBUTES}> | {_TRUNCATED_TAG_OR_DECLARATION} | ) )*+
         <a (?: \s href="(?P<plain_href>[^"&]*+)" | (?P<attributes>{_ATTRIBUTES}) )>
         (?P<text>[^<]*+) (?P<end_tag></a>)?""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++) (?: \s*+=\s*+ (?: "([^"]*+)" | '([^']*+)' | (\S*+) ) )?""", _FLAGS
)
_ENTITY = re.compile(r"&(?: \#x[0-9a-f]+;? | \#[0-9]+;? | ([a-z0-9]+[;=]?) )", _FLAGS)

_ANCHORS_SCHEMA = "array<struct<href: string, label: string>>"
_ANCHORS_ARROW_TYPE = pa.list_(
    pa.struct([("href", pa.string()), ("label", pa.string())])
)

_SLICE_BYTES = 1 << 20


def anchors(html: Column) -> Column:
    """Return the page's anchors in document order as a non-null `array<struct<href, label>>`."""
    return F.arrow_udf(_parse_anchor_batches, _ANCHORS_SCHEMA)(html)


def register_anchors_udf(spark: SparkSession, name: str = "html_anchors") -> None:
    """Offer `anchors` to SQL, as in `FROM pages, LATERAL posexplode(html_anchors(html))`."""
    spark.udf.register(name, F.arrow_udf(_parse_anchor_batches, _ANCHORS_SCHEMA))


def find_anchors(html: str) -> list[tuple[str | None, str]]:
    """Return the `href` and text of each `<a>` element, untrimmed and with entities decoded.

    Comments, scripts and styles are skipped. As in a browser, a nested anchor implicitly closes
    the enclosing one.
    """
    results = []
    parser = _LazyPageParser(html)
    position = 0
    while anchor := _UP_TO_ANCHOR.match(html, position):
        href, attributes, text, end_tag = anchor.groups()
        if attributes and _is_self_closing(attributes):
            label = ""
        else:
            label = (
                _unescape_text(text)
                if end_tag
                else parser.label_from(anchor.start("text"))
            )
        results.append((_extract_href(attributes) if attributes else href, label))
        position = anchor.end()
    return results


def _parse_anchor_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse and yield each batch in slices, as parsing uses many times a page's size in memory."""
    for batch in batches:
        yield from map(_parse_anchor_slice, _slice_pages(batch))
        pa.default_memory_pool().release_unused()


def _slice_pages(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of whole pages. Only single-page slices may exceed `_SLICE_BYTES`."""
    start = slice_bytes = 0
    for index, page_bytes in enumerate(
        pc.binary_length(pages).fill_null(0).to_pylist()
    ):
        if slice_bytes + page_bytes > _SLICE_BYTES and index > start:
            yield pages[start:index]
            start, slice_bytes = index, 0
        slice_bytes += page_bytes
    yield pages[start:]


def _parse_anchor_slice(pages: pa.Array) -> pa.Array:
    """Parse each distinct page in a slice once, since most pages are unchanged from day to day."""
    encoded = pages.fill_null("").dictionary_encode()
    parsed = pa.array(
        map(find_anchors, encoded.dictionary.to_pylist()), _ANCHORS_ARROW_TYPE
    )
    return parsed.take(encoded.indices)


class _OpenElementStack:
    """Stack of the HTML elements that have been opened but not yet closed."""

    def __init__(self) -> None:
        self._stack: list[str] = []
        self._counts: dict[str, int] = {}

    def __contains__(self, tag: str) -> bool:
        return bool(self._counts.get(tag))

    def follow(self, slash: str, tag: str, attributes: str) -> None:
        """Update the stack with the next tag. An end tag also closes any open nested elements."""
        if not slash:
            if tag and tag not in _VOID_ELEMENTS and not _is_self_closing(attributes):
                self._stack.append(tag)
                self._counts[tag] = self._counts.get(tag, 0) + 1
        elif self._counts.get(tag):
            while (closed_tag := self._stack.pop()) != tag:
                self._counts[closed_tag] -= 1
            self._counts[tag] -= 1


class _LazyPageParser:
    """Forward-only parser that tracks open elements only as far as an anchor requires."""

    def __init__(self, html: str):
        self._html = html
        self._open = _OpenElementStack()
        self._followed_to = 0

    def label_from(self, start: int) -> str:
        """Return the text from `start` to the next anchor tag or an enclosing element's end tag."""
        html = self._html
        parts = []
        nested = _OpenElementStack()
        position = start
        for token in _MARKUP.finditer(html, start):
            parts.append(html[position : token.start()])
            slash, name, attributes = token.groups("")
            tag = name.lower()
            if tag == "a" or (
                slash and tag not in nested and tag in self._open_at(start)
            ):
                break
            nested.follow(slash, tag, attributes)
            position = token.end()
        else:
            parts.append(html[position:])
        return "".join([_unescape_text(part) for part in parts if part])

    def _open_at(self, position: int) -> _OpenElementStack:
        for slash, name, attributes in _MARKUP.findall(
            self._html, self._followed_to, position
        ):
            self._open.follow(slash, name.lower(), attributes)
        self._followed_to = position
        return self._open


def _extract_href(attributes: str) -> str | None:
    """Return a tag's last `href`: an empty string if it has no value, or None if it is absent."""
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(attributes)
    ):
        if name.lower() == "href":
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY.sub(_unescape_attribute_entity, value)
                if "&" in value
                else value
            )
    return None


def _is_self_closing(attributes: str) -> bool:
    """Return True for `<a href="x"/>` but not `<a href=x/>`, whose slash is part of the value."""
    return attributes.endswith("/") and all(
        attribute.end() < len(attributes)
        for attribute in _ATTRIBUTE.finditer(attributes)
    )


def _unescape_attribute_entity(entity: re.Match[str]) -> str:
    """Decode only complete entities, so that query strings like `?a=1&copy=2` stay intact."""
    name = entity[1]
    return (
        _unescape_text(entity[0])
        if name is None or name in entities.html5
        else entity[0]
    )


def _unescape_text(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits
        return text
