"""Detect personally identifiable information (PII) and secrets in text.

Each mention has an `entity`, its normalized value, so `(212) 555-0142` and `+1 212.555.0142`
resolve to the same entity. Given names and surnames are separate entities, so "Ms. Lopez" stays
linked to "Maria Lopez".
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from linklake.llm.batches import as_objects, apply_sliced_udf, to_valid_utf8
from linklake.llm.person_names import (
    CASELESS_TITLES,
    GENDERED_SUFFIX_PATTERN,
    HAN_TITLES,
    NAMES,
    TITLES,
)

# Entity kinds that are normalized by stripping non-alphanumeric characters.
SEPARATED_KINDS = ("card", "iban", "mac_address", "phone", "ssn")

# Street types in English, German and French/Spanish, and the particles used in street names.
_STREET_TYPES_AFTER_NAME = (
    r"Street|St\.|Avenue|Ave\.|Road|Rd\.|Boulevard|Blvd\.|Lane|Drive|Terrace"
)
_STREET_COMPOUND_SUFFIXES = r"straße|strasse|str\.|gasse|allee"
_STREET_TYPES_BEFORE_NAME = (
    r"[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse|[Cc]alle|[Aa]venida|[Pp]aseo"
)
_PARTICLE = r"de|del|des|du|la|las|los"
# The non-identifying parts of a street address entity.
STREET_WORDS = rf"(?:{_STREET_COMPOUND_SUFFIXES}|\b(?:{_STREET_TYPES_BEFORE_NAME}|{_PARTICLE}))(?= )"

_MENTIONS_SCHEMA = "array<struct<start int, end int, kind string, entity string>>"
_MENTION_ARROW_TYPE = pa.struct(
    {"start": "int32", "end": "int32", "kind": "string", "entity": "string"}
)
_Span = tuple[int, int, str]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in doubled) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _normalize_entity(kind: str, value: str) -> str:
    if kind in SEPARATED_KINDS:
        return "".join(filter(str.isalnum, value)).lower()
    return value if kind == "secret" else value.lower()


@dataclass(frozen=True)
class _RegexDetector:
    """Detects mentions captured by the `value` group of `pattern`.

    `gate` is a cheaper prefilter regex that must match every text that `pattern` matches.
    """

    kind: str
    gate: str
    pattern: str
    is_valid: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[_Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(_normalize_entity(self.kind, match["value"])):
                yield *match.span("value"), self.kind


class _NameDetector:
    """Detects person names from a title or known given name followed by a surname.

    Other occurrences of those names in the same text are also reported.
    """

    def __init__(self):
        self._kinds = {name: kind for kind in TITLES for name in NAMES[kind]}
        self._titles = {
            title: kind for kind, titles in TITLES.items() for title in titles
        }
        cased_names = filter(str.islower, self._kinds)
        given_names = "|".join(
            form for name in cased_names for form in (name.title(), name.upper())
        )
        titles = "|".join(self._titles)
        word = rf"(?!(?:{titles})\b)(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}\b"
        self.gate = rf"(?:{titles}|{given_names})\.? \p{{Lu}}"
        self._word = rf"\b{word}"
        self._person = (
            rf"\b(?:(?P<title>{titles})\.? (?:(?P<given>{word}) )?|(?P<given>{given_names}) )"
            rf"(?:(?P<given>{given_names}) |\p{{Lu}}\. ){{0,3}}"
            rf"(?P<surname>{word})(?:-(?P<surname>{word}))?"
        )

    def spans(self, text: str) -> Iterator[_Span]:
        kinds = {}
        for match in regex.finditer(self._person, text):
            title_kind = self._titles.get(match["title"])
            given_names = {name.lower() for name in match.captures("given")}
            if match["surname"].lower() not in given_names:
                surnames = dict.fromkeys(
                    map(str.lower, match.captures("surname")), "surname"
                )
                kinds |= surnames | {
                    name: self._kinds.get(name, title_kind) for name in given_names
                }
        for word in regex.finditer(self._word, text) if kinds else ():
            if kind := kinds.get(word[0].lower()):
                suffix = kind == "surname" and regex.search(
                    GENDERED_SUFFIX_PATTERN, word[0].lower()
                )
                yield word.start(), word.end() - (len(suffix[0]) if suffix else 0), kind


class _CaselessNameDetector:
    """Detects person names in Arabic and Devanagari script.

    These scripts have no capitalization to mark a name, so detection requires a word after a title,
    or a known given name followed by a known surname. Other occurrences of those names in the same
    text are also reported.
    """

    def __init__(self):
        known_names = ((name, kind) for kind, names in NAMES.items() for name in names)
        is_caseless = regex.compile(r"\p{Arabic}|\p{Devanagari}").match
        self._kinds = {name: kind for name, kind in known_names if is_caseless(name)}
        titles = "|".join(CASELESS_TITLES)
        given_names = "|".join(
            name for name, kind in self._kinds.items() if kind != "surname"
        )
        surnames = "|".join(
            name for name, kind in self._kinds.items() if kind == "surname"
        )
        self.gate = f"(?:{titles}|{given_names}) "
        self._person = (
            rf"\b(?:(?P<title>{titles}) (?P<name>[\p{{L}}\p{{M}}]{{2,40}})"
            rf"(?: (?P<name>{surnames}))?|(?P<name>{given_names}) (?P<name>{surnames}))\b"
        )

    def spans(self, text: str) -> Iterator[_Span]:
        kinds = {
            name: self._kinds.get(name) or CASELESS_TITLES[match["title"]]
            for match in regex.finditer(self._person, text)
            for name in match.captures("name")
        }
        for word in regex.finditer(r"[\p{L}\p{M}]+", text) if kinds else ():
            if kind := kinds.get(word[0]):
                yield *word.span(), kind


class _HanNameDetector:
    """Detects Chinese names from a known surname, an optional given name and a title.

    Other occurrences of the full name in the same text are also reported.
    """

    def __init__(self):
        self.gate = "|".join(HAN_TITLES)
        self._surname = (
            f"[{''.join(name for name in NAMES['surname'] if len(name) == 1)}]"
        )
        self._person = (
            rf"(?P<name>{self._surname}\p{{Han}}{{0,2}}?)(?P<title>{self.gate})"
        )

    def spans(self, text: str) -> Iterator[_Span]:
        matches = list(regex.finditer(self._person, text))
        kinds = {
            m["name"]: HAN_TITLES[m["title"]] for m in matches if len(m["name"]) > 1
        }
        yield from ((m.start(), m.start() + 1, "surname") for m in matches)
        for surname in regex.finditer(self._surname, text) if kinds else ():
            names = (
                text[surname.start() : surname.end() + n_given] for n_given in (2, 1)
            )
            if name := next(filter(kinds.get, names), None):
                yield *surname.span(), "surname"
                yield surname.end(), surname.start() + len(name), kinds[name]


_SECRET_LABELS = r"(?i:password|passwd|passwort|pwd|secret|token|(?:api|access|secret|private)[ _-]?key)"
_API_KEY_PREFIXES = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|AIza|Bearer "
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CALLING_CODE = (
    r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
)
_HOUSE_NUMBER = r"(?<!\w|[0-9][.,:/-])[1-9][0-9]{0,4}[A-Za-z]?(?!\w|[.,:/-][0-9])"
_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}(?:[ -]\p{Lu}\p{Ll}{1,30}){0,2}\b"
# Ordered by priority: the earlier detector takes precedence when mentions overlap.
_DETECTORS = (
    _RegexDetector(
        "secret", "PRIVATE KEY-", r"PRIVATE KEY-----\s*+(?P<value>[\w+/=\s]++)-----END"
    ),
    _RegexDetector(
        "secret", r"://[^\s/]+@", r"://[^\s/:@]{1,128}:(?P<value>[^\s/@]{1,128})@"
    ),
    _RegexDetector(
        "email",
        "@",
        r"(?<![\w%+-])(?P<value>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})\b",
    ),
    _RegexDetector("secret", "A[KS]IA", r"\bA[KS]IA(?P<value>[0-9A-Z]{16})\b"),
    _RegexDetector(
        "secret",
        _API_KEY_PREFIXES,
        rf"\b(?:{_API_KEY_PREFIXES})(?P<value>[\w.+/-]{{19,}}\w)",
        lambda value: any(map(str.isdigit, value)),
    ),
    _RegexDetector(
        "secret", r"\.eyJ", r"(?<![\w-])eyJ[\w-]++\.eyJ(?P<value>[\w-]++\.[\w-]++)"
    ),
    _RegexDetector(
        "secret",
        rf"""{_SECRET_LABELS}["']? *[:=]""",
        rf"""{_SECRET_LABELS}["']? *(?:[:=] *["']|= *|: *(?=[^\s0-9]{{0,64}}[0-9]))"""
        r"""(?P<value>[^\s"',;=<({$][^\s"',;&()]{4,}[^\s"',;&().])(?![\w(])""",
    ),
    _RegexDetector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?))\b",
        lambda value: iban_remainder(value) == 1,
    ),
    _RegexDetector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{2}",
        r"(?<!\w|[0-9][.-])(?P<value>[2-6][0-9]{3}(?:[0-9]{9,15}"
        r"|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
        lambda value: luhn_remainder(value) == 0,
    ),
    _RegexDetector(
        "ssn",
        "[0-9]{3}-[0-9]{2}-",
        r"(?<![\w-])(?P<value>(?!000)[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    ),
    _RegexDetector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.|[Vv]ersion )(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])",
    ),
    _RegexDetector(
        "mac_address",
        "(?:[:-][0-9A-Fa-f]{2}){5}",
        r"(?i)(?<![\w:-])(?P<value>[0-9a-f]{2}(?:[:-][0-9a-f]{2}){5})(?![:-]?\w)",
    ),
    _RegexDetector(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])(?P<value>[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
        _is_ipv6,
    ),
    _RegexDetector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+]|[0-9][.-]|\+[0-9]{2,3} )(?:\+?1[ .-]?)?"
        r"(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w|[.-][0-9])",
    ),
    _RegexDetector(
        "phone",
        r"\+[0-9]",
        rf"(?<![\w+])\+{_CALLING_CODE}[ .-]?(?:\(0\) ?)?"
        r"(?P<value>(?:\([0-9]{1,4}\)[ .-]?[0-9]{2}|[0-9](?:[ .-]?[0-9]){3})"
        r"(?:[ .-]?[0-9]){4,8})\b",
    ),
    _RegexDetector(
        "phone",
        r"\b0[1-9][0-9]{0,3}[ ./-][0-9]{2}",
        r"(?<![\w.,/-])0(?P<value>[1-9][0-9]{0,3}([ ./-])[0-9]{2,8}(?:\2[0-9]{2,4}){0,3})(?![\w:])",
        lambda value: 9 <= len(value) <= 11,
    ),
    _RegexDetector(
        "street_address",
        f" (?:{_STREET_TYPES_AFTER_NAME})",
        rf"(?P<value>{_HOUSE_NUMBER} {_STREET_NAME}) (?:{_STREET_TYPES_AFTER_NAME})(?!\w)",
    ),
    _RegexDetector(
        "street_address",
        f"(?:{_STREET_COMPOUND_SUFFIXES}) [1-9]",
        rf"\b(?P<value>\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER})",
    ),
    _RegexDetector(
        "street_address",
        rf"\b(?:{_STREET_TYPES_BEFORE_NAME}) ",
        rf"(?P<value>(?P<number>{_HOUSE_NUMBER},? )?\b(?:{_STREET_TYPES_BEFORE_NAME}) "
        rf"(?:(?:{_PARTICLE}) ){{0,2}}{_STREET_NAME}(?(number)|,? {_HOUSE_NUMBER}))",
    ),
    _NameDetector(),
    _CaselessNameDetector(),
    _HanNameDetector(),
)


def find_entities(text: str | Column = "text") -> Column:
    """Return the sorted, non-overlapping mentions in each full text, or an empty array if null.

    Each mention has a `kind`, an `entity`, and code point offsets `start` and `end` (exclusive).
    The span excludes non-identifying parts, such as a calling code or an API key prefix.
    """
    return apply_sliced_udf(_find_entities_batch, _MENTIONS_SCHEMA, to_valid_utf8(text))


def _find_entities_batch(texts: pa.Array) -> pa.Array:
    prefilter = "|".join(f"(?:{detector.gate})" for detector in _DETECTORS)
    rows = np.flatnonzero(as_objects(pc.match_substring_regex(texts, prefilter)))
    candidates = texts.take(rows)
    masks = [
        as_objects(pc.match_substring_regex(candidates, d.gate)) for d in _DETECTORS
    ]
    mentions = [[]] * len(texts)
    for row, text, *prefilter_hits in zip(
        rows, as_objects(candidates), *masks, strict=True
    ):
        detectors = (
            detector for detector, is_hit in zip(_DETECTORS, prefilter_hits) if is_hit
        )
        mentions[row] = _resolve_overlaps(
            text, (span for d in detectors for span in d.spans(text))
        )
    return pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))


def _resolve_overlaps(text: str, spans: Iterator[_Span]) -> list[tuple]:
    is_covered, mentions = bytearray(len(text)), []
    for start, end, kind in spans:
        if any(map(str.isalnum, text[start:end])) and 1 not in is_covered[start:end]:
            is_covered[start:end] = b"\1" * (end - start)
            mentions.append(
                (start, end, kind, _normalize_entity(kind, text[start:end]))
            )
    return sorted(mentions)
