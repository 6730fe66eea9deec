"""Generate same-kind surrogate values for entities and format them to match each mention."""

import hmac
import re
import unicodedata
from random import Random

from linklake.llm.entities import (
    SEPARATED_KINDS,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)
from linklake.llm.person_names import NAMES, PHONEMES_BY_SCRIPT

_NAME_LIST_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 8
_VALID_ADDRESS_ATTEMPTS = 24
_VOWELS = "aeiouаеиоуыэюяαεηιουω"
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
_IDEOGRAPHS = range(0x4E00, 0x9FA6)
_HEX_CHAR_CLASSES = {
    digit: char_class
    for char_class in ("0123456789", "abcdef", "ABCDEF")
    for digit in char_class
}
_char_class_cache: dict[str, str] = {}


def generate_surrogate(secret: bytes, kind: str, entity: str, attempt: int) -> str:
    """Generate a candidate surrogate that can't be traced back to `entity` without `secret`.

    A format may have fewer unused values than the corpus needs, so later attempts produce longer
    values.
    """
    rng = Random(hmac.digest(secret, f"{attempt} {entity}".encode(), "sha256"))
    n_extra = max(0, attempt + 1 - _SAME_LENGTH_ATTEMPTS)
    extra_digits = "".join(rng.choices("0123456789", k=n_extra))
    match kind:
        case "email":
            address, _, tld = entity.rpartition(".")
            return f"{_randomize_characters(address, rng)}{extra_digits}.{tld}"
        case "card":
            body = entity[0] + _randomize_characters(entity[1:-1], rng) + extra_digits
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            country = entity[:2]
            account = _randomize_characters(entity[4:], rng) + extra_digits
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            return _generate_ipv4(entity, attempt, rng)
        case "ipv6":
            return entity[:2] + _randomize_characters(entity[2:], rng) + extra_digits
        case "phone" | "ssn":
            return (
                rng.choice("2345678")
                + _randomize_characters(entity[1:], rng)
                + extra_digits
            )
        case "street_address":
            return _generate_street_address(entity, extra_digits, rng)
        case _ if kind in NAMES and _get_unicode_script(entity[0]) == "CJK":
            return _generate_han_name(kind, entity + extra_digits, attempt, rng)
        case _ if (
            kind in NAMES and _get_unicode_script(entity[0]) in PHONEMES_BY_SCRIPT
        ):
            return _name(kind, _get_unicode_script(entity[0]), attempt, rng)
    return _randomize_characters(entity, rng) + extra_digits


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the separators and letter case of `mention` to `surrogate`."""
    if kind in SEPARATED_KINDS:
        chars = iter(surrogate)
        surrogate = "".join(
            [*(next(chars, "") if c.isalnum() else c for c in mention), *chars]
        )
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in NAMES:
        return surrogate.capitalize()
    char_pairs = zip(mention.ljust(len(surrogate)), surrogate)
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def _generate_ipv4(entity: str, attempt: int, rng: Random) -> str:
    """Generate an IPv4 address with the same octet lengths, or any lengths on later attempts."""
    preserve_lengths = attempt < _SAME_LENGTH_ATTEMPTS
    lengths = map(len, entity.split("."))
    first, *others = (
        _OCTETS_BY_LENGTH[n] if preserve_lengths else range(1, 256) for n in lengths
    )
    unicast = range(first.start, min(first.stop, 224))
    extra_octets = [range(256)] * max(0, attempt + 1 - _VALID_ADDRESS_ATTEMPTS)
    return ".".join(
        str(rng.choice(octets)) for octets in (unicast, *others, *extra_octets)
    )


def _generate_street_address(entity: str, extra_digits: str, rng: Random) -> str:
    """Randomize the street name and house number, preserving the street type."""

    def replace_match(match: re.Match) -> str:
        if match["number"]:
            return (
                rng.choice("123456789")
                + _randomize_characters(match[0][1:], rng)
                + extra_digits
            )
        return match["kept"] or rng.choice(_get_char_class(match[0]))

    return re.sub(
        rf"(?P<kept>{STREET_WORDS})|(?P<number>[0-9]+)|\w", replace_match, entity
    )


def _generate_han_name(kind: str, template: str, attempt: int, rng: Random) -> str:
    """Pick a known Han name of the same length as `template`, falling back to random ideographs.

    A multi-character fallback takes its last character from a known name, because that character
    indicates the gender of a given name.
    """
    known_names = [
        name for name in NAMES[kind] if _get_unicode_script(name[0]) == "CJK"
    ]
    candidates = [
        name for name in known_names if len(name) == len(template) and name != template
    ]
    if candidates and attempt < _NAME_LIST_ATTEMPTS:
        return rng.choice(candidates)
    suffix = rng.choice(known_names)[-1] if len(template) > 1 else ""
    return (
        "".join(map(chr, rng.choices(_IDEOGRAPHS, k=len(template) - len(suffix))))
        + suffix
    )


def _name(kind: str, script: str, attempt: int, rng: Random) -> str:
    known_names = [
        name for name in NAMES[kind] if _get_unicode_script(name[0]) == script
    ]
    if known_names and attempt < _NAME_LIST_ATTEMPTS:
        return rng.choice(known_names)
    consonants, vowels, female, male = PHONEMES_BY_SCRIPT[script]
    suffixes = {"female_name": female, "male_name": male}.get(kind, [""])
    phoneme_sets = [consonants, *[vowels, consonants] * (1 + attempt // 2), suffixes]
    return "".join(map(rng.choice, phoneme_sets))


def _randomize_characters(value: str, rng: Random) -> str:
    """Replace each letter and digit with a random one of the same class. Hex values stay hex."""
    is_hex = all(
        character in _HEX_CHAR_CLASSES for character in value if character.isalnum()
    )
    get_class = _HEX_CHAR_CLASSES.get if is_hex else _get_char_class
    return "".join(rng.choice(get_class(c)) if c.isalnum() else c for c in value)


def _get_char_class(character: str) -> str:
    """Return nearby Unicode characters with the same script, category (case) and vowel status."""

    def get_properties(char: str) -> tuple:
        is_vowel = unicodedata.normalize("NFD", char)[0].lower() in _VOWELS
        return _get_unicode_script(char), unicodedata.category(char), is_vowel

    if character not in _char_class_cache:
        block_start = ord(character) & ~0x7F
        block = map(chr, range(block_start, block_start + 0x80))
        _char_class_cache[character] = "".join(
            c for c in block if get_properties(c) == get_properties(character)
        )
    return _char_class_cache[character]


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
