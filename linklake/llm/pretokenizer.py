"""Normalise text and split it into words according to a byte-level tokenizer config.

Python, `regex` and the `tokenizers` library each ship a different version of the Unicode tables.
They agree on long-established characters and on symbols such as emoji. Text with any other
character falls back to the slower `tokenizers` implementation, so the output matches the library's.
"""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import regex
import tokenizers

# Default split pattern for byte-level tokenizers, used unless the config defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary files map these bytes to themselves, and the rest to characters starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}


@dataclass(frozen=True)
class Pretokenizer:
    """The normalisation and pre-tokenization steps that run before BPE merges."""

    normalizers: list[Callable[[str], str]]
    word: "regex.Pattern"
    is_settled: np.ndarray
    library: tokenizers.Tokenizer

    @classmethod
    def of(cls, config: dict) -> Self:
        """Build from a parsed tokenizer config. Unsupported steps raise `ValueError`."""
        steps = {name: config.get(name) for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        return cls(
            normalizers=list(
                map(
                    _build_normalizer, flatten_steps(steps["normalizer"], "normalizers")
                )
            ),
            word=_build_word_pattern(
                flatten_steps(steps["pre_tokenizer"], "pretokenizers")
            ),
            is_settled=np.array(
                [_is_unicode_stable(chr(code)) for code in range(0x20000)]
            ),
            library=tokenizers.Tokenizer.from_str(json.dumps(steps | empty_model)),
        )

    def words(self, text: str) -> list[str] | list[bytes]:
        """Normalise `text` and split it into words, returned as strings or UTF-8 bytes."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if (
            not text.isascii()
            and not self.is_settled.take(code_points, mode="clip").all()
        ):
            return self._words_by_library(text)
        for normalize in self.normalizers:
            text = normalize(text)
        return self.word.findall(text, concurrent=False)

    def _words_by_library(self, text: str) -> list[bytes]:
        normalized = (
            self.library.normalizer.normalize_str(text) if self.normalizers else text
        )
        pretokens = self.library.pre_tokenizer.pre_tokenize_str(normalized)
        return [bytes_of_letters(word) for word, _ in pretokens]


def flatten_steps(config: dict | None, steps_key: str) -> list[dict]:
    """Flatten an optional step or nested `Sequence` config into a list of steps."""
    if config and config["type"] == "Sequence":
        return [
            step
            for child in config[steps_key]
            for step in flatten_steps(child, steps_key)
        ]
    return [config] if config else []


def bytes_of_letters(token: str) -> bytes:
    """Decode a byte-level token to bytes, falling back to UTF-8 if any character is unmapped."""
    is_byte_level = CHAR_TO_BYTE.keys() >= set(token)
    return bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def require_supported(is_supported: bool, setting: str) -> None:
    """Raise `ValueError` for an unsupported `setting`, which would produce different token ids."""
    if not is_supported:
        raise ValueError(f"Unsupported tokenizer setting: {setting}")


def _is_unicode_stable(character: str) -> bool:
    """Return whether the character is in Unicode 3.2 or is a symbol no step treats specially."""
    is_symbol = unicodedata.category(character)[0] in "PS"
    in_unicode_3_2 = unicodedata.ucd_3_2_0.category(character) != "Cn"
    return in_unicode_3_2 or (is_symbol and not unicodedata.decomposition(character))


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a word-final capital sigma becomes a regular sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"String": old}, "content": new}:
            return lambda text: text.replace(old, new)
        case {"type": "Replace", "pattern": {"Regex": old}, "content": new}:
            pattern = regex.compile(old)
            replacement = new.replace("\\", r"\\")
            return lambda text: pattern.sub(replacement, text, concurrent=False)
    raise ValueError(f"Unsupported tokenizer setting: normalizer {step['type']}")


def _build_word_pattern(steps: list[dict]) -> "regex.Pattern":
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups and not regex.fullmatch(pattern, ""):
            return regex.compile(pattern)
    raise ValueError("Unsupported tokenizer setting: pre_tokenizer")
