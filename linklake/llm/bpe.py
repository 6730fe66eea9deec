"""Byte-pair encoding and decoding with a ready-made vocabulary.

Both directions are plain maps without a shuffle. A task merges each distinct word of a slice of
texts once (see `merges`) and copies its tokens to wherever it occurs.
"""

import json
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linklake.common.storage import read_bytes
from linklake.llm.batches import (
    RaggedArray,
    as_objects,
    apply_sliced_udf,
    unused_column_name,
    to_valid_utf8,
)
from linklake.llm.merges import UNUSED, MergeTable
from linklake.llm.pretokenizer import (
    CHAR_TO_BYTE,
    Pretokenizer,
    bytes_of_letters,
    require_supported,
    flatten_steps,
)

_PACKED_ID_DTYPE = np.dtype("<u4")
# The type of `token_ids` and how rows of ids take it on, by whether they are packed.
_ID_FORMATS = {
    False: ("array<int>", RaggedArray.to_lists),
    True: ("binary", partial(RaggedArray.to_packed, dtype=_PACKED_ID_DTYPE)),
}
# No UTF-8 holds this byte, so it tells a special token from a word with the same spelling.
_SPECIAL_TOKEN_MARKER = b"\xff"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary, with or without marks for the ends of words."""

    pretokenizer: Pretokenizer
    special: "regex.Pattern"
    special_ids: dict[bytes, int]
    inner_byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a JSON file of the `tokenizers` library. Executors need not reach it.

        Its truncation, padding and templates are not used. Other settings that would change the
        result and aren't supported raise `ValueError`.
        """
        settings = json.loads(read_bytes(path))
        model = settings["model"]
        added = settings.get("added_tokens") or []
        decoders = [
            step["type"] for step in flatten_steps(settings.get("decoder"), "decoders")
        ]
        require_supported(
            model["type"] == "BPE" and decoders in ([], ["ByteLevel"]),
            "model or decoder",
        )
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            require_supported(not any(token.get(option) for token in added), option)

        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        letters = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        require_supported(
            all(c in ids and c + word_end in ids for c in letters),
            "bytes without a token",
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        specials = {token["content"]: token["id"] for token in added}
        longest_first = "|".join(
            map(regex.escape, sorted(specials, key=len, reverse=True))
        )
        spell = bytes_of_letters if decoders else str.encode
        spellings = {
            token_id: spell(token) for token, token_id in (ids | specials).items()
        }
        return cls(
            pretokenizer=Pretokenizer.of(settings),
            special=regex.compile(f"({longest_first or '(?!)'})"),
            special_ids={
                _SPECIAL_TOKEN_MARKER + token.encode(): n
                for token, n in specials.items()
            },
            inner_byte_ids=np.array([ids[letter] for letter in letters], np.int32),
            last_byte_ids=np.array(
                [ids[letter + word_end] for letter in letters], np.int32
            ),
            merges=MergeTable.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            spellings=pa.array(
                map(spellings.get, range(max(spellings) + 1)), pa.binary()
            ),
            separator=b"" if decoders else b" ",
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The token ids of each text."""
        words = pa.array(map(self._words, as_objects(texts)), pa.list_(pa.binary()))
        coded = words.flatten().dictionary_encode()
        tokens = self._encode_words(coded.dictionary).take(coded.indices.to_numpy())
        return RaggedArray(tokens.values, tokens.offsets[words.offsets.to_numpy()])

    def decode(self, tokens: RaggedArray) -> pa.StringArray:
        """The text of each row of ids."""
        outside = (tokens.values < 0) | (tokens.values >= len(self.spellings))
        spelled = self.spellings.take(pa.array(tokens.values, mask=outside))
        known = tokens.where(as_objects(spelled.is_valid()))
        lists = pa.LargeListArray.from_arrays(known.offsets, spelled.drop_null())
        joined = as_objects(pc.binary_join(lists, self.separator))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _words(self, text: str) -> list[str | bytes]:
        words = []
        for n, piece in enumerate(self.special.split(text)):
            words += (
                [_SPECIAL_TOKEN_MARKER + piece.encode()]
                if n % 2
                else self.pretokenizer.words(piece)
            )
        return words

    def _encode_words(self, words: pa.BinaryArray) -> RaggedArray:
        spelled = RaggedArray.of_packed(words, np.uint8)
        last = spelled.offsets[1:] - 1
        parts = self.inner_byte_ids[spelled.values]
        parts[last] = self.last_byte_ids[spelled.values[last]]
        cells = self.merges.apply(RaggedArray(parts, spelled.offsets))
        for n in np.flatnonzero(
            spelled.values[spelled.offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]
        ):
            cells[spelled.offsets[n] : last[n]] = UNUSED
            cells[last[n]] = self.special_ids[words[n].as_py()]
        return RaggedArray(cells, spelled.offsets).where(cells != UNUSED)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each whole `text`, replacing columns of those names.

    The ids are an array or, if `packed`, little-endian unsigned 32-bit integers in one binary
    value, as training shards hold them. A null or empty text has no tokens. A special token that
    is spelled out in a text is recognised, and none is added. Other columns and repeated rows stay
    as they are, and an empty table stays empty.
    """
    id_type, to_arrow = _ID_FORMATS[packed]
    ids = apply_sliced_udf(
        lambda texts: to_arrow(tokenizer.encode(texts)), id_type, to_valid_utf8()
    )
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", _n_tokens(packed))


def decode_tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded`, the text of `token_ids` in either form that `encode_texts` gives.

    Null and unknown ids are skipped, and no ids give an empty text. A vocabulary that names no
    decoder gives its tokens as it spells them, joined by spaces.
    """
    packed = isinstance(rows.schema["token_ids"].dataType, BinaryType)

    def decode(ids: pa.Array) -> pa.Array:
        tokens = (
            RaggedArray.of_packed(ids, _PACKED_ID_DTYPE)
            if packed
            else RaggedArray.of_lists(ids, UNUSED)
        )
        return tokenizer.decode(tokens)

    ids = F.coalesce("token_ids", F.lit(b"") if packed else F.array())
    return rows.withColumn("decoded", apply_sliced_udf(decode, "string", ids))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """What `encode_texts` and then `decode_tokens` give, with one Python worker in place of two."""
    (id_type, to_arrow), both = _ID_FORMATS[packed], unused_column_name(
        docs, "round_trip"
    )

    def there_and_back(texts: pa.Array) -> pa.Array:
        tokens = tokenizer.encode(texts)
        columns = to_arrow(tokens), tokenizer.decode(tokens)
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result = apply_sliced_udf(
        there_and_back, f"token_ids {id_type}, decoded string", to_valid_utf8()
    )
    return (
        docs.withColumn(both, result)
        .withColumn("token_ids", F.col(both)["token_ids"])
        .withColumns({"n_tokens": _n_tokens(packed), "decoded": F.col(both)["decoded"]})
        .drop(both)
    )


def _n_tokens(packed: bool) -> Column:
    n_tokens = (
        F.length("token_ids") / _PACKED_ID_DTYPE.itemsize
        if packed
        else F.size("token_ids")
    )
    return n_tokens.cast("bigint")
