"""Test encoding and decoding against the `tokenizers` library, and merges against a naive BPE."""

import hashlib
import json
import struct
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from linklake.llm import jobs
from linklake.llm.batches import RaggedArray
from linklake.llm.bpe import Tokenizer, decode_tokens, encode_texts, round_trip
from linklake.llm.merges import UNUSED, MergeTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, read_table_rows

SPECIAL_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "<|ENDOFTEXT|> <|endof It'S we'll",
]
TEXT_FRAGMENTS = [*"abet '.1\n\t\xa0éΣİ漢😀́", "the", "ing", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    return Tokenizer.load(path), tokenizers.Tokenizer.from_file(path)


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_long_and_duplicate_texts_match_reference(spark, pair, packed):
    tokenizer, reference = pair
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TEXTS,
        *SPECIAL_TEXTS,
        "the" * 500,
        prose(1, 30_000),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    columns = "text", "token_ids", "n_tokens", "decoded", "key"
    result = collect_rows(
        decode_tokens(encode_texts(docs, tokenizer, packed=packed), tokenizer), *columns
    )
    assert collect_rows(round_trip(docs, tokenizer, packed=packed), *columns) == result
    assert [text for text, *_ in result] == texts
    for text, ids, n_tokens, decoded, passthrough_value in result:
        ids = np.frombuffer(ids, "<u4").tolist() if packed else ids
        assert (ids, decoded) == reference_round_trip(reference, text)
        assert (n_tokens, passthrough_value) == (len(ids), "own")


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_generated_texts_match_reference(pair, texts):
    tokenizer, reference = pair
    tokens = tokenizer.encode(pa.array(texts))
    actual = zip(
        (row.tolist() for row in tokens.rows()), tokenizer.decode(tokens).to_pylist()
    )
    assert list(actual) == [reference_round_trip(reference, text) for text in texts]


def test_recent_unicode_characters_match_reference(spark, pair):
    tokenizer, reference = pair
    # A new uppercase letter, a composing pair, a reordered combining mark, and newly added letters.
    texts = [
        "\ua7cb",
        "\U00011935\U00011930",
        "a\u1df9\u0301",
        "a\U00010940b",
        "a\U000323b0b 1",
    ]
    actual = collect_rows(
        round_trip(make_documents(spark, texts), tokenizer), "token_ids", "decoded"
    )
    assert actual == [reference_round_trip(reference, text) for text in texts]


def test_all_natively_pretokenized_characters_match_reference(pair):
    tokenizer, reference = pair
    code_points = np.flatnonzero(tokenizer.pretokenizer.is_settled)
    characters = [chr(code) for code in code_points if not 0xD800 <= code < 0xE000]
    texts = [
        " ".join(f"a{c}\u0301{c}1{c}" for c in chunk)
        for chunk in batched(characters, 64)
    ]
    encodings = reference.encode_batch(texts, add_special_tokens=False)
    rows = zip(texts, tokenizer.encode(pa.array(texts)).rows(), encodings, strict=True)
    assert [text for text, ids, encoding in rows if ids.tolist() != encoding.ids] == []


def test_byte_level_round_trip_is_lossless(tokenizer_dir):
    tokenizer = Tokenizer.load(f"{tokenizer_dir}/byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    assert tokenizer.decode(tokenizer.encode(pa.array(texts))).to_pylist() == texts


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), min_size=1), st.sampled_from([1, 50]))
    )
)
def test_merges_leftmost_lowest_rank_pair_in_short_and_long_words(patterns):
    rules = [
        (0, 0, 3),
        (1, 2, 4),
        (3, 0, 5),
        (3, 3, 6),
        (4, 3, 7),
        (0, 1, 8),
        (2, 8, 9),
    ]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}

    def apply_merges(word):
        while candidates := [
            (ranks[bigram], n)
            for n, bigram in enumerate(pairwise(word))
            if bigram in ranks
        ]:
            rank, index = min(candidates)
            word = [*word[:index], rules[rank][2], *word[index + 2 :]]
        return word

    sequences = [pattern * repeats for pattern, repeats in patterns]
    words = RaggedArray.of_lists(pa.array(sequences, pa.list_(pa.int32())))
    merged_ids = MergeTable.of(rules).apply(words)
    actual = RaggedArray(merged_ids, words.offsets).where(merged_ids != UNUSED)
    assert [row.tolist() for row in actual.rows()] == list(map(apply_merges, sequences))


def test_null_and_unknown_ids_are_skipped(spark, pair):
    tokenizer, reference = pair
    df = spark.createDataFrame(
        zip([None, [], [None, -5, 320, 10**6]]), "token_ids array<int>"
    )
    decoded = collect_rows(decode_tokens(df, tokenizer), "decoded")
    assert decoded == [("",), ("",), (reference.decode([320]),)]


def test_empty_input_returns_no_rows(spark, pair):
    assert (
        decode_tokens(
            encode_texts(make_documents(spark, []), pair[0]), pair[0]
        ).collect()
        == []
    )


def test_load_rejects_unsupported_normalizer(tokenizer_dir, tmp_path):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        config = json.load(file) | {"normalizer": {"type": "StripAccents"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="StripAccents"):
        Tokenizer.load(str(tmp_path / "other.json"))


def test_token_digests_hashes_every_document_without_a_shuffle(
    spark, sample_dir, tokenizer_dir
):
    reference = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")

    def compute_digests(row):
        ids, decoded = reference_round_trip(reference, row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = jobs.token_digests(spark, sample_dir)
    assert_rows(result, map(compute_digests, read_table_rows(sample_dir, "documents")))
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count(") ArrowEvalPython") == 1
    )
