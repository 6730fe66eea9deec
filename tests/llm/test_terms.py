"""Test the vectorised text helpers against pure-Python equivalents."""

from collections import Counter

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from linklake.llm.batches import iter_slices
from linklake.llm.terms import Tokens, count_terms, bucketize_hashes

TEXTS = st.lists(st.text("abAB é.!\n\xa0漢字\0", max_size=20), min_size=1, max_size=5)


@settings(max_examples=80, deadline=None)
@given(TEXTS, st.booleans(), st.booleans(), st.sampled_from([None, 2]))
def test_hashes_are_equal_iff_tokens_are_equal(texts, lower, symbols, max_length):
    pattern = r"[漢字]|[^\W漢字]+" + r"|[^\w\s]+" * symbols
    expected = [
        regex.findall(pattern, text.lower() if lower else text) for text in texts
    ]
    hashes = Tokens.of(pa.array(texts), lower=lower, symbols=symbols).hashes(max_length)
    assert hashes.lengths.tolist() == list(map(len, expected))

    stems = [token[:max_length] for tokens in expected for token in tokens]
    assert (
        len(set(stems))
        == len(set(hashes.values))
        == len(set(zip(stems, hashes.values)))
    )


@settings(max_examples=40, deadline=None)
@given(TEXTS)
def test_counts_terms_per_text(texts):
    terms = bucketize_hashes(
        Tokens.of(pa.array(texts), lower=True, symbols=True).hashes(), 31
    )
    distinct, counts = count_terms(terms)
    actual = dict(zip(zip(distinct.owners(), distinct.values), counts))
    assert actual == Counter(zip(terms.owners(), terms.values))


def test_iter_slices_preserves_texts_and_order():
    texts = ["a" * 900_000] * 5 + ["", "b" * 5_000_000, "c"]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts))]
    assert len(batches) > 2 and sum(batches, []) == texts
