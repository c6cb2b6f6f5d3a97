from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.words import Words, ngrams

TEXTS = st.lists(
    st.none() | st.text("aAbé語 \t\n\x0b\x00\xa0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_match(texts, n):
    hashes = ngrams(Words.between_spaces(pa.array(["skipped", *texts])[1:]).hashes(), n)
    words_by_doc = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    expected = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in words_by_doc
    ]
    assert hashes.lengths.tolist() == list(map(len, expected))
    all_ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert (
        len(set(all_ngrams))
        == len(set(hashes.values))
        == len(set(zip(all_ngrams, hashes.values)))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = [
        "x" * 50,
        "x" * 49 + "y",
        "x" * 49,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(Words.between_spaces(pa.array(words)).hashes().values)) == len(words)


def test_without_punctuation_ignores_unicode_case_and_punctuation():
    hashes = Words.without_punctuation(
        pa.array(["“Été”—it’s\xa0HOT。42!", "été it s hot 42"])
    ).hashes()
    assert hashes.lengths.tolist() == [5, 5]
    assert hashes.values[:5].tolist() == hashes.values[5:].tolist()
