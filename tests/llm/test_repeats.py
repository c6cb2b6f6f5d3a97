from __future__ import annotations

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.queries import repeat_removal
from panelrisk.llm.repeats import RepeatSearchParams, remove_repeats
from panelrisk.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.helpers import read_pandas
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    generate_words,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=150).map(bytes)


@given(SMALL_ALPHABET_BYTES | st.binary(max_size=60), st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_naive_sort(fragment, repetitions):
    text = fragment * repetitions
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert (
        permuted_common_prefixes(np.frombuffer(text, np.uint8), order)[order].tolist()
        == expected_lcp
    )


def brute_force_repeat_removal(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return result


def run_repeat_removal(spark, rows: list[tuple], params: RepeatSearchParams) -> Counter:
    result = remove_repeats(documents(spark, rows), params).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize(
    "search",
    [RepeatSearchParams(), RepeatSearchParams(shard_bytes=20_000, runs_per_anchor=3)],
)
def test_repeat_removal_matches_brute_force(spark, at_scale, search):
    passage = generate_words(80, 1)
    long_doc = generate_words(20_000, 2)
    texts = [
        generate_words(30, 10 + seed) + passage + generate_words(seed, 50 + seed)
        for seed in range(25)
    ]
    texts += [
        long_doc,
        replace_random_words(long_doc[5000:9000], 40, 1),
        generate_words(60, 3) + generate_words(40, 4) + generate_words(60, 3),
    ]
    digits = "".join(hashlib.sha512(bytes([number])).hexdigest() for number in range(8))
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "cd" * 40_000,
    ]
    texts += [
        f"x{digits[:200]}y",
        f"z{digits[:200]}",
        f"x{digits[200:399]}y",
        f"z{digits[200:399]}w",
    ]
    texts += [digits[400:700], digits[400:550], digits[550:700]]
    rows = [
        *enumerate(texts),
        (90, digits[700:]),
        (90, digits[700:]),
        (None, texts[0][40:]),
        (3, texts[25][:900]),
    ]
    assert run_repeat_removal(spark, rows, search) == Counter(
        brute_force_repeat_removal(rows, 200)
    )


def test_handles_short_window_and_small_vocabulary(spark):
    rows = [
        (seed, "".join(generate_words(seed, seed, vocabulary=6))) for seed in range(60)
    ]
    params = RepeatSearchParams(window=14, shard_bytes=1000, runs_per_anchor=10)
    assert run_repeat_removal(spark, rows, params) == Counter(
        brute_force_repeat_removal(rows, 14)
    )


def test_handles_empty_input(spark):
    assert not run_repeat_removal(spark, [], RepeatSearchParams())


def test_repeat_removal_job_on_sample_data(spark, tiny):
    rows = read_pandas(tiny, "documents")[["doc_id", "text"]].values.tolist()
    assert to_multiset(repeat_removal(spark, tiny)) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeat_removal(rows, 200)
    )
