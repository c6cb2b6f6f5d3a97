from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from panelrisk.llm.queries import document_token_counts
from panelrisk.llm.token_counts import count_tokens
from panelrisk.llm.tokenizer import DEFAULT_FILE
from tests.helpers import read_pandas
from tests.llm.corpus import to_multiset, documents, generate_words

TEXT_FRAGMENTS = (
    "a|the| the|'ll|'|l|re| |  |\n|\n\n|\t|\xa0| |\x85|é|é|語|😀|12|.|!!|<|\x00".split(
        "|"
    )
)
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(rows: list[tuple], name: str = DEFAULT_FILE) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (i, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for i, text in texts
    )


@pytest.mark.parametrize(
    ("name", "chunk", "overlap"),
    [
        (DEFAULT_FILE, 10_000, 64),
        (DEFAULT_FILE, 40, 16),
        (DEFAULT_FILE, 7, 2),
        ("word_bpe_49k.json", 60, 24),
    ],
)
def test_chunked_counts_match_unchunked_counts(spark, name, chunk, overlap):
    rng = random.Random(0)
    rows = [(size, "".join(rng.choices(TEXT_FRAGMENTS, k=size))) for size in range(300)]
    rows += [
        (500, None),
        (None, rows[200][1]),
        (None, None),
        rows[250],
        (250, rows[251][1]),
    ]
    counts = count_tokens(documents(spark, rows), tokenizer_path(name), chunk, overlap)
    assert to_multiset(
        counts.select("doc_id", "n_bytes", "n_tokens")
    ) == count_tokens_unchunked(rows, name)


def test_overlap_increases_only_when_chunks_fail_to_align(spark):
    text = " ".join(generate_words(20_000, 1))
    rows = [
        (1, text),
        (2, text[:1900] + "x" * 200 + text[:9000]),
        (3, "y" * 5000),
        (4, "short"),
    ]
    counts = count_tokens(documents(spark, rows), chunk_chars=2000, overlap_chars=32)
    assert to_multiset(
        counts.select("doc_id", "n_bytes", "n_tokens")
    ) == count_tokens_unchunked(rows)
    chunking_by_doc = {
        row.doc_id: (row.n_chunks > 1, row.overlap) for row in counts.collect()
    }
    assert chunking_by_doc == {
        1: (True, 32),
        2: (True, 256),
        3: (False, 2048),
        4: (False, 0),
    }


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_token_counts_job_on_sample_data(spark, small):
    expected = count_tokens_unchunked(
        read_pandas(small, "documents")[["doc_id", "text"]].values.tolist()
    )
    counts = document_token_counts(spark, small).drop("n_chunks")
    assert to_multiset(counts) == Counter((*row, row[2] > 512) for row in expected)
