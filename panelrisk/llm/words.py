"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.arrays import (
    LOW_BYTES,
    RaggedArray,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Inclusive ranges of the first two UTF-8 bytes of Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION = ((0xC280, 0xC2BF), (0xE280, 0xE281), (0xE380, 0xE380))


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. Null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split the texts on ASCII whitespace."""
        text_bytes = RaggedArray.of_bytes(pc.ascii_lower(texts))
        return cls._runs(
            text_bytes,
            (text_bytes.values != ord(" "))
            & ~_in_char_range(text_bytes.values, "\t", "\r"),
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and split them on whitespace and punctuation."""
        text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
        data = text_bytes.values
        is_word_byte = (
            _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9")
            | (data >= 0x80)
        )
        lead_offsets = np.flatnonzero(data >= 0xC2)
        byte_pairs = data[lead_offsets].astype(np.uint16) << 8 | data.take(
            lead_offsets + 1, mode="clip"
        )
        for low, high in _PUNCTUATION:
            punctuation_offsets = lead_offsets[
                (byte_pairs >= low) & (byte_pairs <= high)
            ]
            is_word_byte.put(
                punctuation_offsets[:, None] + np.arange(2 if low < 0xE000 else 3),
                False,
                mode="clip",
            )
        return cls._runs(text_bytes, is_word_byte)

    @classmethod
    def _runs(cls, text_bytes: RaggedArray, is_word_byte: np.ndarray) -> Words:
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            text_bytes.values,
            starts,
            ends - starts,
            starts.searchsorted(text_bytes.offsets),
        )

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Return each text's word hashes in order, optionally hashing only the first ``prefix_bytes`` of each word."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        windows = uint64_windows(self.data)
        hashes = mix64(windows[self.starts] & LOW_BYTES.take(lengths, mode="clip"))

        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        word_indices = long_indices.repeat(n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = windows[self.starts[word_indices] + offsets] & LOW_BYTES.take(
            lengths[word_indices] - offsets, mode="clip"
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return RaggedArray(
            mix64(hashes + lengths.view(np.uint64)).view(np.int64), self.offsets
        )


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's word n-gram hashes in order. Texts under ``n`` words produce one hash, or none if empty."""
    hashes = words.values.view(np.uint64)
    multipliers = mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    remaining_words = words.offsets[1:].repeat(words.lengths) - np.arange(len(hashes))
    ngram_hashes = hashes * multipliers[0]
    for shift in range(1, n):
        ngram_hashes[:-shift] += (
            hashes[shift:] * multipliers[shift] * (remaining_words[:-shift] > shift)
        )
    counts = np.minimum(words.lengths, np.maximum(words.lengths - n + 1, 1))
    return RaggedArray(ngram_hashes.view(np.int64), words.offsets).heads(counts)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
