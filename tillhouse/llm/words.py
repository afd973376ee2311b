"""Vectorized word tokenization for batches of texts, using offsets into a shared byte buffer."""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64,
    hash_isin,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

Span = tuple[int, int]

_ALL_BYTES = bytes(range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables for tokenization. Each maps separators to spaces and may lowercase A-Z.
# Only ASCII is affected, so the tables are safe to apply to UTF-8.
PRESERVE_CASE = re.sub(rb"[\x09-\x0D]", b" ", _ALL_BYTES)
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", _ALL_BYTES.lower())


class TokenizedTexts:
    """The words of `texts`, indexed across the whole batch. Text `i` spans words `first[i]` to `first[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([*texts, b""]).translate(translation_table)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != ord(" "), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by mixing and summing its 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = concat_ranges(1, tail_block_counts) * 8
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(tail_blocks) + offsets.view(np.uint64))
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        totals = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            values, self.first[:-1][has_words], dtype=totals.dtype
        )
        return totals

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of `width` words that repeats within the same text."""
        starts = concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))
        ngram_hashes = self.owners[starts].view(np.uint64)
        for offset in range(width):
            ngram_hashes = mix64(ngram_hashes + self.hashes[starts + offset])
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        is_covered = np.zeros(len(self), bool)
        if len(duplicate_hashes):
            starts = starts[hash_isin(ngram_hashes, duplicate_hashes)]
            for offset in range(width):
                is_covered[starts + offset] = True
        return is_covered


class ByteCounts:
    """A byte histogram for each text in a batch."""

    def __init__(self, texts: Sequence[bytes]):
        self._counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )

    def of(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that match a character class such as `rb"[A-Z]"`."""
        return self._counts[
            :, [match.start() for match in re.finditer(byte_class, _ALL_BYTES)]
        ].sum(axis=1)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Return `text` with `spans` removed. The spans must be sorted and disjoint."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
