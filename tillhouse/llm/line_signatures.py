"""Signatures and filters for an exact Jaccard similarity join on the word sets of lines.

Words are sorted by ascending frequency, so two similar lines must share words within short
prefixes. The positional, length and suffix filters follow Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). In a large corpus even rare words are shared by chance, so, as in
Wang et al., "Local Similarity Search for Unstructured Text" (2016), a *signature* is a pair of prefix
words in the same hash class. Similar lines share more words than there are classes, so they always
share a signature.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    is_run_start,
)
from tillhouse.llm.words import ALPHANUMERIC, TokenizedTexts

# Number of hash slots for word counts. Collisions can make a prefix less selective but never affect correctness.
FREQUENCY_SLOTS = 1 << 20
_STRIPE_SIZE = 1 << 10

# Each token is bit-packed into one integer that sorts by line, then frequency level, then word hash.
_HASH_BITS, _LEVEL_BITS, _LINE_BITS = 44, 7, 13
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)


class Signatures(NamedTuple):
    """Signatures, their line indices, and the metadata used by the positional and suffix filters.

    For the first signature two lines share, `missed` is a lower bound on the unmatched words before it.
    Each word after it flips one bit of its sketch, so the Hamming distance between two sketches is a
    lower bound on the number of differing suffix words.
    """

    values: np.ndarray
    lines: np.ndarray
    missed: np.ndarray
    sketches: np.ndarray


class WordSets:
    """The distinct word hashes of each line, sorted by ascending frequency.

    Lines without words are skipped, and `numbers` holds the input indices of the remaining lines.
    If `levels` is omitted, the words are not ordered by frequency.
    """

    def __init__(self, lines: Sequence[bytes], levels: np.ndarray | None = None):
        words = TokenizedTexts(lines, ALPHANUMERIC)
        self.numbers = np.flatnonzero(words.counts)
        counts = words.counts[self.numbers]
        tokens = words.hashes & _HASH_MASK
        if levels is not None:
            tokens |= levels[hashes_to_slots(tokens)].astype(np.uint64) << _HASH_BITS
        tokens |= sizes_to_segment_ids(counts).view(np.uint64) << (
            _HASH_BITS + _LEVEL_BITS
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise([*offsets[:: 1 << _LINE_BITS], len(tokens)]):
            tokens[start:end].sort()
        distinct_indices = np.flatnonzero(is_run_start(tokens))
        self.tokens = tokens[distinct_indices] & _HASH_MASK
        self.first = np.searchsorted(distinct_indices, offsets[:-1])
        self.sizes = np.diff(self.first, append=len(distinct_indices))

    def digests(self, seed: int) -> np.ndarray:
        """Return an order-independent 64-bit hash of each word set."""
        return np.add.reduceat(
            mix64(self.tokens | np.uint64(seed << _HASH_BITS)), self.first
        ).view(np.int64)

    def signatures(self, threshold: Fraction, sketch_width: int) -> Signatures:
        """Generate signatures such that any two distinct sets with similarity >= `threshold` share one.

        The number of hash classes depends on the smaller set's *band*: its size rounded down to a power
        of two. A set that could match sets in the band below its own gets signatures for both bands.
        Each sketch has `sketch_width` * 64 bits.
        """
        min_match_sizes = -(-self.sizes * threshold.numerator // threshold.denominator)
        own_bands = _size_band(self.sizes)
        min_bands = _size_band(min_match_sizes)
        two_band_lines = np.flatnonzero(min_bands < own_bands)
        lines = np.append(np.arange(len(own_bands)), two_band_lines)
        bands = np.append(own_bands, min_bands[two_band_lines])
        sizes = self.sizes[lines]
        max_missed = sizes - min_overlap(
            sizes, np.maximum(min_match_sizes[lines], bands), threshold
        )
        num_classes = np.maximum(
            bands * min(1.5 * float(1 - threshold), 0.5), 1
        ).astype(np.int64)

        prefix_lengths = np.minimum(sizes, max_missed + num_classes + 1)
        token_indices = concat_ranges(self.first[lines], prefix_lengths)
        prefix_ids = sizes_to_segment_ids(prefix_lengths)
        tokens = self.tokens[token_indices]
        class_ids = (tokens >> (_HASH_BITS - 24)).view(np.int64) * num_classes[
            prefix_ids
        ] >> 24
        packed = np.sort(
            (sizes_to_offsets(num_classes)[prefix_ids] + class_ids) << 32
            | np.arange(len(tokens))
        )
        positions = packed & 0xFFFFFFFF
        rank_in_class = concat_ranges(0, find_runs(packed >> 32)[1])

        # Before the first signature two sets share, each class contains at most one shared word.
        is_class_repeat = np.zeros(len(tokens), bool)
        is_class_repeat[positions] = rank_in_class > 0
        cumulative_repeats = sizes_to_offsets(is_class_repeat)
        missed = (
            cumulative_repeats[positions]
            - cumulative_repeats[sizes_to_offsets(prefix_lengths)][prefix_ids]
        )
        pair_counts = rank_in_class * (missed <= max_missed[prefix_ids])
        second = sizes_to_segment_ids(pair_counts)
        first = second - concat_ranges(1, pair_counts)
        prefix_ids = prefix_ids[second]
        values = mix64(
            mix64(tokens[positions[first]])
            + tokens[positions[second]]
            + bands[prefix_ids].view(np.uint64) * GOLDEN_RATIO_64
        )
        last_token_indices = (self.first + self.sizes - 1)[lines[prefix_ids]]
        sketches = self._sketches(
            token_indices[positions[second]], last_token_indices, sketch_width
        )
        return Signatures(values, lines[prefix_ids], missed[second], sketches)

    def _sketches(
        self, start_exclusive: np.ndarray, end_inclusive: np.ndarray, width: int
    ) -> np.ndarray:
        bits = np.uint64(1) << (self.tokens & 63)
        column = (self.tokens >> 6) & (width - 1)
        prefix_xors = (
            np.bitwise_xor.accumulate(bits * (column == index))
            for index in range(width)
        )
        return np.stack(
            [
                prefix_xor[start_exclusive] ^ prefix_xor[end_inclusive]
                for prefix_xor in prefix_xors
            ],
            axis=1,
        )


def hashes_to_slots(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (FREQUENCY_SLOTS - 1)


def pack_counts(counts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Serialize the nonzero slot counts into one binary value per stripe of adjacent slots."""
    slots = np.flatnonzero(counts)
    stripe_starts, _ = find_runs(slots // _STRIPE_SIZE)
    return slots[stripe_starts] // _STRIPE_SIZE, to_binary_array(
        counts[slots] * FREQUENCY_SLOTS + slots,
        8 * np.append(stripe_starts, len(slots)),
    )


def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Unpack the `counts` column and return the total count for each slot."""
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        packed = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int64)
        np.add.at(counts, hashes_to_slots(packed), packed // FREQUENCY_SLOTS)
    return counts


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a log scale with two levels per doubling."""
    return (2 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def min_overlap(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum number of words that sets of these sizes must share to reach the threshold."""
    return -(
        -(left_sizes + right_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def apply_filters(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the length, positional and suffix filters to pairs of records that share a signature.

    Return a mask of the pairs that may be similar and a lower bound on each pair's differing words.
    Records need `size`, `missed` and `sketch` fields. A similar pair is only guaranteed to pass for
    the first signature it shares.
    """
    left_sizes = left["size"].astype(np.int64)
    right_sizes = right["size"].astype(np.int64)
    overlap = min_overlap(left_sizes, right_sizes, threshold)
    suffix_distance = np.bitwise_count(left["sketch"] ^ right["sketch"]).sum(
        axis=1, dtype=np.int64
    )
    min_distance = suffix_distance + left["missed"] + right["missed"]
    passes_length = np.minimum(left_sizes, right_sizes) >= overlap
    passes_position = (left_sizes - left["missed"] >= overlap) & (
        right_sizes - right["missed"] >= overlap
    )
    return (
        passes_length
        & passes_position
        & (min_distance <= left_sizes + right_sizes - 2 * overlap),
        min_distance,
    )


def to_word_set(line: bytes) -> set[bytes]:
    return set(line.translate(ALPHANUMERIC).split())


def are_similar(left: set[bytes], right: set[bytes], threshold: Fraction) -> bool:
    """Return whether the exact Jaccard similarity, computed on words rather than hashes, reaches the threshold."""
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return 1 << (np.frexp(sizes)[1].astype(np.int64) - 1)
