"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

The algorithms are from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one.
"""

import numpy as np

from tillhouse.llm.arrays import sliding_uint64, sizes_to_offsets

_UNFILLED = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, in lexicographic order."""
    if not data:
        return np.zeros(0, np.int32)
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the preceding suffix in `sa`.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the
    previous position. Only irreducible positions need to be compared.
    """
    size = len(data)
    text = np.frombuffer(data, np.uint8)
    previous = np.full(size, size)
    previous[sa[1:]] = sa[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] > 0) & (text[:-1] == text[previous[1:] - 1])
    irreducible = np.flatnonzero(~is_reducible)
    predecessors = previous[irreducible]
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors, size - np.maximum(irreducible, predecessors)
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text`, which must have at least two symbols and end in a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
    bucket_sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    partial_sa = _induced_sort(text, is_s_type, bucket_sizes, lms_positions)
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[partial_sa]
    lms_order = lms_order[lms_order >= 0]

    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, bucket_sizes, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text, in which each LMS substring is replaced by its rank."""
    starts = lms_positions[lms_order] * text.itemsize
    lengths = (
        np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    ) * text.itemsize
    limits = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
    differs = (
        _common_prefix_lengths(text.tobytes(), starts[:-1], starts[1:], limits)
        < lengths[1:]
    )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = sizes_to_offsets(differs)
    return names


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
    size = len(text)
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    # S-type slots without an LMS suffix hold suffix 0, which induces nothing.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(
        sa, bucket_offsets[1::2].copy(), text[lms_positions], lms_positions
    )
    _induce_pass(sa, bucket_offsets[:-1:2].copy(), np.roll(text * ~is_s_type, 1))

    reversed_sa = np.where(is_s_slot[::-1], np.int32(_UNFILLED), sa[::-1])
    reversed_sa[-1] = size - 1
    _induce_pass(reversed_sa, size - bucket_offsets[2::2], np.roll(text * is_s_type, 1))
    return reversed_sa[::-1]


def _induce_pass(
    sa: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `sa` once, appending each suffix's predecessor to the bucket given by `prev_symbols`, if nonzero.

    Entries before the next unfilled slot are final, so they are processed in one vectorised step.
    """
    position, lookahead = 0, 256
    while position < len(sa):
        chunk = sa[position : position + lookahead]
        min_index = int(chunk.argmin())
        suffixes = chunk[:min_index] if chunk[min_index] == _UNFILLED else chunk
        symbols = prev_symbols.take(suffixes)
        inducing = symbols.nonzero()[0]
        _append_to_buckets(sa, bucket_heads, symbols[inducing], suffixes[inducing] - 1)
        position = position + len(suffixes)
        lookahead = 4 * len(suffixes) + 256


def _append_to_buckets(
    sa: np.ndarray, bucket_heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    indices = np.arange(len(symbols))
    packed = symbols.astype(np.int64) << 32 | indices
    packed.sort()
    buckets = packed >> 32
    sa[bucket_heads[buckets] + indices - buckets.searchsorted(buckets)] = suffixes[
        packed & 0xFFFFFFFF
    ]
    np.add.at(bucket_heads, buckets, 1)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at its limit."""
    blocks = sliding_uint64(data)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    offset = np.int64(0)
    while len(active):
        diff_bits = blocks[left[active] + offset] ^ blocks[right[active] + offset]
        lengths[active] = offset + (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3)
        offset += 8
        active = active[(diff_bits == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
