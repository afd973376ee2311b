"""Find candidate near-duplicate lines without shuffling any text.

Each signature of each line is shuffled as a 24-byte record. A task packs its records for the same
signature bucket into one row. A line is a *candidate* if it passes the similarity filters against
another line, or if it has a hot signature, one that is too frequent for pairwise comparison here.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import to_binary_array, find_runs, is_run_start
from tillhouse.llm.frames import num_parts_for_size, get_shuffle_partitions
from tillhouse.llm.line_signatures import WordSets, apply_filters
from tillhouse.llm.tasks import Columns, map_batches, slice_batches

_RECORD_DTYPE = np.dtype(
    [
        ("line", "<i8"),
        ("sketch", "<u8", (1,)),
        ("signature", "<u4"),
        ("size", "<u2"),
        ("missed", "<u2"),
    ]
)

# Sentinel `size` value: every line that shares this record's signature becomes a candidate.
_HOT_SIGNATURE_MARKER = 0
_MAX_POSTING_LIST_LENGTH = 32
_WORDS_PER_BUCKET = 1 << 19
_BUFFER_BYTES = 32 << 20


def find_candidate_lines(
    texts: DataFrame, levels: Broadcast, total_words: int, threshold: Fraction
) -> DataFrame:
    """Return the `digest` of every word set in the `text` column that is similar to a different set.

    The result may include false positives. `levels` holds the corpus word frequency levels, and
    `total_words` is the sum of the word set sizes.
    """
    buckets = max(
        num_parts_for_size(total_words, _WORDS_PER_BUCKET),
        4 * get_shuffle_partitions(texts),
    )
    emit_postings = partial(
        _emit_postings, levels=levels, buckets=buckets, threshold=threshold
    )
    postings = map_batches(
        texts, emit_postings, "bucket long, records binary"
    ).repartition("bucket")
    return map_batches(
        postings.sortWithinPartitions("bucket"),
        partial(_filter_buckets, threshold=threshold),
        "digest long",
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    levels: Broadcast,
    buckets: int,
    threshold: Fraction,
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        word_sets = WordSets(
            b"\n".join(batch["text"].to_pylist()).split(b"\n"), levels.value
        )
        signatures, line_indices, missed, sketches = word_sets.signatures(
            threshold, sketch_width=1
        )
        records = np.empty(len(signatures), _RECORD_DTYPE)
        records["line"], records["sketch"] = (
            word_sets.digests(0)[line_indices],
            sketches,
        )
        records["signature"], records["missed"] = signatures, missed
        records["size"] = np.where(
            word_sets.sizes < 1 << 16, word_sets.sizes, _HOT_SIGNATURE_MARKER
        )[line_indices]

        order = np.argsort(signatures)
        records = records.take(order)
        keep_indices, hot_lines = _prune_records(records)
        bucket_ids = (
            (signatures[order[keep_indices]] >> 32) * np.uint64(buckets) >> 32
        ).view(np.int64)
        bucket_starts, _ = find_runs(bucket_ids)
        byte_offsets = (
            np.append(bucket_starts, len(keep_indices)) * _RECORD_DTYPE.itemsize
        )
        yield bucket_ids[bucket_starts], to_binary_array(
            records.take(keep_indices).tobytes(), byte_offsets
        )
        if len(hot_lines):
            # These lines are already candidates, so they can be routed through any bucket.
            marker_records = np.zeros(len(hot_lines), _RECORD_DTYPE)
            marker_records["line"] = hot_lines
            yield [int(signatures.sum()) % buckets], [marker_records.tobytes()]


def _filter_buckets(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["records"])
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        buffer, buffer_limit = bytearray(), _BUFFER_BYTES
        for _, block in bucket_rows:
            buffer += block.as_py()
            if len(buffer) > buffer_limit:
                records, hot_lines = _sort_and_prune(buffer)
                buffer = bytearray(records.tobytes())
                buffer_limit = records.nbytes + _BUFFER_BYTES
                yield (hot_lines,)
        records, hot_lines = _sort_and_prune(buffer)
        yield (np.union1d(hot_lines, _lines_with_candidate_match(records, threshold)),)


def _sort_and_prune(buffer: bytearray) -> tuple[np.ndarray, np.ndarray]:
    records = np.frombuffer(buffer, _RECORD_DTYPE)
    records = records.take(
        np.argsort(
            records["signature"].astype(np.int64) << 31 | records["line"] & 0x7FFFFFFF
        )
    )
    keep_indices, hot_lines = _prune_records(records)
    return records.take(keep_indices), hot_lines


def _prune_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the records to keep and the digests of lines with a hot signature.

    `records` must be sorted by signature. Consecutive duplicates are dropped, and each hot signature is
    collapsed to a single record, which is marked in place with `_HOT_SIGNATURE_MARKER`.
    """
    distinct_indices = np.flatnonzero(
        is_run_start(records["signature"], records["line"], records["size"])
    )
    run_starts, run_lengths = find_runs(records["signature"][distinct_indices])
    is_hot = run_lengths > _MAX_POSTING_LIST_LENGTH
    is_hot[
        np.searchsorted(
            run_starts,
            np.flatnonzero(records["size"][distinct_indices] == _HOT_SIGNATURE_MARKER),
            "right",
        )
        - 1
    ] = True
    drop_mask = np.repeat(is_hot, run_lengths)
    hot_lines = np.unique(records["line"][distinct_indices[drop_mask]])
    drop_mask[run_starts[is_hot]] = False
    records["size"][distinct_indices[run_starts[is_hot]]] = _HOT_SIGNATURE_MARKER
    return distinct_indices[~drop_mask], hot_lines


def _lines_with_candidate_match(records: np.ndarray, threshold: Fraction) -> np.ndarray:
    has_match = np.zeros(len(records), bool)
    continues_run = np.append(~is_run_start(records["signature"]), False)
    indices = np.flatnonzero(continues_run[1:])
    offset = 1
    while len(indices):
        matched = indices[
            apply_filters(
                records.take(indices), records.take(indices + offset), threshold
            )[0]
        ]
        has_match[matched] = has_match[matched + offset] = True
        offset += 1
        indices = indices[continues_run[indices + offset]]
    return records["line"][has_match]
