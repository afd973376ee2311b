"""Exact substring deduplication: remove long repeated byte strings using suffix arrays over small shards.

A *window* is a substring of the minimum length. Identical windows must be in the same shard, so texts
are partitioned by content. A window's *anchor* (minimizer) is its short substring with the smallest
hash, and consecutive windows with the same anchor form a *segment*. The steps are:

1. Filter out segments whose anchor occurs only once in the corpus, as they cannot contain a repeat.
2. Shard the rest by anchor. Identical segments are deduplicated and carry a copy count.
3. Use each shard's suffix array and LCP array to find exactly which windows repeat. An anchor is
   skipped only if all its segments have duplicates, since those segments repeat in full.
4. If an anchor is skewed, with more distinct segments than fit in a shard (e.g. part of a common
   footer), split its segments again using longer anchors. The final anchors are whole windows.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_isin,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    is_run_start,
)
from tillhouse.llm.frames import (
    KEY,
    join_on_document_key,
    document_key,
    num_parts_for_size,
    to_utf8_bytes,
    written,
)
from tillhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_batches,
    with_computed_columns,
)
from tillhouse.llm.words import merge_spans, without_spans
from tillhouse.operators.joins import skew_aware_join, skew_aware_shuffle_join
from tillhouse.sources.scratch import pin

# Periodic text can keep the same anchor indefinitely, so split segments after this many windows.
_MAX_SEGMENT_LENGTH = 512
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents, and may overlap. Matches never cross document
    boundaries. Adds `n_bytes` (input size), `removed_spans` (maximal spans, as byte offsets into the input)
    and `kept_bytes`. `text` is replaced by the remaining content; partially removed characters become U+FFFD.

    Null, empty and shorter texts are unchanged. Rows with the same text count as duplicates regardless of
    their ids. `shard_bytes` limits memory per task and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    texts = documents.select(
        *document_key(),
        to_utf8_bytes().alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(min_length // 6, 1), min_length - min_length // 8, min_length}
    )
    spans = _find_repeated_spans(texts, min_length, anchor_lengths, shard_bytes)
    with_spans = join_on_document_key(
        documents, spans, {"removed_spans": "spans"}, is_narrow=False
    )
    schema = "n_bytes long, removed_spans array<struct<start long, end long>>, kept_bytes binary"
    deduplicated = with_computed_columns(
        with_spans,
        _remove_spans,
        schema,
        to_utf8_bytes(),
        col("removed_spans.start"),
        col("removed_spans.end"),
    )
    return deduplicated.withColumn(
        "text",
        when(isnotnull("text"), make_valid_utf8(col("kept_bytes").cast("string"))),
    )


@written
def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the `spans` covered by repeated windows for each KEY. Each input row represents `copies` texts."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = _find_candidate_segments(texts, window, anchor_length)
    distinct = pin(
        segments.groupBy("anchor", "digest", "text")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("size", length("text"))
    )
    anchor_sizes = pin(distinct.groupBy("anchor").agg(F.sum("size").alias("size")))
    total_bytes, max_bytes = anchor_sizes.agg(F.sum("size"), F.max("size")).first()
    num_shards = num_parts_for_size(total_bytes, shard_bytes)

    if remaining_lengths and (max_bytes or 0) > shard_bytes:
        skewed_anchors = pin(
            anchor_sizes.filter(col("size") > shard_bytes).withColumn(
                "is_crowded", lit(True)
            )
        )
        flagged = skew_aware_join(
            distinct.drop("size"), skewed_anchors, ["anchor"], "size", "left"
        )
        skewed_texts = pin(
            flagged.filter("is_crowded").withColumnsRenamed(
                dict(zip(("anchor", "digest"), KEY))
            )
        )
        refined_spans = _find_repeated_spans(
            skewed_texts.drop("is_crowded"), window, remaining_lengths, shard_bytes
        )
        skewed_spans = refined_spans.join(skewed_texts, list(KEY)).select(
            *KEY, "copies", inline("spans")
        )
        segment_spans = _search_shards(
            flagged.filter("is_crowded IS NULL"), window, num_shards
        ).union(skewed_spans)
    else:
        segment_spans = _search_shards(distinct, window, num_shards)

    occurrences = skew_aware_shuffle_join(
        segments.drop("text", "copies"),
        pin(segment_spans),
        ["anchor", "digest"],
        "copies",
    )
    span = expr("named_struct('start', offset + start, 'end', offset + `end`)")
    return occurrences.groupBy(*KEY).agg(collect_set(span).alias("spans"))


@written
def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their `offset`, `text` and `digest`."""
    positions = _find_candidate_positions(texts, window, anchor_length)
    segments_col = transform(
        "places",
        lambda pos: pos.withField(
            "text", substring("text", pos["offset"] + 1, pos["length"])
        ),
    )
    segments = texts.join(positions, list(KEY)).select(
        *KEY, "copies", inline(segments_col)
    )
    return segments.drop("length").withColumn("digest", xxhash64("text"))


@written
def _find_candidate_positions(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    locate = partial(_locate_segments, window=window, anchor_length=anchor_length)
    schema = (
        "key_id long, key_hash long, offset int, length int, anchor long, uses long"
    )
    positions = pin(map_batches(texts, locate, schema))
    repeated_anchors = pin(
        positions.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    candidates = skew_aware_shuffle_join(
        positions.drop("uses"), repeated_anchors, ["anchor"], "uses"
    )
    return candidates.groupBy(*KEY).agg(
        collect_set(struct("offset", "length", "anchor")).alias("places")
    )


def _search_shards(segments: DataFrame, window: int, num_shards: int) -> DataFrame:
    shard = pmod(xxhash64("anchor"), lit(num_shards)).alias("shard")
    sharded = segments.select(
        shard, "anchor", "digest", "text", "copies", length("text").alias("size")
    )
    schema = "anchor long, digest long, copies long, start int, end int"
    return map_groups(sharded, ["shard"], partial(_search_shard, window=window), schema)


def _search_shard(shard: pa.Table, window: int) -> Columns:
    """Return the spans covered by repeated windows in each segment of the shard."""
    anchors, digests, copies, sizes = (
        shard[name].to_numpy() for name in ("anchor", "digest", "copies", "size")
    )
    needs_search = hash_isin(anchors, anchors[copies == 1])
    segment_ids, starts, ends = _find_repeated_windows(
        shard["text"].filter(needs_search).to_pylist(), copies[needs_search], window
    )
    duplicate_ids = np.flatnonzero(~needs_search)
    segment_ids = np.append(np.flatnonzero(needs_search)[segment_ids], duplicate_ids)
    spans = np.append(starts, np.zeros_like(duplicate_ids)), np.append(
        ends, sizes[duplicate_ids]
    )
    return anchors[segment_ids], digests[segment_ids], copies[segment_ids], *spans


def _find_repeated_windows(
    texts: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of repeated windows."""
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    sa = suffix_array(data)
    # Suffixes that start with the same window are adjacent in the suffix array and get the same id.
    window_ids = np.empty(len(data), np.int32)
    window_ids[sa] = np.cumsum((permuted_lcp_array(data, sa) < window)[sa])

    # Only count windows that end within their segment.
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    text_ids = sizes_to_segment_ids(window_counts)
    is_repeated = (
        np.bincount(window_ids[starts], copies[text_ids])[window_ids[starts]] > 1
    )
    text_ids, starts = text_ids[is_repeated], (starts - offsets[text_ids])[is_repeated]
    run_starts, run_lengths = find_runs(text_ids, starts - np.arange(len(starts)))
    return (
        text_ids[run_starts],
        starts[run_starts],
        starts[run_starts] + run_lengths + window - 1,
    )


def _locate_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[Columns]:
    """Yield each segment's position and anchor, and the number of anchor occurrences it represents."""
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        if len(data) < window:
            continue
        changes, anchors = _find_anchor_changes(
            np.frombuffer(data, np.uint8), window, anchor_length
        )
        starts = np.sort(np.append(changes, offsets[:-1]))
        text_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[text_ids + 1]
        )
        has_full_window = ends - starts >= window
        starts, ends, text_ids = (
            starts[has_full_window],
            ends[has_full_window],
            text_ids[has_full_window],
        )
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
        local_starts = starts - offsets[text_ids]

        run_starts, run_lengths = find_runs(
            text_ids, anchors, local_starts // _MAX_SEGMENT_LENGTH
        )
        key_id, key_hash, copies = (
            batch[name].to_numpy()[text_ids[run_starts]] for name in (*KEY, "copies")
        )
        lengths = ends[run_starts + run_lengths - 1] - starts[run_starts]
        yield key_id, key_hash, local_starts[run_starts], lengths, anchors[
            run_starts
        ].view(np.int64), copies * run_lengths


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of windows whose anchor position differs from the previous window's."""
    powers, inverse_powers = _rolling_hash_powers(_WINDOW_BATCH_SIZE + window)
    num_candidates = window - anchor_length + 1
    results = []
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[start : start + _WINDOW_BATCH_SIZE + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverse_powers[: len(hashes)]
        # Compute a sliding minimum by doubling. The position in the low bits breaks ties to the leftmost.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = np.flatnonzero(is_run_start(minima))
        positions = (minima[changes] & _POSITION_MASK).view(np.int64)
        results.append((start + changes, start + positions, hashes[positions]))
    changes, positions, anchors = map(np.concatenate, zip(*results))
    has_moved = is_run_start(positions)
    return changes[has_moved], anchors[has_moved]


@lru_cache(maxsize=4)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers 1, 2, 3, ... and 0, -1, -2, ... of the rolling hash base, modulo 2^64."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return (
        np.cumprod(np.full(count, GOLDEN_RATIO_64)),
        np.cumprod(np.full(count, inverse)) * GOLDEN_RATIO_64,
    )


def _remove_spans(
    texts: list[bytes], starts: list[list[int] | None], ends: list[list[int] | None]
) -> Columns:
    spans = [
        merge_spans(zip(row_starts or (), row_ends or ()))
        for row_starts, row_ends in zip(starts, ends)
    ]
    return [len(text) for text in texts], spans, list(map(without_spans, texts, spans))
