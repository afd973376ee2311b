"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

1. The first pass counts the lines each word occurs in and hashes each line's word set. Lines with
   identical word sets are deduplicated, keeping the first occurrence.
2. The second pass applies the prefix, positional and length filters, leaving a small set of candidate lines.
3. Each candidate line is verified against its closest earlier candidate. This resolves nearly all lines
   in a large near-duplicate cluster with one comparison each, without enumerating the cluster's pairs.
4. Unresolved lines probe the blocks that contain their candidates. Filtering and verification run within
   each block and stop at a line's first match, so these pairs are never materialised either.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.frames import (
    KEY,
    join_on_document_key,
    document_key,
    get_shuffle_partitions,
    to_utf8_bytes,
    written,
)
from tillhouse.llm.line_sieve import find_candidate_lines
from tillhouse.llm.line_signatures import (
    FREQUENCY_SLOTS,
    WordSets,
    apply_filters,
    are_similar,
    frequency_levels,
    pack_counts,
    hashes_to_slots,
    sum_counts,
    to_word_set,
)
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    flat_map,
    map_batches,
    temp_column_name,
    slice_batches,
    with_computed_columns,
)
from tillhouse.llm.words import ALPHANUMERIC
from tillhouse.operators.joins import skew_aware_join, skew_aware_shuffle_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import broadcast_if_small, materialise_if_large
from tillhouse.sources.scratch import pin

_LINE_KEY = [*KEY, "line_no"]
_WORD_SET_KEY = ["digest", "second_digest"]
_SKETCH_WIDTH = 4
_SLICES_PER_BLOCK = 4
_ROUND_GROWTH_FACTOR = 4
_POSTING_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("size", "<i4"),
        ("missed", "<i4"),
        ("sketch", "<u8", (_SKETCH_WIDTH,)),
    ]
)


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    min_words: int = 1,
    slice_lines: int = 128,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line.

    Lines are delimited by LF. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    Lines are ordered by doc_id, then by position in the text; an earlier line counts even if it is itself
    removed. Lines with fewer than `min_words` distinct words are never removed or matched against.
    Replaces `text` with the remaining lines. Adds `removed_lines` (zero-based line numbers) and
    `is_emptied`, which is true if the removal left no words.

    Null and empty texts are unchanged. Different texts with the same ID are ordered by hash, and rows with
    the same ID and text are treated as one document and get the same result. Posting lists of skewed
    signatures are split into slices of about `slice_lines` lines, which does not affect the result.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1.")
    duplicates_df = _find_duplicate_lines(
        documents, Fraction(threshold).limit_denominator(), min_words, slice_lines
    )
    annotated_df = join_on_document_key(
        documents, duplicates_df, {"removed_lines": "lines"}
    )
    annotated_df = annotated_df.withColumn(
        "removed_lines", coalesce("removed_lines", array())
    )
    has_duplicates = size("removed_lines") > 0
    cleaned_col = temp_column_name()
    inputs = to_utf8_bytes(when(has_duplicates, col("text"))), col("removed_lines")
    cleaned_df = with_computed_columns(
        annotated_df, _drop_lines, f"{cleaned_col} binary, is_emptied boolean", *inputs
    )
    text = when(has_duplicates, col(cleaned_col).cast("string")).otherwise(col("text"))
    return cleaned_df.withColumn("text", text).drop(cleaned_col)


@written
def _find_duplicate_lines(
    documents: DataFrame, threshold: Fraction, min_words: int, slice_lines: int
) -> DataFrame:
    """Return the line numbers to remove as `lines`, with one row per KEY that has duplicate lines."""
    schema = "key_id long, key_hash long, line_no int, digest long, second_digest long, stripe int, counts binary"
    keyed_df = documents.select(*document_key(), to_utf8_bytes().alias("text"))
    stats_df = pin(
        map_batches(
            keyed_df,
            partial(_emit_digests_and_word_counts, min_words=min_words),
            schema,
        )
    )
    stripes_df = (
        stats_df.filter("stripe IS NOT NULL").repartition("stripe").select("counts")
    )
    word_counts = sum_counts(
        map_batches(stripes_df, _sum_stripes, "stripe int, counts binary")
        .toArrow()
        .to_batches()
    )
    levels = documents.sparkSession.sparkContext.broadcast(
        frequency_levels(word_counts)
    )
    candidate_digests_df = pin(
        find_candidate_lines(
            keyed_df.select("text"), levels, int(word_counts.sum()), threshold
        ).distinct()
    )

    lines_df = stats_df.filter("line_no IS NOT NULL").select(
        *_WORD_SET_KEY, struct(*_LINE_KEY).alias("place")
    )
    word_sets_df = pin(
        lines_df.groupBy(*_WORD_SET_KEY).agg(
            F.min("place").alias("first"), count("*").alias("uses")
        )
    )
    exact_duplicates_df = (
        skew_aware_shuffle_join(
            lines_df, word_sets_df.filter("uses > 1"), _WORD_SET_KEY, "uses"
        )
        .filter("place != first")
        .select("place.*")
    )

    candidate_keys_df = pin(
        word_sets_df.join(
            broadcast_if_small(candidate_digests_df), "digest", "left_semi"
        ).select("first.*")
    )
    ranked_df = pin(add_row_numbers(candidate_keys_df, _LINE_KEY, "rank"))
    exploded_df = keyed_df.select(
        *KEY,
        posexplode(split(col("text").cast("string"), "\n")).alias("line_no", "line"),
    )
    candidates_df = exploded_df.join(broadcast_if_small(ranked_df), _LINE_KEY).select(
        "rank", to_utf8_bytes("line").alias("text")
    )
    matched_df = _find_ranks_with_earlier_match(
        pin(candidates_df.distinct()), levels, threshold, slice_lines
    )
    near_duplicates_df = ranked_df.join(
        broadcast_if_small(matched_df), "rank", "left_semi"
    ).select(*_LINE_KEY)
    return (
        exact_duplicates_df.union(near_duplicates_df)
        .groupBy(*KEY)
        .agg(array_sort(collect_set("line_no")).alias("lines"))
    )


def _find_ranks_with_earlier_match(
    candidates_df: DataFrame, levels: Broadcast, threshold: Fraction, slice_lines: int
) -> DataFrame:
    """Return the `rank` of each candidate line that is similar to one with a smaller rank."""
    emit_signatures = partial(_emit_signatures, levels=levels, threshold=threshold)
    postings_df = pin(
        map_batches(
            candidates_df, emit_signatures, "signature long, rank long, posting binary"
        )
    )
    skewed_df = (
        postings_df.groupBy("signature")
        .agg(count("*").alias("uses"))
        .filter(col("uses") > slice_lines)
    )
    skewed_df = pin(skewed_df.withColumn("slices", ceil(col("uses") / slice_lines)))
    sized_postings_df = skew_aware_join(
        postings_df, skewed_df, ["signature"], "uses", "left"
    ).fillna({"slices": 1})
    salted_df = sized_postings_df.withColumn(
        "slice", pmod(xxhash64("signature", "rank"), "slices")
    )

    posting_lists_df = salted_df.selectExpr(
        "xxhash64(signature, slice) AS list", "rank", "posting"
    )
    sorted_df = (
        posting_lists_df.repartition("list")
        .sortWithinPartitions("list", "rank")
        .drop("rank")
    )
    closest_df = map_batches(
        sorted_df,
        partial(_find_closest_candidates, threshold=threshold),
        "rank long, earlier long, distance long",
    )
    pairs_df = pin(
        closest_df.groupBy("rank").agg(min_by("earlier", "distance").alias("earlier"))
    )
    matched_df = _verify_pairs(pairs_df, candidates_df, threshold)

    # A line with no candidate pair yet can only match in another slice of a skewed signature.
    unmatched_df = sized_postings_df.join(
        broadcast_if_small(matched_df), "rank", "left_anti"
    )
    unresolved_df = unmatched_df.join(
        broadcast_if_small(pairs_df), "rank", "left"
    ).filter("slices > 1 OR earlier IS NOT NULL")
    probes_df = pin(unresolved_df.select("signature", "rank"))
    block_lines_df, probe_plan_df = _plan_block_probes(
        probes_df, postings_df, candidates_df, _SLICES_PER_BLOCK * slice_lines
    )
    return reduce(
        DataFrame.union,
        _find_matches_in_rounds(
            block_lines_df, probe_plan_df, candidates_df, levels, threshold
        ),
        matched_df,
    )


def _plan_block_probes(
    probes_df: DataFrame,
    postings_df: DataFrame,
    candidates_df: DataFrame,
    lines_per_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Return `home` and `block` assignments for lines that share a signature with a probe, and the buckets to probe.

    Each line is bucketed by its most frequent signature (`home`), so near-duplicates are co-located however
    many signatures they share. A probe must search every bucket in which an earlier line has one of its signatures.
    """
    probe_signatures_df = materialise_if_large(probes_df.select("signature").distinct())
    matching_postings_df = pin(
        postings_df.select("signature", "rank").join(
            broadcast_if_small(probe_signatures_df), "signature", "left_semi"
        )
    )
    shared_signatures_df = pin(
        matching_postings_df.groupBy("signature")
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
    )
    sized_postings_df = skew_aware_join(
        matching_postings_df,
        shared_signatures_df.withColumn("crowd", col("uses")),
        ["signature"],
        "uses",
    )
    assignments_df = sized_postings_df.groupBy("rank").agg(
        F.max(struct("crowd", "signature"))["signature"].alias("home")
    )
    lines_df = pin(candidates_df.join(assignments_df, "rank"))

    num_blocks = ceil(
        greatest(count("*") / lines_per_block, F.sum(length("text")) / SLICE_BYTES)
    )
    buckets_df = pin(
        lines_df.groupBy("home").agg(
            count("*").alias("uses"), num_blocks.alias("blocks")
        )
    )
    block_lines_df = skew_aware_join(lines_df, buckets_df, ["home"], "uses").withColumn(
        "block", pmod(xxhash64("rank"), "blocks")
    )

    bucketed_postings_df = matching_postings_df.join(
        lines_df.select("rank", "home"), "rank"
    )
    bucket_index_df = pin(
        bucketed_postings_df.groupBy("signature", "home").agg(
            F.min("rank").alias("first")
        )
    )
    probe_plan_df = (
        probes_df.join(broadcast_if_small(bucket_index_df), "signature")
        .filter("first < rank")
        .select("rank", "home")
    )
    return block_lines_df, pin(
        probe_plan_df.distinct().join(
            broadcast_if_small(buckets_df.drop("uses")), "home"
        )
    )


def _find_matches_in_rounds(
    block_lines_df: DataFrame,
    probe_plan_df: DataFrame,
    candidates_df: DataFrame,
    levels: Broadcast,
    threshold: Fraction,
) -> Iterator[DataFrame]:
    """Search a growing number of blocks per round and yield each matched probe's `rank`. Only unmatched probes continue."""
    probe_blocks = partial(_probe_blocks, levels=levels, threshold=threshold)
    start = 0
    end = 1
    while not probe_plan_df.isEmpty():
        build_df = block_lines_df.filter(col("block").between(start, end - 1))
        block_ids = explode(expr(f"sequence({start}L, least(blocks, {end}) - 1)"))
        probes_df = probe_plan_df.join(candidates_df, "rank").withColumn(
            "block", block_ids
        )
        columns = "xxhash64(home, block) AS block", "rank", "text"
        combined_df = build_df.selectExpr(*columns, "true AS is_member").union(
            probes_df.selectExpr(*columns, "false")
        )
        sorted_df = combined_df.repartition("block").sortWithinPartitions(
            "block", desc("is_member")
        )
        matched_df = pin(map_batches(sorted_df, probe_blocks, "rank long"))
        yield matched_df
        probe_plan_df = pin(
            probe_plan_df.filter(col("blocks") > end).join(
                broadcast_if_small(matched_df), "rank", "left_anti"
            )
        )
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _verify_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `rank` of each pair whose lines meet the similarity threshold.

    The join is salted to avoid skew: a line that is `earlier` in many pairs is replicated once per salt,
    which spreads those pairs across tasks.
    """
    salted_df = pairs_df.withColumn(
        "salt", pmod(xxhash64("rank"), lit(get_shuffle_partitions(pairs_df)))
    )
    earlier_lines_df = candidates_df.toDF("earlier", "earlier_text").join(
        salted_df.select("earlier", "salt").distinct(), "earlier"
    )
    text_pairs_df = (
        salted_df.join(earlier_lines_df, ["earlier", "salt"])
        .join(candidates_df, "rank")
        .select("rank", "text", "earlier_text")
    )
    return pin(
        flat_map(
            text_pairs_df, partial(_rank_if_similar, threshold=threshold), "rank long"
        )
    )


def _rank_if_similar(
    rank: int, line: bytes, earlier: bytes, threshold: Fraction
) -> list[tuple[int]]:
    return (
        [(rank,)]
        if are_similar(to_word_set(line), to_word_set(earlier), threshold)
        else []
    )


def _emit_digests_and_word_counts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Yield a row with the key and digests of each eligible line, followed by rows of packed word counts."""
    word_counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        line_counts = np.array([text.count(b"\n") + 1 for text in texts])
        word_sets = WordSets(b"\n".join(texts).split(b"\n"))
        np.add.at(word_counts, hashes_to_slots(word_sets.tokens), 1)
        has_min_words = word_sets.sizes >= min_words
        line_indices = word_sets.numbers[has_min_words]
        keys = (
            batch[name].to_numpy()[sizes_to_segment_ids(line_counts)[line_indices]]
            for name in KEY
        )
        digests = (word_sets.digests(seed)[has_min_words] for seed in (0, 1))
        yield *keys, concat_ranges(0, line_counts)[line_indices], *digests, *[
            pa.nulls(len(line_indices))
        ] * 2
    stripes, packed_counts = pack_counts(word_counts)
    yield *[pa.nulls(len(stripes))] * 5, stripes, packed_counts


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    yield pack_counts(sum_counts(batches))


def _emit_signatures(
    batches: Iterator[pa.RecordBatch], levels: Broadcast, threshold: Fraction
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        signatures, _, postings = _build_postings(batch, levels, threshold)
        offsets = np.arange(len(postings) + 1) * _POSTING_DTYPE.itemsize
        yield signatures, postings["rank"], to_binary_array(postings.tobytes(), offsets)


def _build_postings(
    batch: pa.RecordBatch, levels: Broadcast, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of signatures, batch row indices and postings for the lines in the batch."""
    word_sets = WordSets(batch["text"].to_pylist(), levels.value)
    signatures, line_indices, missed, sketches = word_sets.signatures(
        threshold, _SKETCH_WIDTH
    )
    postings = np.empty(len(signatures), _POSTING_DTYPE)
    row_indices = word_sets.numbers[line_indices]
    postings["rank"], postings["missed"] = batch["rank"].to_numpy()[row_indices], missed
    postings["size"], postings["sketch"] = word_sets.sizes[line_indices], sketches
    return signatures.view(np.int64), row_indices, postings


def _find_closest_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    """For each posting, find the closest earlier one in its list that passes the filters. Assumes short, sorted lists."""
    postings, posting_list_ids = np.empty(0, _POSTING_DTYPE), np.empty(0, np.int64)
    for batch in batches:
        probes = np.frombuffer(
            b"".join(batch["posting"].to_numpy(zero_copy_only=False)), _POSTING_DTYPE
        )
        list_ids = np.asarray(batch["list"])
        carryover_mask = posting_list_ids == list_ids[0]
        postings, posting_list_ids = np.append(
            postings[carryover_mask], probes
        ), np.append(posting_list_ids[carryover_mask], list_ids)
        cursors, ends = (
            np.searchsorted(posting_list_ids, list_ids, side)
            for side in ("left", "right")
        )

        min_distances = np.full(len(probes), np.iinfo(np.int64).max)
        closest_ranks = np.zeros(len(probes), np.int64)
        active_indices = np.flatnonzero(cursors < ends)
        while len(active_indices):
            probe_indices = active_indices[
                postings["rank"][cursors[active_indices]]
                < probes["rank"][active_indices]
            ]
            passes_filters, distances = apply_filters(
                probes.take(probe_indices),
                postings.take(cursors[probe_indices]),
                threshold,
            )
            passes_filters &= distances < min_distances[probe_indices]
            hit_indices = probe_indices[passes_filters]
            min_distances[hit_indices], closest_ranks[hit_indices] = (
                distances[passes_filters],
                postings["rank"][cursors[hit_indices]],
            )
            cursors[probe_indices] += 1
            active_indices = probe_indices[cursors[probe_indices] < ends[probe_indices]]
        hit_indices = np.flatnonzero(closest_ranks)
        yield probes["rank"][hit_indices], closest_ranks[hit_indices], min_distances[
            hit_indices
        ]


def _probe_blocks(
    batches: Iterator[pa.RecordBatch], levels: Broadcast, threshold: Fraction
) -> Iterator[Columns]:
    """Yield the ranks of probes that match an earlier line in their block.

    Each block's small build side (`is_member`) arrives first and is held in memory, followed by any number of probes.
    """
    build_postings, build_list_ids, build_block_ids = (
        np.empty(0, _POSTING_DTYPE),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
    )
    words_by_rank: dict[int, set[bytes]] = {}
    for batch in slice_batches(batches):
        texts, ranks = batch["text"].to_pylist(), batch["rank"].to_pylist()
        signatures, row_indices, postings = _build_postings(batch, levels, threshold)
        block_ids, is_build_side = (
            np.asarray(batch[name])[row_indices] for name in ("block", "is_member")
        )
        list_ids, carryover_mask = (
            signatures ^ block_ids,
            build_block_ids == batch["block"][0].as_py(),
        )
        words_by_rank = {
            rank: words_by_rank[rank]
            for rank in np.unique(build_postings["rank"][carryover_mask]).tolist()
        }
        words_by_rank |= {
            ranks[row_idx]: to_word_set(texts[row_idx])
            for row_idx in np.unique(row_indices[is_build_side])
        }
        build_list_ids = np.append(
            build_list_ids[carryover_mask], list_ids[is_build_side]
        )
        sort_order = np.argsort(build_list_ids)
        build_postings = np.append(
            build_postings[carryover_mask], postings[is_build_side]
        ).take(sort_order)
        build_list_ids, build_block_ids = (
            build_list_ids[sort_order],
            np.append(build_block_ids[carryover_mask], block_ids[is_build_side])[
                sort_order
            ],
        )

        starts, ends = (
            np.searchsorted(build_list_ids, list_ids, side)
            for side in ("left", "right")
        )
        probes = np.flatnonzero(~is_build_side & (starts < ends))
        lengths = ends - starts
        matched_ranks = []
        probes = probes[np.argsort(row_indices[probes])]
        for run_start, run_length in zip(*find_runs(row_indices[probes])):
            probe_indices, row_idx = (
                probes[run_start : run_start + run_length],
                row_indices[probes[run_start]],
            )
            probe_indices, build_indices = np.repeat(
                probe_indices, lengths[probe_indices]
            ), concat_ranges(starts[probe_indices], lengths[probe_indices])
            is_earlier = build_postings["rank"][build_indices] < ranks[row_idx]
            probe_indices = probe_indices[is_earlier]
            build_indices = build_indices[is_earlier]
            passes_filters, _ = apply_filters(
                postings.take(probe_indices),
                build_postings.take(build_indices),
                threshold,
            )
            candidate_ranks, probe_words = np.unique(
                build_postings["rank"][build_indices[passes_filters]]
            ).tolist(), to_word_set(texts[row_idx])
            if any(
                are_similar(probe_words, words_by_rank[rank], threshold)
                for rank in candidate_ranks
            ):
                matched_ranks.append(ranks[row_idx])
        yield (matched_ranks,)


def _drop_lines(texts: list[bytes], removed: list[list[int]]) -> Columns:
    cleaned_texts, is_emptied = [], []
    for text, removed_lines in zip(texts, map(set, removed)):
        cleaned_texts.append(
            b"\n".join(
                line
                for line_no, line in enumerate(text.split(b"\n"))
                if line_no not in removed_lines
            )
        )
        is_emptied.append(
            bool(removed_lines)
            and not cleaned_texts[-1].translate(ALPHANUMERIC).strip()
        )
    return cleaned_texts, is_emptied
