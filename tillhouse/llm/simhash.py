"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

Comparing all pairs of tiles would take quadratic time. However, if the 64 bits are split into more
blocks than the Hamming radius, similar fingerprints match on some blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). For each combination of blocks, the distinct fingerprints are
hash-partitioned into cells by those bits, and tiles are compared within each cell. No match is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import (
    combinations,
    combinations_with_replacement,
    pairwise,
    product,
    repeat,
)
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import (
    KEY,
    join_on_document_key,
    document_key,
    num_parts_for_size,
    to_utf8_bytes,
    written,
)
from tillhouse.llm.tasks import (
    Columns,
    map_groups,
    temp_column_name,
    with_computed_columns,
)
from tillhouse.llm.words import LOWER_CASE, TokenizedTexts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sizing import broadcast_if_small, materialise_if_large
from tillhouse.sources.scratch import pin

_SEED = 42
_TILE_SIZE = 256
_SHINGLE_BATCH_SIZE = 1 << 14
_MAX_MASKS = 128
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column. A bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is hashed with XXH64 (seed 42) over
    its space-joined words. A text shorter than `shingle_words` is a single shingle; one with no words gets zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    return with_computed_columns(
        documents,
        partial(_compute_fingerprints, width=shingle_words),
        "fingerprint long",
        to_utf8_bytes(),
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, cell_size: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest doc_id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts with no words, including
    nulls, are matched like any other. `component_id` is null only if all ids in the group are null. Duplicate
    rows are preserved. `cell_size` limits the work per comparison and does not affect the result.
    """
    groups = _assign_groups(documents, shingle_words, radius, cell_size)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, cell_size: int = 4096
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each of the `near_duplicate_groups`.

    Ties are broken by the text hash. Among rows with the same id and text, an arbitrary one is kept.
    Regardless of corpus size, texts are shuffled only if there are too many duplicate keys to broadcast.
    """
    duplicate_keys = _find_duplicate_keys(documents, shingle_words, radius, cell_size)
    unique_rows = join_on_document_key(documents, duplicate_keys, {}, "left_anti")
    exact_duplicates = join_on_document_key(
        documents,
        materialise_if_large(duplicate_keys.filter("one_stays")),
        {},
        "left_semi",
    )
    key_col = temp_column_name()
    return unique_rows.union(
        exact_duplicates.withColumn(key_col, struct(*document_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@written
def _find_duplicate_keys(
    documents: DataFrame, shingle_words: int, radius: int, cell_size: int
) -> DataFrame:
    """Return each KEY with rows to drop. `one_stays` flags group representatives that have exact duplicates."""
    is_representative = expr(
        "key_id = first.key_id AND key_hash = first.key_hash AS one_stays"
    )
    key_counts = (
        _assign_groups(documents, shingle_words, radius, cell_size)
        .groupBy(*KEY, is_representative)
        .count()
    )
    return key_counts.filter("count > 1 OR NOT one_stays").drop("count")


@written
def _assign_groups(
    documents: DataFrame, shingle_words: int, radius: int, cell_size: int
) -> DataFrame:
    """Return each row's KEY, `doc_id`, `fingerprint` and `first` (its group representative's KEY and doc_id)."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63.")
    keyed = documents.select(*document_key(), "doc_id", "text")
    fingerprinted = pin(with_fingerprints(keyed, shingle_words).drop("text"))
    first_row = F.min(struct(*KEY, "doc_id")).alias("first")
    row_count = F.count("*").alias("uses")
    distinct = pin(fingerprinted.groupBy("fingerprint").agg(first_row, row_count))

    edges = find_spanning_edges(distinct.select("fingerprint"), radius, cell_size)
    roots = connected_components(edges).toDF("fingerprint", "root")
    roots = pin(roots.union(roots.select("root", "root").distinct()))
    connected = pin(distinct.join(broadcast_if_small(roots), "fingerprint"))
    representatives = pin(
        connected.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
    )
    near_matches = skew_aware_join(
        connected.drop("first"), representatives, ["root"], "members"
    ).drop("root")
    exact_matches = distinct.filter("uses > 1").join(
        broadcast_if_small(roots), "fingerprint", "left_anti"
    )
    assigned = skew_aware_join(
        fingerprinted,
        pin(near_matches.unionByName(exact_matches)),
        ["fingerprint"],
        "uses",
        "left",
    )
    return assigned.withColumn("first", coalesce("first", struct(*KEY, "doc_id")))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `radius`.

    Cells of at least twice `cell_size` are split into slices, and each pair of slices is compared separately.
    """
    num_cells = num_parts_for_size(fingerprints.count(), cell_size)
    cell_keys = ["mask", "cell"]
    masked = fingerprints.select(
        "fingerprint", explode(lit(_build_masks(radius, num_cells))).alias("mask")
    )
    partitioned = masked.withColumn(
        "cell", pmod(xxhash64(expr("fingerprint & mask")), lit(num_cells))
    )
    cell_counts = (
        partitioned.groupBy(*cell_keys)
        .count()
        .withColumn("slices", expr(f"count div {cell_size}"))
    )
    with_counts = skew_aware_join(
        partitioned, pin(cell_counts.filter("slices > 1")), cell_keys, "count", "left"
    ).fillna({"slices": 1})
    slice_pairs = (
        with_counts.withColumn("slice", expr("pmod(hash(fingerprint), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .selectExpr(
            *cell_keys,
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
            "slice",
            "fingerprint",
        )
    )
    return map_groups(
        slice_pairs,
        [*cell_keys, "low", "high"],
        partial(_build_spanning_forest, radius=radius),
        "one long, other long",
    )


def _build_masks(radius: int, num_cells: int) -> list[int]:
    """Build signed bit masks wide enough to fill the cells. For any `radius` bits, some mask excludes them all."""
    if num_cells == 1:
        return [0]
    num_blocks = radius + 1
    while (
        2 ** (64 * (num_blocks - radius) // num_blocks) < num_cells
        and num_blocks < 64
        and comb(num_blocks + 1, radius) <= _MAX_MASKS
    ):
        num_blocks += 1
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(meeting: pa.Table, radius: int) -> Columns:
    """Build a spanning forest of the matches in one slice or between two. It has fewer edges than fingerprints."""
    fingerprints = meeting["fingerprint"].to_numpy().view(np.uint64)
    # Use a total order so that a retried task returns the same forest.
    order = np.lexsort((fingerprints, np.bitwise_count(fingerprints)))
    fingerprints = fingerprints[order]
    slice_ids = meeting["slice"].to_numpy()[order]
    popcounts = np.bitwise_count(fingerprints).tolist()

    def get_tiles(slice_id: int) -> list[np.ndarray]:
        indices = np.flatnonzero(slice_ids == slice_id)
        return [
            indices[start : start + _TILE_SIZE]
            for start in range(0, len(indices), _TILE_SIZE)
        ]

    low = meeting["low"][0].as_py()
    high = meeting["high"][0].as_py()
    tile_pairs = (
        combinations_with_replacement(get_tiles(low), 2)
        if low == high
        else product(get_tiles(low), get_tiles(high))
    )
    roots = np.arange(len(fingerprints))
    for rows, columns in tile_pairs:
        min_distance = max(
            popcounts[rows[0]] - popcounts[columns[-1]],
            popcounts[columns[0]] - popcounts[rows[-1]],
        )
        if min_distance <= radius:
            matches = np.flatnonzero(
                np.bitwise_count(fingerprints[rows, None] ^ fingerprints[columns])
                <= radius
            )
            roots = _union_sets(
                roots, rows[matches // len(columns)], columns[matches % len(columns)]
            )
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[children].view(np.int64), fingerprints[roots[children]].view(
        np.int64
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each `left` and `right` pair, and return the root of every element."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _compute_fingerprints(texts: list[bytes], width: int) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for text_ids, hashes in _shingle_hashes(words, width):
        start, end = text_ids[0], text_ids[-1] + 1
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                (text_ids - start) << 8 | byte_values, minlength=(end - start) << 8
            )
            bit_counts[start:end, byte_index] += (
                byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            )
    shingle_counts = np.maximum(words.counts - width + 1, 1)
    fingerprints = np.packbits(
        2 * bit_counts > shingle_counts[:, None, None], bitorder="little"
    ).view("<u8")
    for text_id in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        fingerprints[text_id] = xxh64_intdigest(
            b" ".join(texts[text_id].lower().split()), _SEED
        )
    return (fingerprints.view(np.int64),)


def _shingle_hashes(
    words: TokenizedTexts, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every full shingle, in bounded batches."""
    strings = words.strings()
    space = pa.scalar(b" ", pa.large_binary())
    for start in range(0, len(words) - width + 1, _SHINGLE_BATCH_SIZE):
        count = min(_SHINGLE_BATCH_SIZE, len(words) - width + 1 - start)
        shingles = pc.binary_join_element_wise(
            *(strings.slice(start + i, count) for i in range(width)), space
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
            ),
            "<u8",
            count,
        )
        text_ids = words.owners[start : start + count + width - 1]
        if (in_same_text := text_ids[:count] == text_ids[width - 1 :]).any():
            yield text_ids[:count][in_same_text], hashes[in_same_text]
