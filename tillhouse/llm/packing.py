"""Pack tokenized documents into training sequences with little padding.

Documents are hash-partitioned into groups of bounded size, and each group is bin-packed independently
with first-fit decreasing. Token ids are shuffled once, using the smallest dtype that can hold them.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, spark_partition_id, xxhash64

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.frames import num_parts_for_size, to_utf8_bytes
from tillhouse.llm.tasks import Columns, map_batches, map_groups, slice_batches
from tillhouse.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    broadcast_encoder,
    valid_utf8_text,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Per-document overhead in bytes, added to the text length when sizing groups.
_ROW_BYTES = 64


def pack_documents(
    documents: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most `sequence_length` tokens, returning one row per document piece.

    Each document is tokenized and terminated with `end_id`. Only documents longer than a sequence are split,
    into full sequences plus a remainder. The output columns are `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `ids` (little-endian uint32), `sequence_id` (unique but not consecutive) and `offset`
    (token offset in the sequence). Other input columns are dropped.

    Null or empty text yields the single token `end_id`. Null and duplicate `doc_id` values are passed through,
    and duplicate rows are each packed. Each group holds about `group_bytes` of text. The result is deterministic
    for a given seed and input partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1.")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)
    id_dtype = np.min_scalar_type(max(encoder.value.largest_id, end_id))
    num_groups = num_parts_for_size(
        documents.agg(F.sum(length(to_utf8_bytes()).cast("long") + _ROW_BYTES)).first()[
            0
        ],
        group_bytes,
    )
    # Salt the hash with the partition id so that heavily duplicated rows don't skew one group.
    group_id = pmod(
        xxhash64(lit(seed), "doc_id", "text", spark_partition_id()), lit(num_groups)
    )
    with_group = documents.select(
        group_id, col("doc_id").cast("long"), valid_utf8_text()
    ).toDF("group", "doc_id", "text")
    tokenize = partial(
        _tokenize_and_split,
        encoder=encoder,
        capacity=sequence_length,
        end_id=end_id,
        narrow=id_dtype,
    )
    pieces = map_batches(with_group, tokenize, f"group long, {_PIECE_SCHEMA}")
    pack = partial(_pack_group, capacity=sequence_length, narrow=id_dtype)
    return map_groups(
        pieces, ["group"], pack, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in, and return the bin indices and offsets.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree,
    so both finding the first fit and updating the tree take logarithmic time (Johnson, 1974).
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    capacity: int,
    end_id: int,
    narrow: np.dtype,
) -> Iterator[Columns]:
    for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
        ids, offsets = encoder.value.encode(batch["text"].to_pylist()).ids()
        ids = np.insert(ids.astype(narrow), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = sizes_to_segment_ids(piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        serialized_ids = to_binary_array(ids, sizes_to_offsets(lengths) * ids.itemsize)
        yield batch["group"].take(doc_indices), batch["doc_id"].take(
            doc_indices
        ), starts, lengths, doc_tokens[doc_indices], serialized_ids


def _pack_group(group: pa.Table, capacity: int, narrow: np.dtype) -> Columns:
    # Break ties by content so that a retried task produces the same packing regardless of input row order.
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
    ]
    (pieces,) = group.sort_by(sort_keys).combine_chunks().to_batches()
    lengths = pieces["length"].to_numpy()
    bins, offsets = first_fit(lengths.tolist(), capacity)
    ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), narrow).astype("<u4")
    sequence_ids = (pieces["group"].to_numpy() << 32) + bins
    serialized_ids = to_binary_array(ids, 4 * sizes_to_offsets(lengths))
    return (
        pieces["doc_id"],
        pieces["start"],
        lengths,
        pieces["doc_tokens"],
        serialized_ids,
        sequence_ids,
        offsets,
    )
