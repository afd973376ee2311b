import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    collect_dicts,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import data_folder
from tillhouse.llm.reports import shard_manifest
from tillhouse.llm.sharding import shard_documents, write_shards


def expected_stored_size(text):
    return len((text or "").encode()) + 1


def assign_shards_sequentially(sizes, n_shards):
    """Yield the (shard, slot) for each document size, using a running sum."""
    total_size = sum(sizes)
    offset = 0
    rows_per_shard = Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield shard, rows_per_shard[shard]
        rows_per_shard[shard] += 1
        offset += size


def assert_sharded_in_order(result, rows, n_shards):
    result.sort(key=lambda row: (row["shard"], row["slot"]))
    assert row_multiset(result, "doc_id", "text") == Counter(rows)
    ids = [row["doc_id"] for row in result]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    expected = assign_shards_sequentially(
        [expected_stored_size(row["text"]) for row in result], n_shards
    )
    assert [(row["shard"], row["slot"]) for row in result] == list(expected)


def test_shards_are_contiguous_and_balanced_with_many_duplicate_rows(either_route):
    rng = random.Random(1)
    rows = [(rng.randrange(500), "é" * rng.randrange(200)) for _ in range(600)] + [
        (250, "copy" * 20)
    ] * 300
    result = collect_dicts(shard_documents(table(rows), 7))
    assert_sharded_in_order(result, rows, 7)
    target_size = sum(expected_stored_size(text) for _, text in rows) / 7
    for shard in range(7):
        assert (
            abs(
                sum(
                    expected_stored_size(row["text"])
                    for row in result
                    if row["shard"] == shard
                )
                - target_size
            )
            <= 400
        )


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    sharded_df = shard_documents(
        with_conflicting_columns(table(edge_case_documents())), 40
    )
    result = collect_dicts(sharded_df)
    assert_sharded_in_order(result, edge_case_documents(), 40)
    assert_other_columns_preserved(result[0], "shard", "slot")
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert row_multiset(
        collect_dicts(spark.read.parquet(str(tmp_path / "shards"))), *columns
    ) == row_multiset(result, *columns)


def test_handles_empty_input_and_rejects_invalid_shard_count():
    assert collect_dicts(shard_documents(table([]))) == []
    with pytest.raises(ValueError, match="shards"):
        shard_documents(table([]), 0)


def test_manifest_matches_sequential_assignment(spark):
    rows = sorted(sample_rows("documents", "doc_id", "text"))
    assignments = assign_shards_sequentially(
        [expected_stored_size(text) for _, text in rows], 8
    )
    expected = [
        (
            doc_id,
            expected_stored_size(text),
            zlib.crc32(text.encode()),
            "bytes",
            *assignment,
            None,
        )
        for (doc_id, text), assignment in zip(rows, assignments)
    ]
    assert (
        sorted(map(tuple, shard_manifest(spark, data_folder("sf0.001")).collect()))
        == expected
    )
