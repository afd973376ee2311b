import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    prose,
    collect_dicts,
    sample_rows,
    table,
    token_ids,
    with_conflicting_columns,
)
from tests.support import data_folder
from tillhouse.llm.packing import first_fit, pack_documents
from tillhouse.llm.reports import packed_pieces
from tillhouse.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from tillhouse.llm.tokenizer import broadcast_encoder

EDITED_DOCUMENTS_SCHEMA = f"doc_id long, text string, edits {EDITS_TYPE}"

# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'sé漢😀1.",
    " ",
    " ",
    "  ",
    "'ll",
    "the",
    " the",
    "ing",
    "<|endoftext|>",
]


def random_edge_case_text(rng, max_fragments):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


def apply_text_edits(text, edits):
    for start, length, replacement in edits:
        text = (
            text[: max(start, 0)] + replacement + text[max(start + length, start, 0) :]
        )
    return text


def assert_sequences_are_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (len(sequence_lengths) * capacity)


def test_pre_token_encoding_matches_full_text_encoding(spark):
    rng = random.Random(1)
    encoder = broadcast_encoder(spark).value
    code_point_texts = [
        f"a{char}'s {char}{char}1  {char} \n{char}." for char in map(chr, range(0x3100))
    ]
    samples = [text for (text,) in sample_rows("documents", "text", scale="sf0.01")]
    for texts in (
        [random_edge_case_text(rng, 25) for _ in range(4000)],
        code_point_texts,
        samples,
        [],
        [""],
        [" " * 50_000],
    ):
        ids, offsets = encoder.encode([text.encode() for text in texts]).ids()
        assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
            map(token_ids, texts)
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_encoder(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_first_fit_matches_linear_scan():
    rng = random.Random(2)
    for count in (0, 1, 2, 64, 65, 500):
        sizes, bin_usage, expected = (
            [rng.randint(1, 30) for _ in range(count)],
            [0] * count,
            [],
        )
        for size in sizes:
            bin_index = next(
                index for index, used in enumerate(bin_usage) if used + size <= 30
            )
            expected.append((bin_index, bin_usage[bin_index]))
            bin_usage[bin_index] += size
        assert list(zip(*first_fit(sizes, 30))) == expected


def test_packs_each_token_of_edge_case_documents_exactly_once():
    rng = random.Random(3)
    rows = edge_case_documents() + [
        (doc_id, prose(rng, rng.randint(1, 90))) for doc_id in range(300)
    ]
    packed_df = pack_documents(
        with_conflicting_columns(table(rows)), 128, end_id=70_000, group_bytes=300_000
    )
    pieces = collect_dicts(packed_df)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 70_000], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert row_multiset(pieces, "doc_id", "start", "doc_tokens", "ids") == expected
    assert all(4 * piece["length"] == len(piece["ids"]) for piece in pieces)
    assert_sequences_are_contiguous(pieces, 128)
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 3
    assert row_multiset(collect_dicts(packed_df), *packed_df.columns) == row_multiset(
        pieces, *packed_df.columns
    )


def test_packs_sample_documents_with_low_padding_ratio(spark):
    rows = sample_rows("documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*token_ids(text), 1], "<u4") for doc_id, text in rows
    }
    pieces = collect_dicts(packed_pieces(spark, data_folder("sf0.001")))
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(tokens),
        )
        assert piece["ids_crc32"] == zlib.crc32(tokens[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert assert_sequences_are_contiguous(pieces, 2048) < 0.02


def test_persisted_token_trees_give_exact_counts_after_two_edit_batches(
    spark, tmp_path
):
    rng = random.Random(4)

    def random_edit():
        start = rng.randint(-5, 300)
        length = rng.choice([0, 0, 1, 2, 9, 400])
        return start, length, random_edge_case_text(rng, rng.choice([2, 2, 400]))

    rows = [
        (
            doc_id,
            random_edge_case_text(rng, 200),
            [random_edit() for _ in range(doc_id % 12)],
        )
        for doc_id in range(600)
    ]
    apply_edits(
        count_tokens(table(rows, EDITED_DOCUMENTS_SCHEMA)), col("edits")
    ).write.parquet(str(tmp_path / "edited"))
    result = collect_dicts(
        apply_edits(spark.read.parquet(str(tmp_path / "edited")), col("edits"))
    )
    texts = (
        (doc_id, apply_text_edits(text, edits), apply_text_edits(text, edits * 2))
        for doc_id, text, edits in rows
    )
    expected = Counter(
        (doc_id, len(token_ids(before)), after, len(token_ids(after)))
        for doc_id, before, after in texts
    )
    assert (
        row_multiset(result, "doc_id", "n_tokens_before", "text", "n_tokens")
        == expected
    )


def test_editing_long_text_reencodes_only_nearby_text():
    edits = [(600_000, 3, " new words "), (0, 0, "")]
    rows = [(*row, edits) for row in edge_case_documents() if row[0] != 1008]
    counted_df = count_tokens(
        with_conflicting_columns(table(rows, EDITED_DOCUMENTS_SCHEMA))
    )
    assert row_multiset(collect_dicts(counted_df), "doc_id", "n_tokens") == Counter(
        (row[0], len(token_ids(row[1]))) for row in rows
    )
    result = collect_dicts(apply_edits(counted_df, col("edits")))
    assert all(
        row["n_tokens"] == len(token_ids(row["text"])) and row["n_reencoded"] < 300
        for row in result
    )
    assert_other_columns_preserved(result[0], "n_tokens")


def test_ignores_null_edits_and_rebuilds_missing_or_stale_trees():
    rows = [
        (1, None, None),
        (2, "a b", [None, (None, 1, "x"), (1, None, None)]),
        (3, None, [(5, 5, "a b c")]),
        (4, "a b", [(0, 9, None)]),
    ]
    stale_tree = count_tokens(table([(0, "some other text")])).first().token_tree
    documents_df = table(rows, EDITED_DOCUMENTS_SCHEMA).withColumn(
        "token_tree", when(col("doc_id") % 2 == 0, lit(stale_tree))
    )
    result = collect_dicts(apply_edits(documents_df, col("edits")))
    expected = [(1, None, 0), (2, "a b", 2), (3, "a b c", 3), (4, "", 0)]
    assert row_multiset(result, "doc_id", "text", "n_tokens") == Counter(expected)


def test_empty_input_returns_no_rows():
    assert collect_dicts(pack_documents(table([]))) == []
    assert (
        collect_dicts(
            apply_edits(count_tokens(table([], EDITED_DOCUMENTS_SCHEMA)), col("edits"))
        )
        == []
    )
