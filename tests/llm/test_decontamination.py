import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    alphanumeric_words,
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    collect_dicts,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import data_folder
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.frames import to_utf8_bytes
from tillhouse.llm.reports import benchmark_overlap
from tillhouse.llm.window_screen import prefilter_by_ngram_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items, window):
    """Look up every n-gram and yield each row's id, word count, matched word count and comma-separated item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text):
            for start in range(max(len(words) - window + 1, 1)):
                ngram_index[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(map(str, item_ids - {None}))
        )


def summary(result):
    return Counter(
        (row["doc_id"], row["n_words"], row["n_hit"], ",".join(row["item_ids"]))
        for row in result
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400, 200])
def test_overlapping_items_with_small_vocabulary_match_brute_force(
    block_bytes, monkeypatch
):
    monkeypatch.setattr(decontamination, "_BLOCKS_PER_SCREEN", 2)
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(3, 14))))
        for item_id in range(40)
    ]
    items += [
        (None, "ONE"),
        (3, "tock, tick!"),
        (50, None),
        (51, "..."),
        items[0],
        (52, items[0][1]),
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for doc_id in range(200)
    ]
    rows += edge_case_documents()
    cleaned_df = decontaminate(
        with_conflicting_columns(table(rows)),
        table(items, BENCHMARK_SCHEMA),
        window=6,
        block_bytes=block_bytes,
    )
    result = collect_dicts(cleaned_df)
    assert summary(result) == Counter(brute_force(rows, items, 6))
    assert_other_columns_preserved(result[0], "kept", "n_words", "removed_spans")


def test_prefilter_keeps_only_texts_with_matching_ngram():
    rng = random.Random(2)
    items = [
        (item_id, " ".join(rng.choices("abcdef", k=rng.randint(4, 12))))
        for item_id in range(30)
    ]
    items += [(30, "tock, TICK!"), (31, None), (32, "...")]
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 40))))
        for doc_id in range(300)
    ]
    rows += edge_case_documents()
    documents_df = table(rows).withColumn("text", to_utf8_bytes())

    def get_candidate_ids(benchmark_items):
        benchmark_df = table(benchmark_items, BENCHMARK_SCHEMA).withColumn(
            "text", to_utf8_bytes()
        )
        return row_multiset(
            collect_dicts(
                prefilter_by_ngram_overlap(
                    documents_df, benchmark_df, lambda n_words: min(n_words, 6)
                )
            ),
            "doc_id",
        )

    expected = Counter(
        (doc_id,) for doc_id, _, n_hit, _ in brute_force(rows, items, 6) if n_hit
    )
    assert get_candidate_ids(items) == expected and 10 < len(expected) < 150
    assert not get_candidate_ids(items[-2:])


def test_removes_spans_by_match_length_or_item_coverage():
    benchmark_df = table([(1, "a b c d e f g h i j"), (2, "u v w x")], BENCHMARK_SCHEMA)
    rows = [
        (1, "Né: B, c; D-e f g! 1 2 3 4 5 6"),
        (2, "b c d e"),
        (3, "f g"),
        (4, "so v w x"),
        (5, "u v"),
        (6, None),
    ]
    result = collect_dicts(
        decontaminate(table(rows), benchmark_df, window=5, item_coverage=0.75)
    )
    assert sorted(row_multiset(result, "doc_id", "text", "longest_match", "kept")) == [
        (1, "Né: ! 1 2 3 4 5 6", 6, True),
        (2, "b c d e", 0, True),
        (3, "f g", 0, True),
        (4, "so ", 3, False),
        (5, "u v", 0, True),
        (6, None, 0, True),
    ]


def test_handles_empty_documents_or_benchmark_table():
    assert (
        collect_dicts(decontaminate(table([]), table([(1, "a")], BENCHMARK_SCHEMA)))
        == []
    )
    assert summary(
        collect_dicts(decontaminate(table([(1, "a b")]), table([], BENCHMARK_SCHEMA)))
    ) == {(1, 2, 0, ""): 1}


def test_report_matches_brute_force(spark):
    overlaps = brute_force(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
        10,
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids.split(",")) * bool(item_ids),
            hashlib.sha256(item_ids.encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in overlaps
    )
    report = collect_dicts(benchmark_overlap(spark, data_folder("sf0.001")))
    assert (
        row_multiset(
            report,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row["contaminated"] for row in report)
