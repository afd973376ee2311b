import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    alphanumeric_words,
    mutate_text,
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    collect_dicts,
    sample_rows,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import DISTRIBUTED_CONF, data_folder, settings
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.line_signatures import FREQUENCY_SLOTS, WordSets, apply_filters
from tillhouse.llm.reports import deduplicated_lines
from tillhouse.llm.tasks import map_batches
from tillhouse.sources.scratch import pin


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def brute_force(rows, threshold=Fraction(4, 5), min_words=1):
    """Compare every line with all earlier lines and return a multiset of each row's id and deduplicated text."""
    seen_word_sets, deduped_texts = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            words = set(alphanumeric_words(line))
            if len(words) < min_words or not any(
                is_similar(words, other, threshold) for other in seen_word_sets
            ):
                kept_lines.append(line)
            if len(words) >= min_words:
                seen_word_sets.append(words)
        deduped_texts[doc_id, text] = text and "\n".join(kept_lines)
    return Counter((row[0], deduped_texts[row]) for row in rows)


def generate_line_clusters(rng, n_clusters, cluster_size):
    """Generate clusters of lines of varying length, with variants above and below any similarity threshold."""
    base_lines = [
        " ".join(random_words(rng, rng.choice([2, 4, 5, 8, 9, 16, 17, 33, 70])))
        for _ in range(n_clusters)
    ]
    lines = [
        mutate_text(rng, base, rng.randint(0, 1 + len(base) // 14))
        for base in base_lines
        for _ in range(cluster_size)
    ]
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize(
    "threshold", [Fraction(51, 100), Fraction(4, 5), Fraction(19, 20)]
)
def test_filtered_candidates_include_all_similar_pairs(threshold):
    lines = [line for line in generate_line_clusters(random.Random(1), 40, 10) if line]
    frequency_levels = np.random.default_rng(1).integers(
        0, 128, FREQUENCY_SLOTS, np.uint8
    )
    word_sets = WordSets([line.encode() for line in lines], frequency_levels)
    signatures, line_indices, missed, sketches = word_sets.signatures(
        threshold, sketch_width=4
    )
    left, right = np.nonzero(signatures[:, None] == signatures)
    fields = {
        "size": word_sets.sizes[line_indices],
        "missed": missed,
        "sketch": sketches,
    }
    sides = (
        {name: column[side] for name, column in fields.items()}
        for side in (left, right)
    )
    candidate_mask, _ = apply_filters(*sides, threshold)
    candidates = set(
        zip(
            line_indices[left[candidate_mask]].tolist(),
            line_indices[right[candidate_mask]].tolist(),
        )
    )

    words = [set(line.split()) for line in lines]
    pairs = combinations(range(len(lines)), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if words[a] != words[b] and is_similar(words[a], words[b], threshold)
    }
    assert similar_pairs and similar_pairs <= candidates
    assert len(candidates) < len(lines) ** 2 / 20


def test_handles_edge_case_rows_and_lines_at_threshold():
    rows = [row for row in edge_case_documents() if len(row[1] or "") < 10_000] + [
        (1, "k l m n\n\n---\nk l m n o\nK, l; M n o p\nk l m x y\n---"),
        (2, "n m l k"),
    ]
    result = collect_dicts(remove_similar_lines(with_conflicting_columns(table(rows))))
    assert row_multiset(result, "doc_id", "text") == brute_force(rows)
    assert_other_columns_preserved(result[0], "removed_lines")
    removals_by_doc = {
        row["doc_id"]: (row["removed_lines"], row["is_emptied"]) for row in result
    }
    assert [removals_by_doc[doc_id] for doc_id in (1, 2, -5, 1004)] == [
        ([3, 4], False),
        ([0], True),
        ([], False),
        ([], False),
    ]


def test_handles_long_lines_and_large_line_counts():
    long_line = " ".join(f"w{i}" for i in range(70_000))
    short_lines = [f"a{i} b{i}" for i in range(20_000)]
    rows = [
        (1, long_line[:420_000]),
        (2, long_line),
        (3, "\n".join([*short_lines, "B19999 A19999", "a5 b5"])),
    ]
    result = collect_dicts(remove_similar_lines(table(rows)))
    assert {row["doc_id"]: row["removed_lines"] for row in result} == {
        1: [],
        2: [0],
        3: [20_000, 20_001],
    }


def test_splits_large_near_duplicate_groups_without_losing_matches(spark):
    rng = random.Random(3)
    lines = generate_line_clusters(rng, 4, 200) + generate_line_clusters(rng, 80, 5)
    rows = [(doc_id, "\n".join(lines[doc_id::300])) for doc_id in range(300)]
    with settings(spark, DISTRIBUTED_CONF):
        result = collect_dicts(
            remove_similar_lines(
                table(rows), threshold=0.85, min_words=3, slice_lines=16
            )
        )
    assert row_multiset(result, "doc_id", "text") == brute_force(
        rows, Fraction(17, 20), min_words=3
    )


def test_does_not_materialize_pairs_for_group_just_below_threshold(monkeypatch):
    # Synthetic lines with 40 shared words and a few unique ones. Only the last ten reach the threshold.
    shared_prefix = " ".join(f"w{i}" for i in range(40))
    unique_suffixes = [
        " ".join(f"l{line_id}w{i}" for i in range(6 if line_id < 290 else 4))
        for line_id in range(300)
    ]
    rows = [
        (line_id, f"{shared_prefix} {suffix}")
        for line_id, suffix in enumerate(unique_suffixes)
    ]
    row_counts = Counter()

    def map_batches_spy(*args):
        result = pin(map_batches(*args))
        row_counts[result.columns[0]] += result.count()
        return result

    monkeypatch.setattr(line_dedup, "map_batches", map_batches_spy)
    result = collect_dicts(remove_similar_lines(table(rows), slice_lines=16))
    assert row_multiset(result, "doc_id", "text") == brute_force(rows)
    assert row_counts["rank"] <= row_counts["signature"] + len(rows)


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert collect_dicts(remove_similar_lines(table([]))) == []
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(table([]), threshold=0.5)


def test_report_matches_brute_force(spark):
    report = collect_dicts(deduplicated_lines(spark, data_folder("sf0.001")))
    assert row_multiset(report, "doc_id", "text") == brute_force(
        sample_rows("documents", "doc_id", "text")
    )
