import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.support import (
    mutate_text,
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    prose,
    collect_dicts,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import DISTRIBUTED_CONF, data_folder, settings
from tillhouse.llm.reports import repeated_substrings
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_array import permuted_lcp_array, suffix_array


def brute_force(rows, length):
    """Count every window of `length` bytes and yield each row's id, byte size, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(result, rows, length):
    for row in result:
        row["found"] = tuple(
            (span["start"], span["end"]) for span in row["removed_spans"]
        )
    assert row_multiset(result, "doc_id", "n_bytes", "found", "kept_bytes") == Counter(
        brute_force(rows, length)
    )


@hypothesis_settings(deadline=None, database=None)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\0", b"\xff"])).map(
        b"".join
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(chunk):
    data = chunk * 3
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *order], order)
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_string():
    prev, data = b"b", b"a"
    while len(data) < 4000:
        prev, data = data, data + prev
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_handles_edge_case_rows_and_substrings_at_min_length():
    rng = random.Random(1)
    long_enough, too_short = (
        prose(rng, 80).encode("ascii", "ignore").decode()[:size] for size in (200, 199)
    )
    rows = [
        *edge_case_documents(),
        (1, f"<{long_enough}>{too_short}<"),
        (2, f"[{long_enough}]{too_short}["),
    ]
    rows += [
        (3, long_enough[:100]),
        (4, long_enough[100:]),
        (5, f"{long_enough}é"),
        (6, f"{long_enough}è"),
    ]
    result = collect_dicts(
        remove_repeated_substrings(with_conflicting_columns(table(rows)))
    )
    assert_matches_brute_force(result, rows, 200)
    assert_other_columns_preserved(result[0], "removed_spans")
    texts = {row["doc_id"]: row["text"] for row in result}
    assert [texts[doc_id] for doc_id in (-5, 1, 3, 5)] == [
        None,
        f"<>{too_short}<",
        long_enough[:100],
        "\ufffd",
    ]


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(2)
    footer = prose(rng, 40)
    rows = [
        (i, f"{prose(rng, 9)} {mutate_text(rng, footer, i % 3)} {i}")
        for i in range(150)
    ]
    rows += [(200 + i, "".join(rng.choices("ab", [9, 1], k=300))) for i in range(10)]
    with settings(spark, DISTRIBUTED_CONF):
        assert_matches_brute_force(
            collect_dicts(remove_repeated_substrings(table(rows), 40, shard_bytes=300)),
            rows,
            40,
        )


def test_handles_empty_input_and_rejects_invalid_min_length():
    assert collect_dicts(remove_repeated_substrings(table([]))) == []
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(table([]), 0)


def test_report_matches_brute_force(spark):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            sample_rows("documents", "doc_id", "text"), 200
        )
    )
    report = repeated_substrings(spark, data_folder("sf0.001"))
    assert (
        row_multiset(
            collect_dicts(report),
            "doc_id",
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
