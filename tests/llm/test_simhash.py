import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    mutate_text,
    ascii_lower,
    assert_other_columns_preserved,
    row_multiset,
    edge_case_documents,
    prose,
    collect_dicts,
    sample_rows,
    whitespace_words,
    table,
    with_conflicting_columns,
)
from tests.support import DISTRIBUTED_CONF, data_folder, settings
from tillhouse.llm.reports import simhash_groups
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tillhouse.operators.sizing import BROADCAST_LIMIT
from tillhouse.sources.scratch import pin


def fingerprint(text):
    words = whitespace_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, pairs_within_radius(fingerprints, 4)
    )
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if components[other_fp] == components[fp] and row[0] is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def near_duplicate_documents():
    rng = random.Random(1)
    originals = [prose(rng, 400) for _ in range(4)]
    rows = [
        (doc_id, mutate_text(rng, originals[doc_id % 4], doc_id % 5))
        for doc_id in range(80)
    ]
    return rows + [
        (90, "ONE"),
        (91, "a\tB  c"),
        (92, "a b c d"),
        (93, "a b c d e"),
        (None, "alone"),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize(("radius", "cell_size"), [(4, 4096), (4, 150), (1, 40)])
def test_spanning_edges_produce_same_components_as_all_pairs(radius, cell_size):
    rng = random.Random(2)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        base_fp = rng.choice(fingerprints) if rng.random() < 0.5 else fingerprints[2]
        fingerprints.append(
            base_fp
            ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        )
    signed_fingerprints = (
        np.array(list(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    edges = collect_dicts(
        find_spanning_edges(
            table(zip(signed_fingerprints), "fingerprint long"), radius, cell_size
        )
    )
    unsigned_edges = [
        (edge["one"] % (1 << 64), edge["other"] % (1 << 64)) for edge in edges
    ]
    assert connected_components(fingerprints, unsigned_edges) == connected_components(
        fingerprints, pairs_within_radius(fingerprints, radius)
    )


def test_groups_match_brute_force_in_distributed_mode(spark):
    rows = near_duplicate_documents()
    with settings(spark, DISTRIBUTED_CONF):
        result = collect_dicts(
            near_duplicate_groups(with_conflicting_columns(table(rows)), cell_size=8)
        )
    actual = Counter(
        (row["doc_id"], row["fingerprint"] % (1 << 64), row["component_id"])
        for row in result
    )
    assert actual == Counter(brute_force(rows))


def test_keeps_exactly_one_row_per_group(either_route):
    rows = near_duplicate_documents()
    result = collect_dicts(drop_near_duplicates(with_conflicting_columns(table(rows))))
    representatives = {
        (doc_id, fp)
        for doc_id, fp, component_id in brute_force(rows)
        if doc_id == component_id
    }
    assert Counter(
        (row["doc_id"], fingerprint(row["text"])) for row in result
    ) == Counter(representatives)
    assert_other_columns_preserved(result[0])


def test_avoids_shuffling_texts_when_few_documents_are_dropped(spark, capsys):
    documents_df = pin(
        spark.range(20_003).selectExpr(
            "id AS doc_id", "md5(string(id % 20000)) AS text"
        )
    )
    with settings(
        spark, {BROADCAST_LIMIT: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        deduped_df = drop_near_duplicates(documents_df)
        deduped_df.explain()
        assert sorted(row["doc_id"] for row in collect_dicts(deduped_df)) == list(
            range(20_000)
        )
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"] * 2


def test_handles_empty_input():
    assert collect_dicts(drop_near_duplicates(table([]))) == []


def test_report_matches_brute_force(spark):
    reference_rows = brute_force(sample_rows("documents", "doc_id", "text"))
    expected = Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_rows
    )
    report = collect_dicts(simhash_groups(spark, data_folder("sf0.001")))
    assert row_multiset(report, "doc_id", "fingerprint", "component_id") == expected
