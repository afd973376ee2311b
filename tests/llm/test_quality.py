import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_other_columns_preserved,
    row_multiset,
    junk,
    edge_case_documents,
    prose,
    collect_dicts,
    sample_rows,
    whitespace_words,
    table,
    with_conflicting_columns,
)
from tests.support import data_folder
from tillhouse.llm.quality_classifier import classify_quality, fit_quality_model
from tillhouse.llm.quality_rules import FEATURES, apply_quality_rules, with_statistics
from tillhouse.llm.reports import quality_rule_verdicts, quality_scores
from tillhouse.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model

GROUPED_SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(doc_id, text):
    words = whitespace_words(text)
    lines = [line for line in (text or "").split("\n") if whitespace_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def label_accuracy(result):
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    return np.mean(
        [
            row["kept"] == labels[row["doc_id"]]
            for row in result
            if row["doc_id"] in labels
        ]
    )


def test_label_model_recovers_synthetic_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies.T == pytest.approx(np.array([accuracies] * 2), abs=0.015)
    assert model.prior == pytest.approx(0.7, abs=0.015)


def test_classifier_separates_junk_from_prose_on_held_out_data():
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(20, 300)))
        for doc_id in range(900)
    ]
    model = fit_quality_model(table(rows[:600]), training_rows=400)
    result = collect_dicts(classify_quality(table(rows[600:]), model))
    assert np.mean([row["kept"] == bool(row["doc_id"] % 5) for row in result]) >= 0.99


def test_classifier_keeps_all_documents_in_clean_corpus():
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, rng.choice([3, 7, 20, 40, 200, 200])))
        for doc_id in range(600)
    ]
    assert all(row["kept"] for row in collect_dicts(classify_quality(table(rows))))


def test_classifier_scores_edge_case_rows():
    result = collect_dicts(
        classify_quality(with_conflicting_columns(table(edge_case_documents())))
    )
    assert row_multiset(result, "doc_id", "text") == Counter(edge_case_documents())
    assert all(
        (
            0 < row["quality_score"] < 1
            if whitespace_words(row["text"])
            else not row["kept"]
        )
        for row in result
    )
    assert len({row["quality_score"] for row in result if row["doc_id"] == 1004}) == 1
    assert_other_columns_preserved(result[0], "kept")
    assert collect_dicts(classify_quality(table([]))) == []


def test_classifier_matches_held_out_labels(spark):
    assert (
        label_accuracy(collect_dicts(quality_scores(spark, data_folder("sf0.01"))))
        >= 0.99
    )


def test_statistics_and_rules_handle_edge_case_rows():
    rows = [
        (*row, *group)
        for row, group in zip(
            edge_case_documents(), [(None, "a"), ("a", None), (None, None)] * 5
        )
    ]
    result = collect_dicts(
        apply_quality_rules(
            with_statistics(with_conflicting_columns(table(rows, GROUPED_SCHEMA)))
        )
    )
    assert row_multiset(result, *BASE_COLUMNS) == Counter(
        base_statistics(*row) for row in edge_case_documents()
    )
    assert all(
        row["kept"] != row["base_failed"] == (row["distance"] is None) for row in result
    )
    assert_other_columns_preserved(result[0], "kept", "distance", "n_words")
    assert (
        collect_dicts(apply_quality_rules(with_statistics(table([], GROUPED_SCHEMA))))
        == []
    )


def test_per_source_outlier_detection_is_robust_to_20_percent_outliers(either_route):
    rng = random.Random(3)

    def generate_delimited_text():
        return prose(rng, 150).replace(" ", "| ")

    rows = [
        (i, prose(rng, 150) if i % 5 else generate_delimited_text(), "en", "news")
        for i in range(200)
    ]
    rows += [
        (
            200 + i,
            generate_delimited_text() if i % 5 else prose(rng, 150),
            "en",
            "tables",
        )
        for i in range(100)
    ]
    # Single-document sources are pooled into one group.
    rows += [
        (
            300 + i,
            prose(rng, 150) if i % 5 else generate_delimited_text(),
            "en",
            f"s{i}",
        )
        for i in range(50)
    ]
    result = collect_dicts(
        apply_quality_rules(with_statistics(table(rows, GROUPED_SCHEMA)))
    )
    assert not any(row["base_failed"] for row in result)
    assert sorted(row["doc_id"] for row in result if not row["kept"]) == list(
        range(0, 350, 5)
    )


def test_mahalanobis_distances_match_concentration_steps_on_exact_ranks():
    rows = [
        (*row, "any", "any")
        for row in sample_rows("documents", "doc_id", "text", scale="sf0.01")
    ]
    scored_df = apply_quality_rules(
        with_statistics(table(rows, GROUPED_SCHEMA))
    ).filter("NOT base_failed")
    actual = np.array(scored_df.selectExpr("distance", *FEATURES).collect())
    vectors = actual[:, 1:] / list(FEATURES.values())
    # Consistency factor: the central 75% of a six-dimensional normal distribution has this fraction of its covariance.
    centre = np.median(vectors, axis=0)
    covariance = np.eye(len(FEATURES))
    consistency_factor = 0.7345
    for _ in range(30):
        squared_distances = np.einsum(
            "ri,ij,rj->r", vectors - centre, np.linalg.inv(covariance), vectors - centre
        )
        inliers = vectors[np.argsort(squared_distances)[: round(0.75 * len(vectors))]]
        centre = inliers.mean(axis=0)
        covariance = np.cov(inliers.T, ddof=0) / consistency_factor + np.eye(
            len(FEATURES)
        )
    assert actual[:, 0] == pytest.approx(np.sqrt(squared_distances), rel=0.03, abs=0.1)


def test_rules_match_brute_force_and_labels(spark):
    report = collect_dicts(quality_rule_verdicts(spark, data_folder("sf0.01")))
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert row_multiset(report, *BASE_COLUMNS) == Counter(
        base_statistics(*row) for row in rows
    )
    assert label_accuracy([row for row in report if not row["base_failed"]]) >= 0.98
