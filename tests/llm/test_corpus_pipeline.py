import random
from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    row_multiset,
    junk,
    edge_case_documents,
    prose,
    collect_dicts,
    table,
    token_ids,
    with_conflicting_columns,
)
from tillhouse.sources.scratch import pin

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(folder, rows, benchmark_items):
    documents_df = table(
        [
            (doc_id, text, None, "web", len(text) if text else None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )
    documents_df.write.parquet(str(folder / "documents.parquet"))
    table(benchmark_items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {doc_id: prose(rng, 300) for doc_id in range(80)}
    passage, footer = (prose(rng, 25).replace("\n", " ").rstrip(".") for _ in range(2))
    prefix, suffix, body, other_body = (prose(rng, 200) for _ in range(4))
    injected_docs = {
        100: clean_docs[0],
        101: clean_docs[1].replace("\n", " "),
        102: f"{prefix} {passage} {suffix}",
        103: f"{body}\n{footer}",
        104: f"{other_body}\n{footer} again",
        **{doc_id: junk(rng, 200) for doc_id in range(200, 220)},
    }
    folder = write_corpus(
        tmp_path, (clean_docs | injected_docs).items(), [(1, passage)]
    )

    tokens_by_doc = {}
    for segment in sorted(
        collect_dicts(corpus_pipeline.run(spark, folder)),
        key=lambda segment: segment["start"],
    ):
        tokens_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["ids"], "<u4").tolist()
        )
    expected = clean_docs | {
        102: f"{prefix}  {suffix}",
        103: injected_docs[103],
        104: other_body,
    }
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in expected.items()
    }


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    folder = write_corpus(
        tmp_path, edge_case_documents(), [(None, None), (1, "tick tock")]
    )
    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    results = [
        pin(stage(spark, documents_df, folder)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(
        result.schema == documents_df.select(corpus_pipeline.COLUMNS).schema
        for result in results[:-1]
    )

    # Check per-stage row counts for the null text (-5), the duplicate row (1004) and the fully contaminated text (1009).
    counts_by_stage = [
        row_multiset(collect_dicts(result), "doc_id") for result in results
    ]
    assert [(counts[-5,], counts[1004,]) for counts in counts_by_stage] == [
        (0, 2),
        (1, 2),
        (1, 1),
        (1, 2),
        (1, 2),
    ]
    assert counts_by_stage[3] == Counter(
        (doc_id,) for doc_id, _ in edge_case_documents() if doc_id != 1009
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
