"""Compare the corpus reports that can be expressed in SQL with the reference SQL statements of the same name."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import edge_case_documents, prose, table
from tests.support import assert_matches_statement, data_folder
from tillhouse.llm import reports

# Maps each report to the columns that its reference SQL omits.
EXCLUDED_COLUMNS = {
    reports.repeated_substrings: [],
    reports.benchmark_overlap: ["longest_match"],
    reports.shard_manifest: ["text_crc32"],
    reports.quality_rule_verdicts: ["kept", "distance"],
    reports.archived_pages: [],
}


@pytest.fixture(scope="module", params=["typical", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "typical":
        return data_folder("sf0.01")
    passage = prose(random.Random(1), 60)
    texts = [text for _, text in edge_case_documents() if len(text or "") < 10_000] + [
        f"é{passage}",
        f"{passage} again",
    ]
    tables = {
        "documents": ("doc_id long, text string, lang string, source string", texts),
        "pages": ("page_id long, html string, url string", texts),
        "benchmark": (
            "item_id long, text string",
            [None, "", "?!", "ONE", "tock, tick", *[passage] * 7],
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (schema, values) in tables.items():
        pq.write_table(
            table(enumerate(values), schema).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("report", EXCLUDED_COLUMNS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, folder, report):
    assert_matches_statement(
        report(spark, folder), report.__name__, folder, EXCLUDED_COLUMNS[report]
    )
