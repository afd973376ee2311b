"""Compare set-based SCD Type 2 merges with a row-by-row reference implementation."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, write_tables
from tillhouse.plans.dimensions import (
    read_all_versions,
    merge_feed,
    repair_histories,
    scd2_key_lookup,
)
from tillhouse.reports.integrity import scd2_history_audit
from tillhouse.schemas import DIMENSION_TABLES, DIMENSIONS, OPEN_END_DATE
from tillhouse.sources.warehouse import read_table, create_working_copy


def apply_feed_sequentially(versions, feed, reopen):
    """Apply the feed to `versions` in place and return the action and version ID for each distinct feed row."""
    merge_log = []
    for feed_id, effective_date, dimension, natural_id, value, city in sorted(
        set(feed), key=lambda row: (row[1], row[0])
    ):
        if (
            dimension not in DIMENSIONS
            or None in (natural_id, value)
            or (dimension == "branch" and city is None)
        ):
            merge_log.append((feed_id, dimension, "ignored", None))
            continue
        attributes = {"value": value, "city": city if dimension == "branch" else None}
        dim_rows = [
            version for version in versions if version["dimension"] == dimension
        ]
        history = [
            version for version in dim_rows if version["natural_id"] == natural_id
        ]
        matches = [
            version for version in history if attributes.items() <= version.items()
        ]
        has_open_match = any(version["end_ts"] == OPEN_END_DATE for version in matches)
        if has_open_match or (matches and not reopen):
            action = "unchanged" if has_open_match else "expired_match"
            merge_log.append(
                (feed_id, dimension, action, min(version["id"] for version in matches))
            )
            continue
        for version in history:
            if version["end_ts"] == OPEN_END_DATE:
                version.update(end_ts=effective_date, is_current=False)
        key = {
            "dimension": dimension,
            "id": max(version["id"] for version in dim_rows) + 1,
            "natural_id": natural_id,
        }
        versions.append(
            {
                **key,
                **attributes,
                "start_ts": effective_date,
                "end_ts": OPEN_END_DATE,
                "is_current": True,
            }
        )
        merge_log.append(
            (feed_id, dimension, "changed" if history else "new_key", key["id"])
        )
    return merge_log


@pytest.mark.parametrize("reopen", [False, True])
@pytest.mark.parametrize("seed", [2, 3, 4])
def test_merge_matches_sequential_reference(
    spark, tmp_path, seed, reopen, either_route
):
    tables = generate_edge_case_tables(seed)
    folder = write_tables(tmp_path, **tables)
    warehouse = create_working_copy(spark, folder, DIMENSION_TABLES)
    versions = [row.asDict() for row in read_all_versions(warehouse).collect()]
    expected_log = apply_feed_sequentially(versions, tables["dim_feed"], reopen)

    with warehouse.transaction():
        merge_feed(warehouse, read_table(spark, folder, "dim_feed"), reopen=reopen)

    assert_same_rows(
        collect_sorted_rows(read_all_versions(warehouse)),
        (tuple(version.values()) for version in versions),
    )
    if not reopen:
        assert_same_rows(
            collect_sorted_rows(scd2_key_lookup(spark, folder)), expected_log
        )


def test_replayed_feed_does_not_rewrite_tables(spark, odd_folder):
    warehouse = create_working_copy(spark, odd_folder, DIMENSION_TABLES)
    paths_by_run = []
    for _ in range(2):
        with warehouse.transaction():
            merge_feed(warehouse, read_table(spark, odd_folder, "dim_feed"))
        paths_by_run.append([warehouse.paths(table) for table in DIMENSION_TABLES])
    assert paths_by_run[0] == paths_by_run[1]


def test_repaired_histories_pass_date_and_flag_audit(spark, odd_folder):
    def count_violations(folder):
        audit_df = scd2_history_audit(spark, folder)
        return (
            audit_df.groupBy()
            .sum("flag_mismatches", "bad_dates", "overlapping_pairs", "gap_days")
            .first()
        )

    warehouse = create_working_copy(spark, odd_folder, DIMENSION_TABLES)
    with warehouse.transaction():
        repair_histories(warehouse)
    assert all(count_violations(odd_folder)) and not any(
        count_violations(warehouse.root)
    )
