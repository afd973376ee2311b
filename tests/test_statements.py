"""Compare each deterministic job with the reference SQL statement of the same name."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    DISTRIBUTED_CONF,
    assert_matches_statement,
    data_folder,
    collect_sorted_rows,
    settings,
)
from tillhouse.plans import (
    compaction,
    dimensions,
    etl,
    fact_repairs,
    landing,
    mart,
    merging,
    normalised,
    staging,
    star,
    withdrawal,
)
from tillhouse.reports import (
    dashboard,
    deliveries,
    estimates,
    integrity,
    stores,
    trends,
)
from tillhouse.schemas import SALE_FIELDS
from tillhouse.streaming import charts, loads

JOBS = [
    landing.load_csv,
    staging.validate_sales,
    staging.validation_errors,
    normalised.load_nds,
    normalised.load_nds_incremental,
    normalised.nds_lookup_keys,
    normalised.nds_branch_keys,
    normalised.nds_denormalized,
    dimensions.scd2_branch_merge,
    dimensions.scd2_merge_reopening,
    dimensions.scd2_value_dimensions_merge,
    dimensions.scd2_key_lookup,
    dimensions.scd2_history_repair,
    star.load_dwh,
    star.load_dwh_dimensions,
    star.star_load_quarantine,
    fact_repairs.fact_remove_reloaded_rows,
    fact_repairs.fact_point_in_time_keys,
    fact_repairs.fact_apply_edits,
    mart.fact_sales_wide,
    mart.load_mart,
    mart.mart_period_read,
    mart.mart_refresh_changed_years,
    etl.etl_full_refresh,
    etl.etl_restart_after_stop,
    etl.etl_incremental_load,
    etl.etl_single_steps,
    withdrawal.etl_withdraw_load,
    compaction.warehouse_compaction,
    merging.nds_merge_duplicate_references,
    dashboard.dashboard_refresh,
    *(getattr(dashboard, name) for name in dashboard.CHARTS),
    dashboard.payment_product_line_matrix,
    deliveries.csv_file_check,
    deliveries.validation_summary_by_load,
    deliveries.raw_column_profile,
    deliveries.truncation_collisions,
    deliveries.repeated_invoice_conflicts,
    deliveries.unresolved_rejects,
    deliveries.supplied_amount_mismatches,
    deliveries.late_arrivals,
    deliveries.raw_to_weekly_income,
    estimates.approx_frequent_values,
    integrity.unique_key_check,
    integrity.nds_foreign_key_check,
    integrity.fact_foreign_key_check,
    integrity.nds_fact_reconciliation,
    integrity.scd2_history_audit,
    integrity.mart_narrow_type_check,
    stores.sales_by_current_store,
    stores.top_product_lines_per_store,
    stores.store_scorecard,
    stores.store_sales_gaps,
    trends.calendar_coverage,
    trends.sales_rollup,
    trends.weekly_income_trend,
    trends.monthly_year_over_year,
    trends.daily_sales_anomalies,
    trends.payment_product_line_association,
    loads.stream_load_csv,
    loads.stream_validate_sales,
    loads.stream_warehouse_load,
    loads.stream_scd2_dimensions,
    charts.stream_weekly_income,
    charts.stream_hourly_activity,
]

# Generated IDs, free-text messages and file counts are covered by other tests.
EXCLUDED_COLUMNS = {
    "validation_errors": ["message", "detail", "hint", "context"],
    "load_dwh": [
        "id",
        "branch_id",
        "customer_type_id",
        "gender_id",
        "product_line_id",
        "payment_id",
    ],
    "load_dwh_dimensions": ["id"],
    "star_load_quarantine": ["reason"],
    "etl_full_refresh": ["id"],
    "etl_incremental_load": ["id"],
    "warehouse_compaction": ["files_before", "files_after"],
}

# These reports return one row per column even when the input table is empty.
EMPTY_INPUT_RESULTS = {
    "raw_column_profile": [(name, 0, 0, 0, 0, 0, None) for name in SALE_FIELDS],
    "mart_narrow_type_check": [
        (name, 0, 0, None, None) for name in integrity.NARROW_TYPE_CHECKS
    ],
}


def check(spark, job, folder, is_empty=False):
    job_name = job.__name__
    result_df = job(spark, folder)
    if is_empty and job_name in EMPTY_INPUT_RESULTS:
        assert collect_sorted_rows(result_df) == sorted(EMPTY_INPUT_RESULTS[job_name])
    else:
        assert_matches_statement(
            result_df, job_name, folder, EXCLUDED_COLUMNS.get(job_name, ())
        )


@pytest.fixture(scope="module", params=["typical", "odd", "empty"])
def checks(request, spark, odd_folder, empty_folder):
    """Check selected jobs concurrently and yield their futures. Edge-case tables use the distributed code paths."""
    folder = {
        "typical": data_folder("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]
    selected = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with settings(
        spark, DISTRIBUTED_CONF if folder == odd_folder else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(check, spark, job, folder, folder == empty_folder)
            for job in JOBS
            if job in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(checks, job):
    checks[job].result()
