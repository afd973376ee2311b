"""Test charts and reports on small sample datasets against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from math import nan

import pytest

from tests.support import (
    CLEAN_SALE,
    DAY,
    assert_same_rows,
    raw_row,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.plans.star import star_load_quarantine
from tillhouse.reports import dashboard, deliveries, integrity, stores, trends
from tillhouse.schemas import DIMENSION_TABLES, LOOKUP_KINDS

# Start dates (Mondays) of ISO weeks in 2020. Weeks 1 and 53 span a year boundary.
WEEK_1 = date(2019, 12, 30)
WEEK_2 = date(2020, 1, 6)
WEEK_3 = date(2020, 1, 13)
WEEK_53 = date(2020, 12, 28)
NEXT_DAY = DAY + timedelta(1)

# Store 1 has moved from Bath to York. Surrogate key 0 is the unknown member.
VERSIONS = {
    "dim_branch": [
        (0,),
        (1, 1, "A", "Bath", None, None, False),
        (2, 1, "A", "York", None, None, True),
        (3, 2, "B", "York", None, None, True),
    ],
    "dim_customer_type": [(0,), (1, 1, "Loyalty")],
    "dim_gender": [(0,), (1, 1, "Female")],
    "dim_product_line": [
        (0,),
        (1, 1, "Food"),
        (2, 2, "Toys"),
        (3, 3, "art"),
        (4, 4, "Zips"),
    ],
    "dim_payment": [(0,), (1, 1, "Cash"), (2, 2, "Voucher")],
}


def make_fact_row(
    fact_id, sale_ts, store=1, gender=1, line=1, payment=1, quantity=1, rating=None
):
    """Build a fact_sales row with a unit price of 20, so each item adds 1 to gross income and 21 to the total."""
    return (
        fact_id,
        int(f"{sale_ts:%Y%m%d}"),
        sale_ts,
        str(fact_id),
        store,
        1,
        gender,
        line,
        payment,
        20.0,
        quantity,
        rating,
    )


@pytest.fixture(scope="module")
def star(tmp_path_factory):
    facts = [
        make_fact_row(1, datetime(2019, 12, 31, 9), quantity=2, rating=4.0),
        make_fact_row(2, datetime(2020, 1, 1, 9), quantity=4, rating=10.0),
        make_fact_row(3, datetime(2020, 1, 14, 23), store=2, quantity=-3, payment=2),
        make_fact_row(
            4, datetime(2020, 1, 5, 0), store=3, gender=0, line=2, quantity=9
        ),
        make_fact_row(5, datetime(2020, 12, 31, 9), line=0, quantity=3),
        make_fact_row(
            40_000, datetime(2020, 1, 5, 0), store=0, line=2, payment=0, quantity=None
        ),
        make_fact_row(7, datetime(2020, 1, 1), store=99),
        make_fact_row(8, datetime(2018, 12, 31)),
    ]
    return write_tables(tmp_path_factory.mktemp("star"), fact_sales=facts, **VERSIONS)


CHARTS = {
    dashboard.total_gross_income: [(15,)],
    dashboard.gross_income_by_week: [(WEEK_1, 15), (WEEK_3, -3), (WEEK_53, 3)],
    dashboard.total_items_sold: [(15,)],
    dashboard.quantity_by_product_line: [("Food", 3), ("Toys", 9), (None, 3)],
    dashboard.gross_income_by_week_product_line: [
        (WEEK_1, "Food", 6),
        (WEEK_1, "Toys", 9),
        (WEEK_3, "Food", -3),
        (WEEK_53, None, 3),
    ],
    dashboard.total_by_gender_customer_type: [
        ("Female", "Loyalty", 126),
        (None, "Loyalty", 189),
    ],
    dashboard.total_by_gender_payment: [
        ("Female", "Cash", 189),
        ("Female", "Voucher", -63),
        ("Female", None, None),
        (None, "Cash", 189),
    ],
    dashboard.total_by_payment_product_line: [
        ("Cash", "Food", 126),
        ("Cash", "Toys", 189),
        ("Cash", None, 63),
        ("Voucher", "Food", -63),
        (None, "Toys", None),
    ],
    dashboard.purchases_by_hour: [(0, 2), (9, 3), (23, 1)],
    dashboard.purchases_by_day_of_week: [
        (2, "Tuesday", 2),
        (3, "Wednesday", 1),
        (4, "Thursday", 1),
        (7, "Sunday", 2),
    ],
}

STAR_REPORTS = {
    **CHARTS,
    dashboard.payment_product_line_matrix: [
        ("Food", 126, None, None, -63, 63),
        ("Toys", 189, None, None, None, 189),
        (None, 63, None, None, None, 63),
    ],
    trends.weekly_income_trend: [
        ("Food", WEEK_1, 6, None, 6.0, 6),
        ("Food", WEEK_2, 0, -1.0, 3.0, 6),
        ("Food", WEEK_3, -3, None, 1.0, 3),
        ("Toys", WEEK_1, 9, None, 9.0, 9),
        (None, WEEK_53, 3, None, 3.0, 3),
    ],
    trends.monthly_year_over_year: [
        ("Bath", 2019, 12, 42, 42, None, None),
        ("Bath", 2020, 1, 84, 84, None, None),
        ("Bath", 2020, 12, 63, 147, 42, 0.5),
        ("York", 2020, 1, 126, 126, None, None),
        (None, 2020, 1, None, None, None, None),
    ],
    trends.payment_product_line_association: [
        ("Cash", "Food", 2, 2.25, 8 / 9, 1 / 36),
        ("Cash", "Toys", 1, 0.75, 4 / 3, 1 / 12),
        ("Voucher", "Food", 1, 0.75, 4 / 3, 1 / 12),
        ("Voucher", "Toys", 0, 0.25, 0.0, 0.25),
    ],
    stores.store_scorecard: [
        ("A", "Bath", 3, 3, 189, 63.0, 7.0, 1, 0.6),
        ("B", "York", 1, 1, 189, 189.0, None, 1, 0.6),
        ("A", "York", 1, 1, -63, -63.0, None, 3, -0.2),
        (None, None, 1, 1, None, None, None, None, None),
    ],
    stores.sales_by_current_store: [
        (1, 2019, "A", "York", 1, 42, 1),
        (1, 2020, "A", "York", 3, 84, 2),
        (2, 2020, "B", "York", 1, 189, 0),
        (None, 2020, None, None, 1, None, 0),
    ],
    stores.store_sales_gaps: [
        (1, date(2020, 1, 2), WEEK_3, 12),
        (1, date(2020, 1, 15), date(2020, 12, 30), 351),
    ],
    integrity.mart_narrow_type_check: [
        ("id", 1, 0, 1.0, 40_000.0),
        ("quantity", 0, 1, -3.0, 9.0),
        ("rating", 1, 4, 4.0, 10.0),
        ("unit_price", 0, 0, 20.0, 20.0),
        ("tax", 0, 1, -3.0, 9.0),
        ("total", 0, 1, -63.0, 189.0),
        ("cogs", 0, 1, -60.0, 180.0),
        ("gross_income", 0, 1, -3.0, 9.0),
    ],
}


@pytest.mark.parametrize("report", STAR_REPORTS, ids=lambda report: report.__name__)
def test_star_schema_report_returns_expected_rows(spark, star, report):
    assert_same_rows(collect_sorted_rows(report(spark, star)), STAR_REPORTS[report])


def test_dashboard_contains_all_chart_points(spark, star):
    expected = []
    for chart, points in CHARTS.items():
        num_keys = len(dashboard.CHARTS[chart.__name__].keys)
        for point in points:
            labels = [
                None if key is None else str(key)
                for key in (*point[:num_keys], None, None)
            ]
            expected.append((chart.__name__, *labels[:2], point[-1]))
    assert_same_rows(
        collect_sorted_rows(dashboard.dashboard_refresh(spark, star).drop("tab")),
        expected,
    )


def test_rollup_distinguishes_null_city_from_subtotal(spark, star):
    rows = collect_sorted_rows(trends.sales_rollup(spark, star))
    assert [row[5:] for row in rows if row[:2] == ("all", "all")] == [
        (None, None, 6, 15, 315, 15)
    ]
    assert [row[2:] for row in rows if row[:2] == ("quarter", "city")] == [
        (2019, 4, None, "Bath", None, 1, 2, 42, 2),
        (2020, 1, None, None, None, 1, None, None, None),
        (2020, 1, None, "Bath", None, 1, 4, 84, 4),
        (2020, 1, None, "York", None, 2, 6, 126, 6),
        (2020, 4, None, "Bath", None, 1, 3, 63, 3),
    ]
    levels = {row[:2] for row in rows}
    assert [sum(row[7] for row in rows if row[:2] == level) for level in levels] == [
        6
    ] * 12


def test_top_product_lines_break_ties_by_code_point_with_nulls_last(spark, tmp_path):
    facts = [make_fact_row(line, datetime(2020, 3, 31), line=line) for line in range(5)]
    facts += [
        make_fact_row(5, datetime(2020, 4, 1), quantity=-1),
        make_fact_row(6, datetime(2020, 4, 1), line=2, quantity=None),
    ]
    top_df = stores.top_product_lines_per_store(
        spark, write_tables(tmp_path, fact_sales=facts, **VERSIONS)
    )
    expected = [
        (1, 1, "Food", 1),
        (1, 2, "Toys", 1),
        (1, 3, "Zips", 1),
        (2, 1, "Food", -1),
    ]
    assert [row[3:] for row in collect_sorted_rows(top_df)] == expected


def test_daily_anomalies_use_eight_week_median_baseline(spark, tmp_path):
    weeks = [
        week
        for week, purchases in enumerate([1, 1, 2, 2, 4, 4, 9, 9, 11, 0, 3])
        for _ in range(purchases)
    ]
    facts = [
        make_fact_row(fact_id, datetime(2020, 1, 1) + timedelta(weeks=week), store=0)
        for fact_id, week in enumerate(weeks)
    ]
    assert_same_rows(
        collect_sorted_rows(
            trends.daily_sales_anomalies(
                spark, write_tables(tmp_path, fact_sales=facts, **VERSIONS)
            )
        ),
        [
            (None, date(2020, 2, 26), 11, 3.0, 4.0, True),
            (None, date(2020, 3, 4), 0, 4.0, -4 / 5**0.5, False),
            (None, date(2020, 3, 11), 3, 4.0, -1 / 5**0.5, False),
        ],
    )


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    raw_rows = [
        raw_row(2, invoice_id="A", total="52.51"),
        raw_row(1, NEXT_DAY, invoice_id="A ", total="52.510", date="2022-07-01"),
        raw_row(3, invoice_id="B", date="12/31/2021", cogs="50.02", tax="NaN"),
        raw_row(4, invoice_id="B", quantity="5"),
        raw_row(5, invoice_id="C", quantity=""),
        raw_row(6, NEXT_DAY, invoice_id="C", city=None),
        raw_row(7, invoice_id="stored", time="25:00"),
        raw_row(8, NEXT_DAY, invoice_id="D", date="1/2/2022"),
        raw_row(
            9, NEXT_DAY, invoice_id="E", date="7/10/2022", time="24:00", branch="AB"
        ),
    ]
    record = ",".join(CLEAN_SALE.values())
    contents = [f"h\n{record}\n{record}", "h\n", f"h\n{record}\na,b", 'h\n"a']
    files = [
        (0, NEXT_DAY, contents[0]),
        *((file_id, DAY, content) for file_id, content in enumerate(contents, 1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("delivered"),
        raw_sales=raw_rows,
        sales_files=files,
        nds_sales=[("stored",)],
    )


DELIVERY_REPORTS = {
    deliveries.csv_file_check: [
        (0, "ok", None, None, 2, 1),
        (1, "ok", None, None, 2, None),
        (2, "empty", None, None, 0, None),
        (3, "field_count", 2, 2, 0, None),
        (4, "unclosed_quote", None, None, 0, None),
    ],
    deliveries.validation_summary_by_load: [
        (DAY, 5, 2, 1, 1, 0, 1, 0.6),
        (NEXT_DAY, 4, 2, 0, 0, 1, 1, 0.5),
    ],
    deliveries.truncation_collisions: [
        ("invoice_id", "A", 2, 2, 1, "A"),
        ("branch", "A", 2, 9, 1, "A"),
    ],
    deliveries.repeated_invoice_conflicts: [
        ("A", 2, 1, False, 2, DAY, NEXT_DAY),
        ("B", 2, 2, True, 3, DAY, DAY),
    ],
    deliveries.unresolved_rejects: [("C", 2, DAY, 6, "23502", "city")],
    deliveries.supplied_amount_mismatches: [
        ("B", "cogs", 50.02, 50.0),
        ("B", "tax", None, 2.5),
    ],
    deliveries.late_arrivals: [("A", "Harwick", 4, 1, 1, 0, 0, 2, 183)],
    deliveries.raw_to_weekly_income: [
        (date(2021, 12, 27), "Bakery", 2, 5),
        (date(2022, 6, 27), "Bakery", 1, 2.5),
        (date(2022, 7, 11), "Bakery", 1, 2.5),
    ],
}


@pytest.mark.parametrize("report", DELIVERY_REPORTS, ids=lambda report: report.__name__)
def test_delivery_report_returns_expected_rows(spark, delivered, report):
    assert_same_rows(
        collect_sorted_rows(report(spark, delivered)), DELIVERY_REPORTS[report]
    )


def test_column_profile_counts_all_data_quality_issues(spark, delivered):
    profile = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            deliveries.raw_column_profile(spark, delivered)
        )
    }
    assert len(profile) == 17
    assert profile["branch"] == [0, 0, 0, 1, 2, 2]
    assert profile["city"] == [1, 0, 0, 0, 1, 7]
    assert profile["quantity"] == [0, 1, 1, 0, 3, 1]
    assert profile["time"] == [0, 0, 1, 0, 3, 5]


def test_reconciliation_reports_each_status(spark, tmp_path):
    prices = {"waiting": 1.0, "same": nan, "twice": -0.0, "edited": 1.0}
    sales = [
        {"invoice_id": invoice, "unit_price": price}
        for invoice, price in prices.items()
    ]
    fact_prices = [
        ("same", nan),
        ("twice", 0.0),
        ("twice", 0.0),
        ("edited", 1.0),
        ("edited", None),
    ]
    fact_prices += [("old", 1.0), (None, 1.0)]
    facts = [
        {"id": i, "invoice_id": invoice, "unit_price": price}
        for i, (invoice, price) in enumerate(fact_prices)
    ]
    folder = write_tables(tmp_path, nds_sales=sales, fact_sales=facts)
    assert collect_sorted_rows(integrity.nds_fact_reconciliation(spark, folder)) == [
        ("edited", "differs", 2, 3),
        ("old", "fact_only", 1, 5),
        ("same", "equal", 1, 0),
        ("twice", "repeated", 2, 1),
        ("waiting", "not_loaded", 0, None),
    ]


def test_unique_key_check_reports_duplicate_ids(spark, tmp_path):
    tables = {
        **VERSIONS,
        "dim_gender": [(1, 1, "Female"), (1, 2, "Male")],
        "nds_lookup": [(1, "city", "Bath"), (1, "city", "York"), (1, "gender", "Male")],
        "nds_branch": [(4, "A", 1), (4, "B", 1)],
        "nds_sales": [],
        "fact_sales": [(7, None, None, invoice) for invoice in "abc"],
    }
    assert collect_sorted_rows(
        integrity.unique_key_check(spark, write_tables(tmp_path, **tables))
    ) == [
        ("dim_gender", '{"id":1}', 2),
        ("fact_sales", '{"id":7}', 3),
        ("nds_branch", '{"id":4}', 2),
        ("nds_lookup", '{"kind":"city","id":1}', 2),
    ]


def test_quarantine_reason_is_first_failed_check(spark, tmp_path):
    reasons = [
        "unresolved_branch",
        "unresolved_customer_type",
        "unresolved_gender",
        "unresolved_product_line",
        "unresolved_payment",
        "outside_calendar",
    ]
    # Each sale's invoice_id names its first failed check. The sale also fails all subsequent checks.
    sales = [
        (reason, *[1] * num_valid, *[9] * (5 - num_valid), datetime(2069, 1, 1))
        for num_valid, reason in enumerate(reasons)
    ]
    sales += [
        ("loads", 1, 1, 1, 1, 1, datetime(2068, 12, 31)),
        ("undated", 1, 1, 1, 1, 1, None),
    ]
    references = {
        "nds_lookup": [(1, kind, "any") for kind in LOOKUP_KINDS],
        "nds_branch": [(1, "A", 1)],
    }
    folder = write_tables(
        tmp_path,
        nds_sales=sales,
        fact_sales=[],
        **references,
        **dict.fromkeys(DIMENSION_TABLES, []),
    )
    assert collect_sorted_rows(
        star_load_quarantine(spark, folder), "invoice_id", "reason"
    ) == sorted(zip(reasons, reasons))
