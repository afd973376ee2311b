"""Tests for models and approximate aggregates against brute-force results and held-out sales."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    connect,
    data_folder,
    raw_row,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tillhouse.models.forecast import forecast_weekly_quantity
from tillhouse.models.like_for_like import like_for_like_store_months
from tillhouse.models.scoring import loyalty_propensity, predict_rating
from tillhouse.models.segments import store_segments
from tillhouse.models.spellings import city_spelling_clusters
from tillhouse.reports.estimates import approx_distinct_values, approx_total_quantiles
from tillhouse.schemas import DIMENSION_TABLES
from tillhouse.statements import load_statement


@pytest.fixture(params=["typical", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.01")


def read_sales(folder):
    return connect(folder).sql(load_statement("mart_rows")).df()


def write_small_star_schema(folder, sales):
    """Write a star schema with one fact row per (yyyymmdd date key, store, product line) tuple."""
    facts = [
        (i, day, None, None, store, 1, 1, line, 1, 1.0, 1, 5.0)
        for i, (day, store, line) in enumerate(sales)
    ]
    dimension_rows = [(i, i, "Loyalty") for i in range(1, 60)]
    return write_tables(
        folder, fact_sales=facts, **dict.fromkeys(DIMENSION_TABLES, dimension_rows)
    )


def copy_with_modified_later_facts(source, target, first_day, column, value):
    dimensions = {
        name: connect(source).sql(f"FROM {name}").fetchall()
        for name in DIMENSION_TABLES
    }
    facts_query = f"SELECT * REPLACE (if(date >= {first_day}, {value}, {column}) AS {column}) FROM fact_sales"
    return write_tables(
        target, fact_sales=connect(source).sql(facts_query).fetchall(), **dimensions
    )


def is_one_edit_apart(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def test_spelling_clusters_match_pairwise_comparison(spark, tmp_path, either_route):
    rng = Random(8)
    cities = [
        "".join(rng.choices("abcdeA😀é ", k=rng.randrange(3, 7))) for _ in range(350)
    ]
    cities += ["ab"] * 200 + [
        None,
        "",
        "   ",
        "x",
        "y",
        "\tx",
        "z" * 20 + "1",
        "z" * 20 + "2",
        "z" * 19,
    ]
    counts = Counter(city[:20] for city in cities if city and city[:20].strip(" "))
    clusters = {city: {city} for city in counts}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left.lower().strip(" "), right.lower().strip(" ")):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            city,
            counts[city],
            max(sorted(cluster), key=counts.get),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for city, cluster in clusters.items()
    ]
    folder = write_tables(
        tmp_path,
        raw_sales=[raw_row(row_id, city=city) for row_id, city in enumerate(cities)],
    )
    assert_same_rows(
        collect_sorted_rows(city_spelling_clusters(spark, folder)), expected
    )


def assert_like_for_like(spark, folder):
    result = like_for_like_store_months(spark, folder).toPandas()
    assert sorted(result.purchases) == sorted(
        read_sales(folder).groupby(["store", "first_day_of_month"]).size()
    )
    indicators = []
    for key in ("branch_id", "first_day_of_month"):
        marginals = result.groupby(key)[["purchases", "expected_purchases"]].sum()
        np.testing.assert_allclose(
            marginals.expected_purchases, marginals.purchases, rtol=1e-9
        )
        indicators += [result[key] == value for value in marginals.index]
    design_matrix = np.array(indicators, dtype=float).T
    log_expected = np.log(result.expected_purchases)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_expected)[0],
        log_expected,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        result.performance, result.purchases / result.expected_purchases
    )
    return result


def test_expected_purchases_are_multiplicative_and_match_marginal_totals(spark, folder):
    assert_like_for_like(spark, folder)


def test_like_for_like_converges_on_sparsely_connected_stores(spark, tmp_path):
    months = [20190101 + i // 12 * 10000 + i % 12 * 100 for i in range(31)]
    chained_sales = [
        (month, store, 1)
        for store in range(1, 31)
        for month in [months[store - 1]] * 9 + [months[store]]
    ]
    result = assert_like_for_like(
        spark, write_small_star_schema(tmp_path, [*chained_sales, (20400101, 50, 1)])
    )
    np.testing.assert_allclose(result.performance, 1, rtol=1e-7)


def test_stores_are_assigned_to_nearest_centroid(spark, folder):
    result = store_segments(spark, folder).toPandas().sort_values("branch_id")
    counts = read_sales(folder).groupby(["store", "line"]).size().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = result.segment.to_numpy()
    assert list(zip(result.branch_id, result.purchases)) == list(
        counts.sum(axis=1).items()
    )
    assert set(labels) == {1, 2, 3, 4}
    centroids = [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    np.testing.assert_allclose(
        result.distance, distances[labels - 1, np.arange(len(labels))], atol=1e-9
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=0), atol=1e-9)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(
            store_segments(spark, folder), "branch_id", "segment"
        ) == list(zip(result.branch_id, labels))


def test_one_segment_per_profile_when_few_are_distinct(spark, tmp_path):
    folder = write_small_star_schema(
        tmp_path,
        [(20200101, store, line) for store, line in [(1, 1), (2, 1), (2, 1), (3, 2)]],
    )
    assert collect_sorted_rows(store_segments(spark, folder)) == [
        (1, 1, 2, 0.0),
        (2, 2, 2, 0.0),
        (3, 1, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("scale", "training_sales", "bound"),
    [("sf0.1", 50_000, 0.85), ("sf0.01", 5_000, 1.25)],
)
def test_forecast_error_is_within_bound_of_recent_average_baseline(
    spark, scale, training_sales, bound
):
    folder = data_folder(scale)
    result = forecast_weekly_quantity(spark, folder).toPandas()
    sales = read_sales(folder)
    baseline = (
        sales[sales.date.between("2021-05-10", "2021-07-04")]
        .groupby("line")
        .quantity.sum()
        / 8
    )
    forecast_error = (result.forecast_quantity - result.actual_quantity).abs().sum()
    assert (sales.date < "2021-07-05").sum() >= training_sales
    assert (
        forecast_error
        < bound
        * (result.product_line_id.map(baseline) - result.actual_quantity).abs().sum()
    )


def test_forecast_covers_every_product_line_and_week(spark, folder):
    result = forecast_weekly_quantity(spark, folder).toPandas()
    sales = read_sales(folder)
    product_lines = set(sales[sales.date < "2021-07-05"].line.dropna())
    assert Counter(result.product_line_id) == dict.fromkeys(product_lines, 25)
    assert (result.first_day_of_week.min(), result.first_day_of_week.max()) == (
        date(2021, 7, 5),
        date(2021, 12, 20),
    )
    weekly_totals = (
        sales.quantity.astype("Int64")
        .groupby([sales.line, sales.first_day_of_week.dt.date])
        .sum()
        .to_dict()
    )
    keys = zip(result.product_line_id, result.first_day_of_week)
    assert list(result.actual_quantity) == [weekly_totals.get(key, 0) for key in keys]
    assert result.forecast_quantity.between(0, 1e300).all()


def test_rating_model_outperforms_mean_baseline(spark):
    folder = data_folder("sf0.01")
    result = predict_rating(spark, folder).toPandas().dropna()
    sales = read_sales(folder)
    actual = result.rating.astype(float)
    train_mean = sales[sales.date < "2021-07-01"].rating.mean()
    assert np.linalg.norm(actual - result.predicted_rating) < 0.93 * np.linalg.norm(
        actual - float(train_mean)
    )


def test_loyalty_propensity_auc_exceeds_threshold(spark):
    result = loyalty_propensity(spark, data_folder("sf0.01")).toPandas()
    margins = np.subtract.outer(
        result.score[result.is_loyalty].to_numpy(),
        result.score[~result.is_loyalty].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.75


def test_all_holdout_sales_are_scored(spark, folder):
    sales = read_sales(folder).query("date >= '2021-07-01'")
    ratings = predict_rating(spark, folder).toPandas()
    scores = loyalty_propensity(spark, folder).toPandas()
    assert (
        sorted(ratings.id) == sorted(sales.id)
        and np.isfinite(ratings.predicted_rating).all()
    )
    assert sorted(scores.id) == sorted(
        sales.id[sales.customer_type.isin(["Loyalty", "Walk-in"])]
    )
    assert scores.score.between(0, 1).all()


@pytest.mark.parametrize(
    ("job", "first_day", "column", "value", "compared"),
    [
        (
            forecast_weekly_quantity,
            20210705,
            "quantity",
            "99",
            ("product_line_id", "forecast_quantity"),
        ),
        (predict_rating, 20210701, "rating", "1", ("id", "predicted_rating")),
        (
            loyalty_propensity,
            20210701,
            "customer_type_id",
            "[2, 1][customer_type_id]",
            ("id", "score"),
        ),
    ],
    ids=["forecast", "rating", "loyalty"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, first_day, column, value, compared
):
    source_folder = data_folder("sf0.01")
    modified_folder = copy_with_modified_later_facts(
        source_folder, tmp_path, first_day, column, value
    )
    assert_same_rows(
        collect_sorted_rows(job(spark, modified_folder), *compared),
        collect_sorted_rows(job(spark, source_folder), *compared),
    )


def test_scoring_handles_empty_or_constant_training_data(spark, tmp_path):
    holdout_only_folder = write_small_star_schema(
        tmp_path / "later", [(20220101, 1, 1)]
    )
    assert collect_sorted_rows(
        predict_rating(spark, holdout_only_folder), "predicted_rating"
    ) == [(None,)]
    constant_label_folder = write_small_star_schema(
        tmp_path / "alike", [(20200101, 1, 1), (20220101, 1, 1), (20220101, 2, 2)]
    )
    assert collect_sorted_rows(
        predict_rating(spark, constant_label_folder), "predicted_rating"
    ) == [(5.0,), (5.0,)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    loyalty_propensity(spark, constant_label_folder), "score"
                )
            )
        )
        == 1
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect(folder).sql(
        """SELECT load_month, count(*), count(DISTINCT invoice_id),
                  count(DISTINCT [branch, city]) FILTER (branch || city IS NOT NULL), count(DISTINCT product_line)
           FROM (SELECT *, date_trunc('month', load_date)::DATE AS load_month FROM raw_sales)
           GROUP BY ROLLUP (load_month) ORDER BY load_month NULLS FIRST"""
    )
    for estimated, expected in zip(
        collect_sorted_rows(approx_distinct_values(spark, folder)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_quantiles_are_observed_totals_within_half_percent_rank_error(
    spark, folder
):
    query = f"""SELECT product_line, year_actual, list(total) FROM ({load_statement("mart_rows")})
                 WHERE total IS NOT NULL GROUP BY ALL"""
    totals = {
        (line, year): values
        for line, year, values in connect(folder).sql(query).fetchall()
    }
    result = collect_sorted_rows(approx_total_quantiles(spark, folder))
    assert len(result) == 3 * len(totals)
    for line, year, percentile, purchases, estimate in result:
        values = totals[line, year]
        assert purchases == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * purchases
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * purchases
        )


def test_jobs_handle_empty_tables(spark, empty_folder):
    jobs = (
        city_spelling_clusters,
        like_for_like_store_months,
        store_segments,
        forecast_weekly_quantity,
    )
    for job in (*jobs, predict_rating, loyalty_propensity, approx_total_quantiles):
        assert collect_sorted_rows(job(spark, empty_folder)) == []
    assert collect_sorted_rows(approx_distinct_values(spark, empty_folder)) == [
        (None, 0, 0, 0, 0)
    ]
