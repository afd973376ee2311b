"""Tests for the generic operators against brute-force results, using random rows with a hot key."""

from collections import Counter
from datetime import date, timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tests.support import (
    DISTRIBUTED_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)
from tillhouse.functions.conversions import INTEGER, text_type
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_aware_join, get_anti_join_keys, lookup_join
from tillhouse.operators.keys import get_or_create_ids
from tillhouse.operators.ordering import (
    RunningAggregate,
    compute_exact_medians,
    add_row_numbers,
    add_running_aggregates,
    rank_rows,
)
from tillhouse.operators.sizing import (
    FORCE_SKEW_JOIN_SETTING,
    fits_broadcast,
    fits_one_task,
)
from tillhouse.operators.timelines import (
    index_periods,
    build_effective_periods,
    lookup_version_as_of,
)
from tillhouse.operators.validation import ValidationRules, convert_rows, get_valid_rows
from tillhouse.sources.scratch import pin


@pytest.fixture
def table(spark):
    return lambda rows, schema: pin(spark.createDataFrame(rows, schema))


@pytest.fixture
def rows():
    rng = Random(3)
    return [
        (rng.choice(["hot", "hot", None, *"abc"]), seq, rng.randrange(9))
        for seq in range(400)
    ]


def test_running_aggregates(table, rows, either_route):
    aggregates = {
        "total": RunningAggregate(F.sum, col("value")),
        "previous": RunningAggregate(F.max, struct("turn", "value")),
    }
    result_df = add_running_aggregates(
        table(rows, "key string, turn int, value int"), ["key"], ["turn"], aggregates
    )
    preceding = [
        [value for other_key, _, value in rows[:seq] if other_key == key]
        for key, seq, _ in rows
    ]
    expected = [
        (seq, sum(values), values[-1]) if values else (seq, None, None)
        for seq, values in enumerate(preceding)
    ]
    assert collect_sorted_rows(result_df, "turn", "total", "previous.value") == expected


def test_row_numbers_continue_from_max_id_per_group(table, either_route):
    new_df = table([("a", 9), ("b", 5), ("a", 2)], "kind string, turn int")
    existing_df = table([("a", 40), ("a", 7), ("c", 99)], "kind string, id long")
    assert collect_sorted_rows(
        add_row_numbers(new_df, ["turn"], "id", ["kind"], existing_df)
    ) == [("a", 2, 41), ("a", 9, 42), ("b", 5, 1)]
    assert collect_sorted_rows(
        add_row_numbers(new_df, ["turn"], stored=existing_df), "turn", "id"
    ) == [(2, 100), (5, 101), (9, 102)]


def test_ties_share_a_rank(table, either_route):
    ranked_df = rank_rows(
        table([(5,), (7,), (7,), (None,), (-1,)], "value int"), "value", "rank"
    )
    assert collect_sorted_rows(ranked_df) == [
        (None, None),
        (-1, 4),
        (5, 3),
        (7, 1),
        (7, 1),
    ]


def test_exact_medians(table, rows, either_route):
    pairs = [(key or "none", value) for key, _, value in rows] + [
        ("two", 1),
        ("two", 4),
        ("one", 3),
    ]
    counts_df = table(
        [(*pair, count) for pair, count in Counter(pairs).items()],
        "key string, value int, count long",
    )
    group_sizes = Counter(key for key, _ in pairs)
    expected = [
        (key, float(median(value for other_key, value in pairs if other_key == key)))
        for key in group_sizes
    ]
    result_df = compute_exact_medians(
        counts_df,
        table(list(group_sizes.items()), "key string, count long"),
        ["key"],
        "value",
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_get_or_create_ids_reuses_smallest_id_or_assigns_next(table, either_route):
    existing_df = table(
        [(4, "x"), (2, "x"), (9, None), (3, "unused")], "id long, value string"
    )
    incoming_df = table(
        [("y", 3), ("x", 2), ("", 1), ("X", 4)], "value string, turn int"
    )
    keys = collect_sorted_rows(
        get_or_create_ids(incoming_df, existing_df, ["value"], ["turn"]),
        "id",
        "value",
        "is_new",
    )
    assert keys == [(2, "x", False), (10, "", True), (11, "y", True), (12, "X", True)]


@pytest.mark.parametrize("history_size", [50, 100_000])
def test_anti_join_keys_filter_out_existing_rows(
    spark, table, history_size, either_route
):
    batch_df = table([(1,), (1,), (-1,), (None,)], "key long")
    history_df = pin(
        spark.range(2 * history_size).selectExpr(
            f"nullif(id % {history_size}, 0) AS key"
        )
    )
    assert collect_sorted_rows(
        batch_df.join(
            get_anti_join_keys(batch_df, history_df, "key"), "key", "left_anti"
        )
    ) == [(None,), (-1,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join(spark, how, either_route):
    skewed_df = pin(
        spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key")
    )
    counts_df = pin(
        skewed_df.filter("key % 5 = 0")
        .groupBy("key")
        .agg(F.count("*").alias("uses"), F.min("id").alias("first"))
    )
    joined_df = skew_aware_join(skewed_df, counts_df, ["key"], "uses", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(counts_df.drop("uses"), "key", how)
    )


def test_dataframe_of_unknown_size_is_treated_as_large(spark):
    df = spark.sparkContext.parallelize([(1,)]).toDF("value int").filter("value > 5")
    assert not fits_broadcast(df) and not fits_one_task(df)


def test_connected_components_of_long_chain_and_star_graph(table, either_route):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 500)
    ]
    assert (
        collect_sorted_rows(connected_components(table(edges, "one int, other int")))
        == expected
    )


def test_as_of_lookup_resolves_overlapping_versions(table, either_route):
    rng, base_date = Random(4), date(1969, 6, 1)
    start_dates = [base_date + timedelta(rng.randrange(0, 500, 3)) for _ in range(120)]
    versions = [
        (
            version_id,
            rng.choice("aaab"),
            start,
            start + timedelta(rng.choice([-1, 0, 1, 2, 5, 64, 70])),
        )
        for version_id, start in enumerate(start_dates)
    ] + [(999, "b", base_date + timedelta(200), date(9999, 12, 31))]
    lookups = [
        (key, base_date + timedelta(offset))
        for key in "abc"
        for offset in (*range(-2, 600), 90_000)
    ]

    def get_effective_version(key, day):
        matches = [
            (start, version_id)
            for version_id, other_key, start, end in versions
            if other_key == key and start <= day < end
        ]
        return max(matches)[1] if matches else None

    periods_df = build_effective_periods(
        table(versions, "id long, key string, start_ts date, end_ts date"), ["key"]
    )
    index_df = pin(index_periods(periods_df, ["key"]))
    result_df = lookup_version_as_of(
        table(lookups, "key string, day date"),
        index_df,
        {"key": "key"},
        "day",
        "version",
    )
    assert collect_sorted_rows(result_df) == [
        (key, day, get_effective_version(key, day)) for key, day in lookups
    ]


def test_validation_rules_support_arbitrary_schemas(table):
    records = [(1, "ab", "x"), (2, "ab ", "5"), (3, "abc", "6"), (4, None, "7")]
    raw_df = table(records, "line long, code string, size string")
    rules = ValidationRules(
        {"code": text_type(2), "size": INTEGER}, key="code", arrival=["line"]
    )
    assert collect_sorted_rows(get_valid_rows(raw_df, rules, ["size"])) == [
        ("ab", 2, 5)
    ]
    errors = collect_sorted_rows(
        convert_rows(raw_df, rules).filter("NOT is_complete"),
        "line",
        "sql_state",
        "column_name",
    )
    assert errors == [(1, "22P02", "size"), (4, "23502", "code")]


@pytest.mark.parametrize("is_refused", [False, True])
def test_lookup_join_splits_skewed_partition_unless_disabled_in_session(
    spark, capsys, is_refused
):
    skewed_df = pin(
        spark.range(0, 60_000, 1, 8).selectExpr(
            "if(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS payload"
        )
    )
    lookup_df = pin(spark.range(60_000).selectExpr("id", "string(id) AS name"))
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(
        spark,
        DISTRIBUTED_CONF | small_partition_conf | {FORCE_SKEW_JOIN_SETTING: "false"},
    ):
        if not is_refused:
            spark.conf.unset(FORCE_SKEW_JOIN_SETTING)
        max_payload_df = (
            lookup_join(skewed_df, lookup_df, {"key": "id"}, {"name": "name"})
            .groupBy("key")
            .agg(F.max("payload"))
        )
        assert len(max_payload_df.collect()) == 6000
        max_payload_df.explain()
    assert ("skew=true" in capsys.readouterr().out) != is_refused
