"""Point-in-time lookups and audits for SCD2 histories that may have overlaps, gaps and missing dates.

A version is effective from `start_ts` (inclusive) to `end_ts` (exclusive). Versions are never
compared pairwise. They are reduced to their boundary dates, so a window partitioned by key has at
most one row per day, regardless of the number of versions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit, shiftright

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.operators.versions import Scd2Config, is_open

# Highest segment tree level. Any date range decomposes into aligned blocks of 2^level days up to this level.
_TOP_LEVEL = 31

# Range join bin size: a lookup only checks the periods that overlap one bin of 2^6 = 64 days.
_PAGE_LEVEL = 6


def build_effective_periods(
    versions_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return non-overlapping periods [`from_day`, `until_day`) with the `id` of the effective version.

    Overlaps are resolved by latest start date, then highest id. Days are counted from the Unix epoch.
    This is a segment tree stored as a table: each version is assigned to its first and last full block
    at every level, and each boundary date is joined to the blocks that contain it.
    """
    ranges_df = versions_df.filter("start_ts < end_ts").selectExpr(
        *key_cols,
        "unix_date(start_ts) AS low",
        "unix_date(end_ts) AS high",
        "struct(start_ts, id) AS claim",
    )
    levels_expr = f"explode(sequence(0, {_TOP_LEVEL})) AS level"
    first_block = "shiftright(low - 1, level) + 1"
    last_block = "shiftright(high, level) - 1"
    segment_tree_df = (
        ranges_df.selectExpr("*", levels_expr)
        .filter(f"{first_block} <= {last_block}")
        .selectExpr("*", f"explode(array({first_block}, {last_block})) AS block")
        .groupBy(*key_cols, "level", "block")
        .agg(F.max("claim").alias("claim"))
    )
    boundaries_df = ranges_df.selectExpr(
        *key_cols, "explode(array(low, high)) AS from_day"
    ).distinct()
    effective_df = (
        boundaries_df.selectExpr("*", levels_expr)
        .selectExpr("*", "shiftright(from_day, level) AS block")
        .join(segment_tree_df.hint("merge"), [*key_cols, "level", "block"], "left")
        .groupBy(*key_cols, "from_day")
        .agg(F.max("claim")["id"].alias("id"))
    )
    until_day = lead("from_day").over(Window.partitionBy(*key_cols).orderBy("from_day"))
    return effective_df.withColumn("until_day", until_day).filter("id IS NOT NULL")


def index_periods(periods_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode each period into one row per 64-day bin (`page`) it overlaps, for `lookup_version_as_of`.

    The bin in which a key's last period starts, `last_page`, also covers all later dates.
    """
    last_bin = F.max(shiftright("from_day", _PAGE_LEVEL)).over(
        Window.partitionBy(*key_cols)
    )
    bins_expr = f"sequence(shiftright(from_day, {_PAGE_LEVEL}), least(shiftright(until_day - 1, {_PAGE_LEVEL}), last_page))"
    return periods_df.withColumn("last_page", last_bin).selectExpr(
        "*", f"explode({bins_expr}) AS page"
    )


def lookup_version_as_of(
    df: DataFrame,
    index_df: DataFrame,
    on: Mapping[str, str],
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the id of the version effective on `date_col`, or null if there is none.

    `on` maps join keys in `df` to those in `index_df`, the output of `index_periods`. Each row is
    compared with at most 64 periods, regardless of the length of its key's history.
    """
    last_bins_df = (
        single_partition_if_tiny(index_df).select(*on.values(), "last_page").distinct()
    )
    facts_df = lookup_join(
        df, materialise_if_large(last_bins_df), on, {"_last_page": "last_page"}, "left"
    )
    epoch_day = f"unix_date(fact.`{date_col}`)"
    join_conditions = [
        *(
            f"fact.`{fact_key}` = period.`{period_key}`"
            for fact_key, period_key in on.items()
        ),
        f"least(shiftright({epoch_day}, {_PAGE_LEVEL}), fact._last_page) = period.page",
        f"period.from_day <= {epoch_day} AND {epoch_day} < period.until_day",
    ]
    periods_df = broadcast_if_small(index_df).alias("period")
    joined_df = facts_df.alias("fact").join(
        periods_df, expr(" AND ".join(join_conditions)), "left"
    )
    return joined_df.selectExpr(
        "fact.* EXCEPT (_last_page)", f"period.id AS `{output_col}`"
    )


def audit_histories(versions_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Return one row per key with counts of SCD2 integrity violations and an overall `is_sound` flag."""
    key_cols = config.key
    is_current = col("is_current").eqNullSafe(True)
    checks = {
        "versions": lit(True),
        "current_versions": is_current,
        "flag_mismatches": is_current != is_open(),
        "bad_dates": expr("(start_ts <= end_ts) IS NOT TRUE"),
        "empty_versions": expr("start_ts = end_ts"),
    }
    count_exprs = (
        count_if(condition).alias(name) for name, condition in checks.items()
    )
    content_counts_df = versions_df.groupBy(*config.content).agg(*count_exprs)
    metrics_df = content_counts_df.withColumn(
        "repeated_versions", col("versions") - 1
    ).unionByName(
        _find_overlaps_and_gaps(versions_df, key_cols), allowMissingColumns=True
    )
    metric_cols = [*checks, "overlapping_pairs", "gap_days", "repeated_versions"]
    totals_df = metrics_df.groupBy(*key_cols).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    )
    violations_expr = (
        "flag_mismatches + bad_dates + overlapping_pairs + gap_days + repeated_versions"
    )
    return totals_df.withColumn(
        "is_sound", expr(f"current_versions = 1 AND {violations_expr} = 0")
    )


def _find_overlaps_and_gaps(
    versions_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """For each boundary date, count the newly overlapping version pairs and the gap days that follow."""
    events_df = versions_df.filter("start_ts <= end_ts").selectExpr(
        *key_cols,
        "stack(2, start_ts, true, end_ts, false) AS (day, is_start)",
        "start_ts < end_ts AS covers_days",
    )
    daily_counts_df = events_df.groupBy(*key_cols, "day").agg(
        expr("count_if(covers_days AND is_start) AS starting"),
        expr("count_if(covers_days AND NOT is_start) AS ending"),
    )
    window = Window.partitionBy(*key_cols).orderBy("day")
    active_counts_df = daily_counts_df.withColumns(
        {
            "in_force": F.sum(expr("starting - ending")).over(window),
            "next_day": lead("day").over(window),
        }
    )
    return active_counts_df.selectExpr(
        *key_cols,
        "starting * (in_force - starting) + starting * (starting - 1) div 2 AS overlapping_pairs",
        "if(in_force = 0, datediff(next_day, day), 0) AS gap_days",
    )
