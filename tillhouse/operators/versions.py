"""Merge a change feed into Type 2 slowly changing dimensions (SCD2).

A dimension has one row per version: a surrogate `id`, a natural key, its values, and `start_ts`,
`end_ts` and `is_current`. Results are equivalent to applying the feed row by row, regardless of
how many changes a key has, but no step processes all rows of a key in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.operators.keys import get_first_occurrences
from tillhouse.operators.ordering import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.schemas import OPEN_END_DATE


@dataclass(frozen=True)
class Scd2Config:
    """Columns shared by a dimension and its feed. Incoming keys and values must not be null.

    `arrival` orders the feed by effective date, then row number. Several dimensions can be
    stacked and merged in a single pass, with the `within` columns as the discriminator.
    """

    natural_key: Sequence[str]
    values: Sequence[str]
    arrival: tuple[str, str]
    within: Sequence[str] = ()

    @property
    def key(self) -> list[str]:
        return [*self.within, *self.natural_key]

    @property
    def content(self) -> list[str]:
        return [*self.key, *self.values]


def is_open() -> Column:
    """Return a null-safe condition that is true for open-ended versions."""
    return col("end_ts").eqNullSafe(lit(OPEN_END_DATE))


def build_new_versions(
    existing: DataFrame, updates: DataFrame, config: Scd2Config, reopen: bool = False
) -> DataFrame:
    """Return the versions that `updates` add to `existing`, each with its update's arrival columns.

    Values matching any earlier version of the key are not a change, so A, B, A leaves B current. With
    `reopen`, only open versions are compared, so A, B, A creates a second version of A. The
    `closed_by` column holds the arrival of the key's next change.
    """
    updates = single_partition_if_tiny(updates)
    changes = (
        _get_changes_from_current(existing, updates, config)
        if reopen
        else _get_unseen_updates(existing, updates, config)
    )
    latest_first = [desc(name) for name in config.arrival]
    next_change = {"closed_by": RunningAggregate(F.min, struct(*config.arrival))}
    with_next_change = add_running_aggregates(
        changes, config.key, latest_first, next_change
    )
    effective_date_col = config.arrival[0]
    return add_row_numbers(
        with_next_change, config.arrival, "id", config.within, existing
    ).withColumns(
        {
            "start_ts": col(effective_date_col),
            "end_ts": coalesce(f"closed_by.{effective_date_col}", lit(OPEN_END_DATE)),
            "is_current": isnull("closed_by"),
        }
    )


def merge_versions(
    existing: DataFrame, new_versions: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the full dimension, closing each key's open versions at the start of its first new version."""
    first_changes = (
        single_partition_if_tiny(new_versions)
        .groupBy(*config.key)
        .agg(F.min("start_ts").alias("_changed_on"))
    )
    should_close = is_open() & col("_changed_on").isNotNull()
    updated = existing.join(
        broadcast_if_small(materialise_if_large(first_changes)), config.key, "left"
    ).withColumns(
        {
            "end_ts": when(should_close, col("_changed_on")).otherwise(col("end_ts")),
            "is_current": when(should_close, False).otherwise(col("is_current")),
        }
    )
    return updated.select(*existing.columns).unionByName(
        new_versions.select(*existing.columns)
    )


def add_merge_actions(
    existing: DataFrame, new_versions: DataFrame, updates: DataFrame, config: Scd2Config
) -> DataFrame:
    """Annotate each update with its resolved `version_id` and the merge `action` it caused on arrival.

    `new_versions` comes from `build_new_versions` without `reopen`. An update that created a version is
    'new_key' or 'changed'; any other is 'unchanged' if its version was open, otherwise 'expired_match'.
    """
    existing = single_partition_if_tiny(existing)
    new_versions = single_partition_if_tiny(new_versions)
    arrival = struct(*config.arrival)
    existing_lookup = existing.groupBy(*config.content).agg(
        F.min("id").alias("version_id"), bool_or(is_open()).alias("_opened")
    )
    new_lookup = new_versions.select(
        *config.content,
        expr("id AS version_id"),
        expr("true AS _opened"),
        arrival.alias("_added_by"),
        "closed_by",
    )
    versions = new_lookup.unionByName(existing_lookup, allowMissingColumns=True)
    key_summaries = versions.groupBy(*config.key).agg(
        F.min("_added_by").alias("_first_change"),
        bool_or(isnull("_added_by")).alias("_was_known"),
    )
    resolved = updates.join(broadcast_if_small(versions), config.content)
    resolved = resolved.join(
        broadcast_if_small(materialise_if_large(key_summaries)), config.key
    )
    closed_by = when(isnull("_added_by"), col("_first_change")).otherwise(
        col("closed_by")
    )
    action = (
        when((arrival == col("_first_change")) & ~col("_was_known"), "new_key")
        .when(arrival == col("_added_by"), "changed")
        .when(
            col("_opened") & (closed_by.isNull() | (arrival < closed_by)), "unchanged"
        )
        .otherwise("expired_match")
    )
    return resolved.select(*updates.columns, action.alias("action"), "version_id")


def rebuild_validity_ranges(
    versions: DataFrame, config: Scd2Config, default_start: date
) -> DataFrame:
    """End each version at the start of the key's next version, removing overlaps and gaps.

    A start that is null or on or after OPEN_END_DATE is replaced by the latest start or end before that date
    among the key's older versions (by id), falling back to `default_start`. Ties on start are broken by stored
    end, then id. Each key's last version is open and current. Rows with a null key are left unchanged.
    """
    has_key = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in config.key))
    start, end = (
        when(col(name) < OPEN_END_DATE, col(name)) for name in ("start_ts", "end_ts")
    )
    latest_prior_date = {"_reached": RunningAggregate(F.max, greatest(start, end))}
    with_start = add_running_aggregates(
        versions.filter(has_key), config.key, ["id"], latest_prior_date
    )
    with_start = with_start.withColumn(
        "start_ts", coalesce(start, "_reached", lit(default_start))
    ).drop("_reached")
    latest_first = [desc("start_ts"), desc_nulls_first("end_ts"), desc("id")]
    with_next_start = add_running_aggregates(
        with_start,
        config.key,
        latest_first,
        {"_next_start": RunningAggregate(F.min, col("start_ts"))},
    )
    validity = {
        "end_ts": coalesce("_next_start", lit(OPEN_END_DATE)),
        "is_current": isnull("_next_start"),
    }
    return (
        with_next_start.withColumns(validity)
        .drop("_next_start")
        .unionByName(versions.filter(~has_key))
    )


def _get_unseen_updates(
    existing: DataFrame, updates: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the first update for each combination of key and values not found in `existing`."""
    existing_content = (
        single_partition_if_tiny(existing).select(*config.content).distinct()
    )
    first_updates = get_first_occurrences(updates, config.content, config.arrival)
    return first_updates.join(
        broadcast_if_small(existing_content), config.content, "left_anti"
    )


def _get_changes_from_current(
    existing: DataFrame, updates: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the updates that match no open version when they arrive.

    A key with a corrupt history may start with several open versions. After the first update that
    matches none of them, the only open version is always that of the previous update.
    """
    open_versions = (
        single_partition_if_tiny(existing)
        .filter(is_open())
        .selectExpr(*config.content, "true AS _is_stored")
    )
    distinct_updates = updates.select(*config.content, *config.arrival).distinct()
    flagged = distinct_updates.join(
        broadcast_if_small(materialise_if_large(open_versions.distinct())),
        config.content,
        "left",
    )
    is_unmatched = isnull("_is_stored")
    history_aggregates = {
        "_previous": RunningAggregate(F.max, struct(*config.arrival, *config.values)),
        "_departed": RunningAggregate(F.max, is_unmatched),
    }
    differs_from_previous = expr(
        " OR ".join(f"`{name}` != _previous.`{name}`" for name in config.values)
    )
    is_change = when(col("_departed"), differs_from_previous).otherwise(is_unmatched)
    with_history = add_running_aggregates(
        flagged, config.key, config.arrival, history_aggregates
    )
    return with_history.filter(is_change).select(*config.content, *config.arrival)
