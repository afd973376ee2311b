"""Type conversion and validation for all-string tables, with an error reason for every rejected row.

A row is *complete* if all of its fields are non-null and convert successfully. It is *valid* if it is
the first complete row for its key. Every other row reports one error, in order of precedence: the
first failed conversion in column order, the first null in column order, or a duplicate key.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tillhouse.functions.conversions import FieldType
from tillhouse.operators.joins import skew_aware_join, get_anti_join_keys
from tillhouse.operators.keys import deduplicate_keep_first
from tillhouse.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    input_bytes,
    materialise_if_large,
    repartition_for_parallelism,
)
from tillhouse.session import built_once

# SQLSTATE codes for constraint violations.
NOT_NULL_VIOLATION = "23502"
UNIQUE_VIOLATION = "23505"

# Columns recorded for each rejected row, in addition to its arrival order columns.
ERROR_COLUMNS = ("raw_key", "sql_state", "column_name", "faulty_text")

# If the existing table exceeds this multiple of the batch size, filter it to the batch's keys before joining.
_LARGE_HISTORY_RATIO = 4


@dataclass(frozen=True, eq=False)
class ValidationRules:
    """A table's field types in column order, its unique key, and the columns that define arrival order.

    The last `arrival` column must uniquely identify a row.
    """

    fields: Mapping[str, FieldType]
    key: str
    arrival: Sequence[str]

    @property
    def row_id(self) -> str:
        return self.arrival[-1]

    @property
    def fallible_types(self) -> dict[FieldType, list[str]]:
        """Field names grouped by type, for the types whose conversion can fail."""
        fields_by_type = defaultdict(list)
        for name, field_type in self.fields.items():
            if field_type.shape:
                fields_by_type[field_type].append(name)
        return fields_by_type

    def converted(self, name: str) -> Column:
        return self.fields[name].convert(col(name))


def convert_rows(raw_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Convert all fields to their types and add `is_complete` and ERROR_COLUMNS (null for complete rows)."""
    df = repartition_for_parallelism(raw_df, rules.row_id)
    for projection in _build_conversion_steps(rules):
        df = df.select(*projection)
    return df


def get_valid_rows(
    raw_df: DataFrame,
    rules: ValidationRules,
    fields: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return valid rows whose key is not in `existing_df`. All fields are validated; only `fields` are selected."""
    complete_df = (
        convert_rows(raw_df, rules)
        .filter("is_complete")
        .select(rules.key, *rules.arrival, *fields)
    )
    valid_df = deduplicate_keep_first(complete_df, [rules.key], rules.arrival)
    return (
        valid_df
        if existing_df is None
        else valid_df.join(
            _get_existing_keys(raw_df, rules, existing_df), rules.key, "left_anti"
        )
    )


def validate_and_deduplicate(
    raw_df: DataFrame,
    rules: ValidationRules,
    fields: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the first complete row per key, with its occurrence count in `copies`, and all incomplete rows.

    Both come from a single conversion pass. Valid rows have a null `sql_state`.
    """
    incomplete_row_id = when(~col("is_complete"), col(rules.row_id)).alias("_own_group")
    typed_df = convert_rows(raw_df, rules).select(
        rules.key, incomplete_row_id, *rules.arrival, *fields, *ERROR_COLUMNS
    )
    if (
        existing_df is not None
        and not fits_broadcast(existing_df)
        and input_bytes(existing_df) <= _LARGE_HISTORY_RATIO * input_bytes(raw_df)
    ):
        return _deduplicate_with_existing_keys(typed_df, rules, existing_df)
    deduped_df = deduplicate_keep_first(
        typed_df, [rules.key, "_own_group"], rules.arrival, copies=count("*")
    ).drop("_own_group")
    if existing_df is None:
        return deduped_df
    is_conflict = expr(f"sql_state IS NULL AND `{rules.key}` = _taken")
    joined_df = deduped_df.join(
        _get_existing_keys(raw_df, rules, existing_df).toDF("_taken"),
        is_conflict,
        "left",
    )
    return joined_df.withColumn(
        "sql_state", expr(f"nvl2(_taken, '{UNIQUE_VIOLATION}', sql_state)")
    ).drop("_taken")


def get_rejected_rows(
    raw_df: DataFrame,
    valid_df: DataFrame,
    invalid_df: DataFrame,
    rules: ValidationRules,
) -> DataFrame:
    """Return all rejected rows with ERROR_COLUMNS, given the valid and invalid output of `validate_and_deduplicate`.

    The duplicate search is limited to keys that repeat in the batch or already exist, which are usually few.
    If most rows are rejected, as when a batch is reloaded, the valid rows are removed with an anti join instead.
    """
    is_conflict = col("sql_state") == UNIQUE_VIOLATION
    incomplete_df = invalid_df.filter(~is_conflict)
    keyed_df = raw_df.select(
        *rules.arrival, rules.key, rules.converted(rules.key).alias("_key")
    )
    if input_bytes(invalid_df) > input_bytes(valid_df):
        valid_ids_df = valid_df.select(rules.key, rules.row_id).toDF(
            "_key", rules.row_id
        )
        rejected_df = keyed_df.join(
            broadcast_if_small(valid_ids_df), valid_ids_df.columns, "left_anti"
        )
    else:
        batch_conflicts_df = valid_df.filter("copies > 1").select(
            rules.key, "copies", rules.row_id
        )
        history_conflicts_df = (
            invalid_df.filter(is_conflict)
            .select(rules.key, "copies", lit(None))
            .distinct()
        )
        conflict_keys_df = materialise_if_large(
            batch_conflicts_df.union(history_conflicts_df).toDF(
                "_key", "_copies", "_winner"
            )
        )
        candidates_df = skew_aware_join(keyed_df, conflict_keys_df, ["_key"], "_copies")
        rejected_df = candidates_df.filter(f"`{rules.row_id}` IS DISTINCT FROM _winner")
    duplicates_df = rejected_df.join(
        broadcast_if_small(materialise_if_large(incomplete_df.select(rules.row_id))),
        rules.row_id,
        "left_anti",
    )
    raw_key = col(rules.key)
    duplicate_errors_df = duplicates_df.select(
        *rules.arrival, raw_key, lit(UNIQUE_VIOLATION), lit(rules.key), raw_key
    )
    return incomplete_df.select(*rules.arrival, *ERROR_COLUMNS).union(
        duplicate_errors_df
    )


def explain_faults(rejected_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add human-readable message, detail, hint and context columns to help correct rejected rows."""
    return rejected_df.withColumns(_error_detail_columns(rules))


def _deduplicate_with_existing_keys(
    df: DataFrame, rules: ValidationRules, existing_df: DataFrame
) -> DataFrame:
    """Deduplicate and flag conflicts with a large set of existing keys, using a union to avoid a second shuffle."""
    group_cols = [rules.key, "_own_group"]
    packed_df = df.select(
        *group_cols, struct(*df.drop(*group_cols).columns).alias("_row")
    )
    combined_df = packed_df.unionByName(
        existing_df.select(rules.key), allowMissingColumns=True
    )
    aggregates = (
        F.min("_row").alias("_row"),
        count("_row").alias("copies"),
        bool_or(isnull("_row")).alias("_taken"),
    )
    deduped_df = (
        combined_df.groupBy(*group_cols)
        .agg(*aggregates)
        .filter("copies > 0")
        .select(rules.key, "_row.*", "copies", "_taken")
    )
    sql_state = coalesce("sql_state", when(col("_taken"), UNIQUE_VIOLATION))
    return deduped_df.withColumn("sql_state", sql_state).drop("_taken")


def _get_existing_keys(
    raw_df: DataFrame, rules: ValidationRules, existing_df: DataFrame
) -> DataFrame:
    return get_anti_join_keys(
        raw_df.withColumn(rules.key, rules.converted(rules.key)), existing_df, rules.key
    )


@built_once
def _build_conversion_steps(rules: ValidationRules) -> list[list[Column]]:
    """Build the projections that convert raw strings to typed fields and report the first error and its SQLSTATE."""
    arrival_cols = [col(name) for name in rules.arrival]
    fields = [col(name) for name in rules.fields]
    conversions, typed_cols = _build_field_conversions(rules)
    error_field = col("column_name")
    error_value = col("faulty_text")
    sql_state = when(error_field.isNull(), None).when(
        error_value.isNull(), NOT_NULL_VIOLATION
    )
    for field_type, names in rules.fallible_types.items():
        sql_state = sql_state.when(
            error_field.isin(names), field_type.failure_state(error_value)
        )
    # The generator blocks predicate pushdown, which would otherwise convert every row twice.
    is_complete = explode(array(error_field.isNull())).alias("is_complete")
    raw_key = col(f"_raw_{rules.key}")
    error_cols = [
        when(error_field.isNotNull(), raw_key).alias("raw_key"),
        sql_state.alias("sql_state"),
        error_field,
        error_value,
    ]
    return [
        [
            *arrival_cols,
            *conversions,
            *(col(name).alias(f"_raw_{name}") for name in rules.fields),
        ],
        [
            *arrival_cols,
            *(typed_cols[name].alias(name) for name in rules.fields),
            raw_key,
            *_first_error_columns(rules, typed_cols),
        ],
        [*arrival_cols, *fields, is_complete, *error_cols],
    ]


def _build_field_conversions(
    rules: ValidationRules,
) -> tuple[list[Column], dict[str, Column]]:
    """Return the conversion expressions and a mapping from each field name to its converted value.

    Fields of the same type share a lambda. With one expression per field, codegen produces a method
    too large for the JVM to JIT-compile, which runs four times slower.
    """
    conversions, typed_cols = [], {}
    for field_type, names in rules.fallible_types.items():
        if len(names) > 1:
            array_col = f"_like_{names[0]}"
            conversions.append(
                transform(array(*names), field_type.convert).alias(array_col)
            )
            typed_cols.update(
                {name: col(array_col)[index] for index, name in enumerate(names)}
            )
    for name in rules.fields:
        if name not in typed_cols:
            conversions.append(rules.converted(name).alias(name))
            typed_cols[name] = col(name)
    return conversions, typed_cols


def _first_error_columns(
    rules: ValidationRules, typed_cols: Mapping[str, Column]
) -> list[Column]:
    """Return the `column_name` of a row's first error and its raw value as `faulty_text` (null if missing)."""
    raw_cols = {name: col(f"_raw_{name}") for name in rules.fields}
    error_field = error_value = when(lit(False), "")
    for name, field_type in rules.fields.items():
        if field_type.shape:
            conversion_failed = typed_cols[name].isNull() & raw_cols[name].isNotNull()
            error_field = error_field.when(conversion_failed, name)
            error_value = error_value.when(conversion_failed, raw_cols[name])
    for name in rules.fields:
        error_field = error_field.when(raw_cols[name].isNull(), name)
    return [error_field.alias("column_name"), error_value.alias("faulty_text")]


@built_once
def _error_detail_columns(rules: ValidationRules) -> dict[str, Column]:
    sql_state = col("sql_state")
    error_field = col("column_name")
    is_missing = sql_state == NOT_NULL_VIOLATION
    is_duplicate = sql_state == UNIQUE_VIOLATION
    reason = when(is_missing, "is missing").when(is_duplicate, "is already taken")
    hint = when(is_missing, "Every field is required.").when(
        is_duplicate, "The first valid row with a key is kept."
    )
    for field_type, names in rules.fallible_types.items():
        conversion_error = when(
            sql_state == field_type.malformed_state, f"is not a {field_type.name}"
        ).otherwise("is out of range")
        reason = reason.when(error_field.isin(names), conversion_error)
        hint = hint.when(error_field.isin(names), field_type.hint)
    context_parts = (
        concat(lit(f"{name} "), col(name).cast("string")) for name in rules.arrival
    )
    return {
        "message": concat_ws(" ", error_field, reason),
        "detail": concat(lit('The value is "'), "faulty_text", lit('".')),
        "hint": hint,
        "context": concat_ws(", ", *context_parts),
    }
