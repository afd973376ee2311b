"""Strict conversions from raw strings to typed values.

Spark's built-in casts are too lenient for an audit trail: they parse `1.5d` as a number, `2022` as a
date and `1e400` as infinity. Each conversion here validates both format and range. It returns
null if either check fails and never raises, regardless of ANSI mode.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    instr,
    lit,
    make_dt_interval,
    octet_length,
    replace,
    rtrim,
    substring,
    substring_index,
    when,
)

from tillhouse.functions.money import is_finite
from tillhouse.schemas import TIME_OF_DAY

# Accepted input formats. In Java regexes, \s and \d match ASCII only.
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
DOUBLE_PATTERN = r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf))\s*+\z"
DATE_PATTERN = r"\A\s*+(?:\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)\s*+\z"
TIME_PATTERN = r"\A\s*+\d\d?:\d\d(?::\d\d(?:\.\d++)?)?\s*+(?i:[ap]m\s*+)?\z"

# SQLSTATE codes for failed conversions.
MALFORMED_NUMBER = "22P02"
NUMBER_OUT_OF_RANGE = "22003"
MALFORMED_DATETIME = "22007"
DATETIME_OUT_OF_RANGE = "22008"

_SIMPLE_DECIMAL_PATTERN = r"\A-?\d{1,30}+(?:\.\d{1,30}+)?+\z"
_ZERO_OR_NON_FINITE_PATTERN = (
    r"\A\s*+[+-]?(?:(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf))\s*+\z"
)
_TIME_IN_RANGE_PATTERN = (
    r"\A\s*+(?:(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
    r"|(?:0?\d|1[0-2]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?\s*+(?i:[ap]m)"
    r"|24:00(?::00(?:\.(?:0++|0{6}[0-4]\d*+))?)?)\s*+\z"
)
_WHITESPACE = " \t\n\v\f\r"


def cut_text(text: Column, length: int, trim: bool = False) -> Column:
    """Truncate to `length` code points, then strip trailing spaces if `trim` is set."""
    truncated = when(octet_length(text) > length, substring(text, 1, length)).otherwise(
        text
    )
    return rtrim(truncated) if trim else truncated


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity. Return null on overflow or underflow to zero."""
    value = text.try_cast("double")
    return (
        when(text.rlike(_SIMPLE_DECIMAL_PATTERN), value)
        .when(
            text.rlike(_ZERO_OR_NON_FINITE_PATTERN), coalesce(value, lit(float("nan")))
        )
        .when(text.rlike(DOUBLE_PATTERN) & (value != 0) & is_finite(value), value)
    )


def to_date(text: Column) -> Column:
    """Parse a valid date in the years 1 to 9999, formatted as YYYY-M-D or M/D/YYYY."""
    trimmed = btrim(text, lit(_WHITESPACE))
    month_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    iso_date = when(
        text.contains("/"), concat_ws("-", substring_index(trimmed, "/", -1), month_day)
    )
    has_valid_format = text.rlike(DATE_PATTERN) & ~text.contains("0000")
    return when(has_valid_format, iso_date.otherwise(text).try_cast("date"))


def to_time(text: Column) -> Column:
    """Parse `H:MM[:SS[.f]]` with an optional AM or PM as time since midnight, with microsecond precision.

    The result is an interval, because 24:00, the end of the day, is a valid time of sale.
    """
    hour = substring_index(text, ":", 1).try_cast("int")
    minute = substring(text, instr(text, ":") + 1, 2).try_cast("int")
    has_seconds = substring_index(text, ":", 2) != text
    seconds_text = btrim(substring_index(text, ":", -1), lit(f"{_WHITESPACE}AaPpMm"))
    hour_24 = (
        when(text.contains("P") | text.contains("p"), hour % 12 + 12)
        .when(text.contains("A") | text.contains("a"), hour % 12)
        .otherwise(hour)
    )
    seconds = when(has_seconds, seconds_text.try_cast("decimal(9,6)")).otherwise(0)
    elapsed = make_dt_interval(lit(0), hour_24, minute, seconds)
    return when(text.rlike(_TIME_IN_RANGE_PATTERN), elapsed.cast(TIME_OF_DAY))


@dataclass(frozen=True)
class FieldType:
    """A field's conversion function and the metadata used to report conversion errors."""

    name: str
    convert: Callable[[Column], Column]
    shape: str | None = None
    malformed_state: str | None = None
    out_of_range_state: str | None = None
    hint: str | None = None
    length: int | None = None

    def failure_state(self, text: Column) -> Column:
        """Return the SQLSTATE for a non-null string that failed conversion."""
        return when(text.rlike(self.shape), self.out_of_range_state).otherwise(
            self.malformed_state
        )


def text_type(length: int, trim: bool = False) -> FieldType:
    """Return a text field type that silently truncates to `length`, so conversion never fails."""
    return FieldType("text", partial(cut_text, length=length, trim=trim), length=length)


INTEGER = FieldType(
    "whole number",
    to_integer,
    INTEGER_PATTERN,
    MALFORMED_NUMBER,
    NUMBER_OUT_OF_RANGE,
    "Write a whole number between -2147483648 and 2147483647, without a decimal point.",
)
DOUBLE = FieldType(
    "number",
    to_double,
    DOUBLE_PATTERN,
    MALFORMED_NUMBER,
    NUMBER_OUT_OF_RANGE,
    "Write a number with a decimal point and without units or separators, like 12.5.",
)
DATE = FieldType(
    "date",
    to_date,
    DATE_PATTERN,
    MALFORMED_DATETIME,
    DATETIME_OUT_OF_RANGE,
    "Write a real day as YYYY-M-D or, month first, as M/D/YYYY.",
)
TIME = FieldType(
    "time",
    to_time,
    TIME_PATTERN,
    MALFORMED_DATETIME,
    DATETIME_OUT_OF_RANGE,
    "Write a time up to 24:00, like 13:08, 13:08:59 or 1:08 PM.",
)
