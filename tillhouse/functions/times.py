"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` use the session time zone, so their results
shift around daylight saving transitions. These expressions use intervals, which are unaffected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    expr,
    extract,
    hour,
    lit,
    lpad,
    month,
    when,
    year,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine `day` and `time_of_day` into a timestamp; 24:00 rolls over to the start of the next day."""
    return day.cast("timestamp_ntz") + time_of_day


def date_key(moment: Column) -> Column:
    """Return the yyyymmdd integer key for a date or timestamp."""
    return year(moment) * 10_000 + month(moment) * 100 + dayofmonth(moment)


def epoch_seconds(moment: Column) -> Column:
    """Return seconds since the Unix epoch, rounded half away from zero."""
    elapsed = moment - expr(_EPOCH)
    half_second = expr("INTERVAL '0.5' SECOND")
    return (
        when(moment >= expr(_EPOCH), elapsed + half_second)
        .otherwise(elapsed - half_second)
        .cast("bigint")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + seconds.cast("interval second")


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return combine_date_time(moment.cast("date"), hour(moment).cast("interval hour"))


def format_time(time_of_day: Column) -> Column:
    """A time since midnight as HH:MM:SS.ffffff, from 00:00:00.000000 to 24:00:00.000000."""
    hours = time_of_day.cast("interval hour").cast("int")
    minutes = extract(lit("MINUTE"), time_of_day)
    seconds = extract(lit("SECOND"), time_of_day)
    part_widths = ((hours, 2), (minutes, 2), (seconds, 9))
    return concat_ws(
        ":", *(lpad(part.cast("string"), width, "0") for part, width in part_widths)
    )
