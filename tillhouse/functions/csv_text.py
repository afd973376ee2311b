"""Parse CSV text into records and fields.

Outside quotes, commas delimit fields and LF or CRLF terminates records. A double quote opens or closes
quoting anywhere in a field; inside quotes, a doubled quote is an escaped quote. Spark's CSV reader can't
apply these rules: it skips blank lines, ends records at a lone CR and accepts unclosed quotes, all
of which would let a malformed file pass validation.

All regex quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'"[^"]*+"'
_FIELD = rf'(?:[^",\n]++|{_QUOTED})*+'
_RECORD = rf'(?:[^"\n]++|{_QUOTED})*+'
_RECORD_END = r"(?:\n|\z)"


def split_records(text: Column, field_count: int) -> Column:
    """Split text into an array of the header, the valid records and any remainder from the first malformed record on.

    Each element keeps its line terminator. Only the last element can be malformed.
    """
    pattern = rf"\A{_RECORD}{_RECORD_END}|{_valid_record_pattern(field_count)}|(?s:.++)"
    return regexp_extract_all(text, lit(pattern), 0)


def is_valid_record(text: Column, field_count: int) -> Column:
    """Check whether the text is exactly one record with `field_count` fields."""
    return text.rlike(rf"\A{_valid_record_pattern(field_count)}\z")


def ends_inside_quotes(text: Column) -> Column:
    return _count_occurrences(text, '"') % 2 == 1


def count_fields(text: Column) -> Column:
    """Count the fields in the first record of the text."""
    first_record = regexp_extract(text, rf"\A{_RECORD}", 0)
    return length(regexp_replace(first_record, rf'{_QUOTED}|[^",]++', "")) + 1


def split_fields(record: Column) -> Column:
    """Split a record into fields. Empty fields become null unless they are quoted."""
    terminator_length = (
        when(record.endswith("\r\n"), 2).when(record.endswith("\n"), 1).otherwise(0)
    )
    content = left(record, length(record) - terminator_length)
    quote_aware_fields = regexp_extract_all(
        concat(content, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(content, ",")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    # An escaped quote ("") matches as two adjacent quoted sections; the lookahead preserves one quote.
    unquoted = regexp_replace(field, r'"([^"]*+)"(?=("?))', "$1$2")
    return when(field.contains('"'), unquoted).when(field != "", field)


def _valid_record_pattern(field_count: int) -> str:
    return rf"(?:{_FIELD},){{{field_count - 1}}}+{_FIELD}{_RECORD_END}"


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
