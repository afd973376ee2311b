"""Write web pages to WARC archives, and read archives back with segmented records reassembled.

All I/O uses Spark's built-in file sources, so any file system works and failed tasks leave no partial
output. A record's segments may be spread across files in any order. On read, only segments are shuffled.
"""

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import datetime
from functools import partial
from itertools import repeat
from urllib.parse import quote
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    struct,
    to_json,
)

from tillhouse.llm import warc_format
from tillhouse.llm.frames import to_utf8_bytes, working_space
from tillhouse.llm.tasks import flat_map
from tillhouse.llm.warc_format import MalformedRecordError, get_int_header
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import pin

_RECORD_SCHEMA = "headers map<string, string>, payload binary, payload_digest string, fault string, path string"
_SEGMENT_SCHEMA = "origin string, number long, total long, headers map<string, string>, block binary, path string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")
_BASE32_SHA1 = re.compile("SHA1:([A-Z2-7]{32})")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to gzipped archives in the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id becomes a
    response and the rest become revisits of it. Responses use chunked encoding and are split into continuation
    records beyond `segment_bytes`. Each file holds at most `file_bytes` of blocks. `captured_at` is in UTC.

    Null html becomes an empty payload. The header for a null id or url is omitted, and null ids sort first.
    Ties on id are broken by a hash of the url; rows that match on all three columns produce identical records.
    Spaces and control characters in a url are percent-encoded. Other columns are ignored.
    """
    hashed = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    captures = hashed.withColumn(
        "name", F.md5(to_json(struct("page_id", "url", "sha1")))
    )
    render = partial(
        _render_record,
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    with working_space(pages.sparkSession):
        by_digest = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
            "sha1"
        )
        original = F.max(struct("page_id", "name"))["name"].alias("original")
        duplicate_digests = pin(
            by_digest.agg(original, count("*").alias("uses")).filter("uses > 1")
        )
        joined = skew_aware_join(captures, duplicate_digests, ["sha1"], "uses", "left")
        records = flat_map(
            joined.select(*captures.columns, "original"), render, "record binary"
        )
        # The text sink writes bytes without validation, and its line separator serves as the record terminator.
        writer = records.select(col("record").cast("string")).write.option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer = writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1))
        writer.text(path, compression="gzip", lineSep=warc_format.RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path` as one row per record, reassembling segmented records.

    The columns are `record_id`, `record_type`, `url`, `page_id`, `refers_to` (a record id), `headers`, `payload`
    (without HTTP headers or chunked framing; null for revisits), the computed `payload_digest`, `fault` and `path`.

    Corrupt input does not fail the job. A record with a missing segment, conflicting segments with the same number,
    a wrong total length, bad framing or a digest mismatch has `fault` set and a null payload, as does each segment
    without an origin id. A truncated archive yields its valid records, then one row with a fault. Each file and
    each reassembled record must fit in task memory and stay under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # Deduplicate segments first, so a group never holds more than one record.
    segment = expr(
        "min(struct(number, path, total, block, map_entries(headers) AS headers)) AS segment"
    )
    conflicts = expr(
        "min(xxhash64(total, block)) != max(xxhash64(total, block)) AS conflicts"
    )
    groups = (
        flat_map(files, _parse_segments, _SEGMENT_SCHEMA)
        .groupBy("origin", "number")
        .agg(segment, count("*").alias("copies"), conflicts)
        .groupBy("origin")
        .agg(collect_list("segment"), F.min("copies"), bool_or("conflicts"))
    )
    records = flat_map(files, _parse_unsegmented_records, _RECORD_SCHEMA).union(
        flat_map(groups.drop("origin"), _reassemble_segments, _RECORD_SCHEMA)
    )
    return records.selectExpr(
        "coalesce(headers['warc-segment-origin-id'], headers['warc-record-id']) AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['page-id'] AS long) AS page_id",
        "headers['warc-refers-to'] AS refers_to",
        "*",
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return each record's page_id, record_type and fault, with the size and digest of its full payload.

    A revisit takes its size and digest from the referenced record, whose page_id is returned as `refers_to`.
    Size and digest are null if that record is missing or corrupt.
    """
    payload_size = length("payload").cast("long").alias("payload_bytes")
    metadata = pin(
        records.select(
            "record_id",
            "record_type",
            "page_id",
            "refers_to",
            payload_size,
            "payload_digest",
            "fault",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = metadata.filter(is_revisit)
    non_revisits = metadata.filter(~is_revisit)
    ref_counts = revisits.groupBy(col("refers_to").alias("record_id")).agg(
        count("*").alias("uses")
    )
    original = F.max(
        struct("payload_bytes", "payload_digest", col("page_id").alias("refers_to"))
    ).alias("original")
    originals = pin(
        non_revisits.groupBy("record_id").agg(original).join(ref_counts, "record_id")
    )
    revisit_refs = revisits.select(
        "page_id", "record_type", "fault", col("refers_to").alias("record_id")
    )
    resolved = skew_aware_join(
        revisit_refs, originals, ["record_id"], "uses", "left"
    ).select("*", "original.*")
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
    return resolved.select(*columns).union(
        non_revisits.withColumn("refers_to", lit(None)).select(*columns)
    )


def _render_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    name: str,
    original: str | None,
    date: str,
    segment_bytes: int,
    chunk_bytes: int,
) -> Iterator[tuple[bytes]]:
    is_revisit = original not in (None, name)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(sha1)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        warc_format.HTTP_RESPONSE_HEADERS
        if is_revisit
        else warc_format.build_chunked_response(payload, chunk_bytes)
    )
    return zip(warc_format.format_segments(headers, block, segment_bytes))


def _format_record_id(md5: str) -> str:
    return f"<{UUID(md5, version=3).urn}>"


def _parse_unsegmented_records(path: str, content: bytes) -> Iterator[tuple]:
    try:
        for headers, block in warc_format.parse_archive(content):
            if "warc-segment-number" not in headers:
                yield headers, *_extract_payload(headers, block), path
            elif not _get_origin_id(headers):
                yield headers, None, None, "missing_origin", path
    except MalformedRecordError as error:
        yield {}, None, None, str(error), path


def _parse_segments(path: str, content: bytes) -> Iterator[tuple]:
    """Yield an archive's segments up to the first parse error, which `_parse_unsegmented_records` reports."""
    with suppress(MalformedRecordError):
        for headers, block in warc_format.parse_archive(content):
            if "warc-segment-number" in headers and (
                origin_id := _get_origin_id(headers)
            ):
                number = get_int_header(headers, "warc-segment-number") or 0
                yield origin_id, number, get_int_header(
                    headers, "warc-segment-total-length"
                ), headers, block, path


def _get_origin_id(headers: Mapping[str, str]) -> str | None:
    return headers.get("warc-segment-origin-id") or headers.get("warc-record-id")


def _reassemble_segments(
    segments: list[dict], copies: int, conflicts: bool
) -> Iterator[tuple]:
    segments.sort(key=lambda segment: segment["number"])
    headers = {entry["key"]: entry["value"] for entry in segments[0]["headers"]}
    block = b"".join(segment["block"] for segment in segments)
    total_length = segments[-1]["total"]
    if conflicts:
        result = None, None, "conflicting_segments"
    elif total_length is None or any(
        segment["number"] != number for number, segment in enumerate(segments, 1)
    ):
        result = None, None, "missing_segment"
    elif total_length != len(block):
        result = None, None, "wrong_total_length"
    else:
        result = _extract_payload(headers, block)
    return repeat((headers, *result, segments[0]["path"]), copies)


def _extract_payload(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes | None, str | None, str | None]:
    """Return (payload, digest, fault) for a complete record. If validation fails, only the fault is set."""
    if headers.get("warc-type") == "revisit":
        return None, None, None
    try:
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except MalformedRecordError as error:
        return None, None, str(error)
    digest = warc_format.sha1_digest(payload)
    expected = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", "").upper())
    return (
        (None, None, "wrong_digest")
        if expected and expected[1] != digest
        else (payload, digest, None)
    )
