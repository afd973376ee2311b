import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime

from tests.llm.support import (
    row_multiset,
    edge_case_documents,
    collect_dicts,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import data_folder
from tillhouse.llm.reports import archived_pages
from tillhouse.llm.warc import build_capture_index, read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "fault",
)
CAPTURE_TIME = datetime(2024, 5, 1, 12)
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_index(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        ]
        is_revisit = len(payload) >= min_revisit_bytes and page_id != max(
            matching_ids, default=None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        ), None


def edge_case_pages():
    # The URLs are synthetic. One page mimics a WARC record to test record boundary detection.
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in edge_case_documents()
    ]
    rows += [(1, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n")]
    rows += [(2, "https://example.org/a b\r\nX: é", "x")]
    return rows + [
        (page_id, "https://example.org/same", "<p>common</p>" * 99)
        for page_id in range(10, 30)
    ]


def build_record(block, **headers):
    fields = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    content_type = (
        ""
        if headers["Type"] == "continuation"
        else "Content-Type:\r\n application/http\r\n"
    )
    return (
        f"WARC/1.0\r\n{fields}{content_type}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_segments(record_id, block, segment_bytes, total=None):
    parts = [
        block[offset : offset + segment_bytes]
        for offset in range(0, len(block), segment_bytes)
    ]
    yield build_record(parts[0], Type="response", Record_ID=record_id, Segment_Number=1)
    for number, part in enumerate(parts[1:], 2):
        final_headers = (
            {"Segment_Total_Length": total or len(block)}
            if number == len(parts)
            else {}
        )
        yield build_record(
            part,
            Type="continuation",
            Segment_Origin_ID=record_id,
            Segment_Number=number,
            **final_headers,
        )


def test_segmented_pages_round_trip_across_multiple_files(
    spark, tmp_path, either_route
):
    rows = edge_case_pages()
    path = tmp_path / "archives"
    pages_df = with_conflicting_columns(table(rows, PAGES_SCHEMA))
    write_archives(
        pages_df,
        str(path),
        CAPTURE_TIME,
        min_revisit_bytes=1,
        segment_bytes=500,
        chunk_bytes=77,
        file_bytes=100_000,
    )
    records_df = read_archives(spark, str(path))
    assert row_multiset(
        collect_dicts(build_capture_index(records_df)), *INDEX_COLUMNS
    ) == Counter(expected_index(rows, 1))

    responses = collect_dicts(records_df.filter("record_type = 'response'"))
    assert set(row_multiset(responses, "page_id", "payload")) <= {
        (page_id, (html or "").encode()) for page_id, _, html in rows
    }
    urls = {row["page_id"]: row["url"] for row in responses}
    assert (urls[1], urls[2]) == (None, "https://example.org/a%20b%0D%0AX:%20é")

    files = [gzip.decompress(file.read_bytes()) for file in path.glob("part-*")]
    assert sum(b"WARC-Type: continuation" in content for content in files) > 10
    for content in files:
        while content:
            header = re.match(
                rb"WARC/1\.1\r\n(?:[\w-]+: [^\r\n]+\r\n)+?Content-Length: (\d+)\r\n\r\n",
                content,
            )
            end = header.end() + int(header[1])
            assert (
                content[end : end + 4] == b"\r\n\r\n"
                and b"WARC-Date: 2024-05-01T12:00:00Z" in header[0]
            )
            content = content[end + 4 :]


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    # These synthetic archives are intentionally corrupted.
    valid_block = (
        CHUNKED_HTTP_HEADER
        + b"5;note=1\r\nhello\r\nA\r\n, big\r\nsky\r\n0\r\nTrailer: x\r\n\r\n"
    )
    with_gap, without_first, without_last = (
        list(build_segments(name, valid_block, 20)) for name in ("gap", "first", "last")
    )
    parts = [
        *build_segments("sound", valid_block, 7),
        list(build_segments("sound", valid_block, 7))[3],
        *build_segments("total", valid_block, 20, total=5),
        *with_gap[:1] + with_gap[2:] + without_first[1:] + without_last[:-1],
        build_record(
            CHUNKED_HTTP_HEADER + b"9\r\nshort\r\n0\r\n\r\n",
            Type="response",
            Record_ID="chunks",
        ),
        build_record(
            b"HTTP/1.1 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
        ),
        build_record(
            valid_block,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    random.Random(1).shuffle(parts)
    (tmp_path / "a.warc").write_bytes(
        b"".join(parts[::2]) + build_record(valid_block, Type="response")[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, parts[1::2])) + gzip.compress(b"WARC/1.0")[:12]
    )
    (tmp_path / "c.warc").write_bytes(b"something else")
    assert row_multiset(
        collect_dicts(read_archives(spark, str(tmp_path))),
        "record_id",
        "payload",
        "fault",
    ) == Counter(
        [
            ("sound", b"hello, big\r\nsky", None),
            ("plain", b"plain", None),
            ("total", None, "wrong_total_length"),
            ("gap", None, "missing_segment"),
            ("first", None, "missing_segment"),
            ("last", None, "missing_segment"),
            ("chunks", None, "bad_chunking"),
            ("digest", None, "wrong_digest"),
            (None, None, "bad_record_length"),
            (None, None, "bad_compression"),
            (None, None, "not_a_record"),
        ]
    )


def test_does_not_merge_segments_from_different_records(spark, tmp_path):
    # Synthetic archives: two different records share an ID, and two have no ID.
    block_a, block_b = (
        b"HTTP/1.1 200 OK\r\n\r\n" + letter * 21 for letter in (b"a", b"b")
    )
    for name, block in (("a.warc", block_a), ("b.warc", block_b)):
        parts = (
            *build_segments("claimed", block, 25),
            *build_segments("", block, 25),
            *build_segments("copied", block_a, 25),
        )
        (tmp_path / name).write_bytes(b"".join(parts))
    records = collect_dicts(read_archives(spark, str(tmp_path)))
    assert row_multiset(records, "record_id", "payload", "fault") == {
        ("claimed", None, "conflicting_segments"): 2,
        ("", None, "missing_origin"): 4,
        ("copied", b"a" * 21, None): 2,
    }
    assert all(
        row["path"].endswith("a.warc")
        for row in records
        if row["record_id"] == "copied"
    )


def test_report_indexes_sample_edge_case_and_empty_inputs(spark, tmp_path):
    report_df = archived_pages(spark, data_folder("sf0.001"))
    assert row_multiset(collect_dicts(report_df), *INDEX_COLUMNS) == Counter(
        expected_index(sample_rows("pages", "page_id", "url", "html"))
    )
    for name, rows in (("odd", edge_case_pages()), ("empty", [])):
        table(rows, PAGES_SCHEMA).write.parquet(str(tmp_path / name / "pages.parquet"))
        assert row_multiset(
            collect_dicts(archived_pages(spark, str(tmp_path / name))), *INDEX_COLUMNS
        ) == Counter(expected_index(rows))
