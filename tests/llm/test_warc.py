"""Test WARC round trips and parsing of hand-built archives that mimic other crawlers' output.

All pages and records here are synthetic, including the corrupt ones.
"""

import gzip
import hashlib
import zlib
from base64 import b32encode

import pytest
from pyspark.errors import PythonException

from haulscope.llm.queries import archived_pages, read_table
from haulscope.llm.warc import read_captures, read_records, write_archives
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00\r\n\r\n"
PAGES = [
    *((100 + n, f"http://mirror{n}.example/", "<p>everywhere</p>") for n in range(90)),
    (1, "http://a.example/é x\r\nWARC-Type: forged", RECORD_LIKE_PAYLOAD),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/long", random_text(1, 400_000)),
    (None, "http://a.example/", "<p>everywhere</p>"),
]


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    sorted_payloads = sorted(payloads, key=lambda page: (page[0] is not None, page[0]))
    original_ids = {payload: page_id for page_id, payload in sorted_payloads}
    for page_id, payload in payloads:
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref


def make_warc_record(record_type, record_id, *extra_headers, block=""):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    return "\r\n".join(
        [*headers, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def concurrent_to_header(record_id):
    return f"WARC-Concurrent-To: <{record_id}>"


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_round_trip_handles_edge_cases_and_deduplicates_rows(
    spark, tmp_path, broadcast_bytes
):
    data_dir = write_corpus(tmp_path / "data", pages=[*PAGES, PAGES[0], PAGES[89]])
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        result = archived_pages(spark, data_dir, str(tmp_path / "out 100%"))
    assert_rows_equal(result, expected_report(PAGES))


def test_sample_round_trips(spark, sample_dir):
    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    assert_rows_equal(archived_pages(spark, sample_dir), expected_report(pages))


def test_preserves_payloads_and_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = with_conflicting_columns(make_df(spark, "pages", PAGES))
    files = write_archives(
        pages, str(tmp_path), min_revisit_bytes=100, file_bytes=10_000
    )
    assert files.count() == len(list(tmp_path.iterdir())) > 3
    assert_rows_equal(
        read_captures(spark, str(tmp_path)).select(
            "response.record_type", "response.payload"
        ),
        [("response", (html or "").encode()) for _, _, html in PAGES],
    )

    member_count = 0
    for archive in tmp_path.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * len(PAGES)


def test_joins_records_across_files_by_references_in_either_direction(spark, tmp_path):
    http_response = (
        "HTTP/1.1 301 Moved\nLocation: /new\nVia: a\nVia:\n b\n\nbody\r\n\r\nmore"
    )
    responses = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response", "r1", "Content-Type: application/http", block=http_response
        ),
        make_warc_record(
            "response", "r2", concurrent_to_header("q2"), concurrent_to_header("m2")
        ),
        make_warc_record("response", "alone"),
        make_warc_record("revisit", "again", "WARC-Refers-To: <r1>"),
        make_warc_record("revisit", "dangling", "WARC-Refers-To: <elsewhere>"),
    ]
    requests_and_metadata = [
        *[
            make_warc_record("request", "q1", concurrent_to_header("r1")),
            make_warc_record("request", "q9", concurrent_to_header("r1")),
        ],
        *[
            make_warc_record("request", "q2"),
            make_warc_record("request", "unanswered", concurrent_to_header("nothing")),
        ],
        *[
            make_warc_record(
                "metadata", "m1", concurrent_to_header("r1"), concurrent_to_header("q1")
            ),
            make_warc_record("metadata", "m2"),
        ],
        make_warc_record("metadata", "m0", concurrent_to_header("q2")),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(responses))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(requests_and_metadata)))

    captures = read_captures(spark, str(tmp_path))
    assert_rows_equal(
        captures.selectExpr(
            "capture_id",
            "request.record_id q",
            "metadata.record_id m",
            "original.capture_id o",
        ),
        [
            ("<r1>", "<q1>", ["<m1>"], None),
            ("<r2>", "<q2>", ["<m0>", "<m2>"], None),
            ("<alone>", None, [], None),
            ("<again>", None, [], "<r1>"),
            ("<dangling>", None, [], None),
        ],
    )
    response = captures.filter("capture_id = '<r1>'").first().response
    assert (response.start_line, response.payload) == (
        "HTTP/1.1 301 Moved",
        b"body\r\n\r\nmore",
    )
    assert response.headers == {"location": "/new", "via": "a,  b"}


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-8], lambda data: gzip.compress(data)[:-20]]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "cut.warc").write_bytes(
        damage(make_warc_record("response", "r", block="0123456789"))
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, "pages", []), str(tmp_path))
