"""Test lossless WARC round trips and parsing of synthetic archives, including corrupt ones."""

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelsmith.llm import lookups
from reelsmith.llm.warc import (
    ArchiveOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from reelsmith.llm.warc_format import (
    HTTP_HEAD,
    build_chunked_response,
    compress_record,
    format_record,
    extract_http_payload,
    parse_records,
)
from tests.llm.corpus import PAGE_SCHEMA, make_df, prose


def make_segment(origin_id, segment_number, block, total_length=None):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    if segment_number > 1:
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id}{segment_number}",
            "WARC-Segment-Origin-ID": origin_id,
        }
    headers |= {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(headers, block) + b"\r\n\r\n"


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_framing_round_trip(payload, chunk_bytes):
    assert extract_http_payload(build_chunked_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "message, payload",
    [
        (
            HTTP_HEAD + b"A;note=1\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n2\r\nab", b"2\r\nab"),
        (HTTP_HEAD + b"3\r\nab\r\n0\r\n\r\n", None),
        (HTTP_HEAD + b"2\r\nab\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_handles_third_party_and_malformed_framing(message, payload):
    assert extract_http_payload(message) == payload


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_round_trip_with_segments_across_files(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\x00😀"
    bodies = [
        None,
        "",
        warc_like_body,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        prose(1, 8000),
    ]
    records = [
        (page_id, f"http://a.test/{page_id} \r\nX: y", html)
        for page_id, html in enumerate(bodies)
    ]
    records += [
        records[-1],
        records[3],
        (None, None, bodies[3]),
        (None, None, "nameless"),
    ]
    pages = make_df(spark, PAGE_SCHEMA, records).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS original"
    )
    archive_dir = tmp_path / "archives"
    write_archives(
        pages,
        str(archive_dir),
        ArchiveOptions(segment_bytes=301, chunk_bytes=77, file_records=25),
    )

    actual = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    revisits = {(page_id, bodies[3]) for page_id in (3, 4, None)}
    expected = [
        (page_id, (html or "").encode(), 5 if (page_id, html) in revisits else None)
        for page_id, _, html in records
    ]
    assert sorted(
        ((r.page_id, bytes(r.payload), r.refers_to) for r in actual), key=repr
    ) == sorted(expected, key=repr)
    assert {(r.status, r.record_type, r.refers_to) for r in actual} == {
        ("ok", "response", None),
        ("ok", "revisit", 5),
    }
    assert max(r.segments for r in actual) > 100
    assert {r.url for r in actual if r.page_id == 0} == {
        "http://a.test/0%20%0D%0AX:%20y"
    }
    for file in archive_dir.glob("*.gz"):
        content = gzip.decompress(file.read_bytes())
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    write_archives(
        make_df(spark, PAGE_SCHEMA, [(n, None, prose(n, 50)) for n in range(5)], 1),
        str(tmp_path / "archives"),
    )
    (archive,) = (tmp_path / "archives").glob("part-*")
    assert archive.name.endswith(".warc.gz")

    remaining, page_ids = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        ((headers, _),) = parse_records(decompressor.decompress(remaining))
        assert decompressor.eof
        page_ids.append(headers["page-id"])
        remaining = decompressor.unused_data
    assert sorted(page_ids) == list("01234")


@pytest.mark.parametrize("size", [0, 2**24 - 5, 2**24])
def test_compressed_record_of_any_size_ends_with_zero_byte(size):
    member = compress_record(b"x" * size)
    assert member[-1] == 0 and gzip.decompress(member) == b"x" * size + b"\r\n\r\n"


def test_errors_are_reported_per_record(spark, tmp_path):
    message = build_chunked_response(b"hello world", 4)
    head = message[:90]
    middle = message[90:100]
    tail = message[100:]
    total_length = len(message)
    cases = {
        "shuffled": (
            [(3, tail, total_length), (1, head), (2, middle), (2, middle)],
            "ok",
        ),
        "gap": ([(1, head), (3, tail, total_length)], "missing_segment"),
        "headless": ([(2, middle), (3, tail, total_length)], "missing_segment"),
        "endless": ([(1, head), (2, middle)], "missing_segment"),
        "short": (
            [(1, head), (2, middle[1:]), (3, tail, total_length)],
            "wrong_length",
        ),
        "forked": (
            [(1, head), (2, middle), (2, middle[::-1]), (3, tail, total_length)],
            "conflicting_segments",
        ),
        "garbled": (
            [(1, head), (2, middle[::-1]), (3, tail, total_length)],
            "bad_framing",
        ),
    }
    records = [
        make_segment(name, *segment)
        for name, (segments, _) in cases.items()
        for segment in segments
    ]
    truncated_record = format_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-3]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    actual = read_archives(spark, str(tmp_path)).collect()
    expected = [
        ("cut", "damaged"),
        *((name, status) for name, (_, status) in cases.items()),
    ]
    assert sorted((r.record_id, r.status) for r in actual) == sorted(expected)
    assert [bytes(r.payload) for r in actual if r.payload is not None] == [
        b"hello world"
    ]


def test_truncated_gzip_ends_with_damaged_record():
    assert list(parse_records(gzip.compress(make_segment("a", 1, b"block"))[:-12]))[
        -1
    ] == ({}, None)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
