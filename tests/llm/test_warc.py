"""Tests for WARC I/O: round trips and hand-built files with out-of-order or corrupt records."""

from __future__ import annotations

import gzip
import random
import zlib
from collections import Counter

import pytest

from boxsieve.frames import create_local_df
from boxsieve.llm import queries, statements, warc, warc_format
from boxsieve.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_executed_plan,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(df.coalesce(3))


def make_segments(name, payload=b"a payload of some length", **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": "http://example.org/",
        "Content-Type": "application/http;msgtype=response",
    }
    block = CHUNKED_RESPONSE_HEADER + warc_format.format_chunks(payload, 5)
    return list(warc_format.format_segments(headers | extra_headers, block, 30))


def test_query_matches_reference_sql(spark, given):
    result_df = queries.warc_round_trip(spark, given.folder)
    assert row_multiset(result_df) == run_reference_sql(
        given, statements.ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\r\r\n\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        fake_record,
        fake_record * 99,
        generate_text(1, 100_000),
        small_html,
        small_html,
        *[large_html] * 20,
    ]
    rows = [
        (n, f"http://example.org/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    rows += [
        (None, None, large_html),
        rows[3],
        rows[11],
        *[rows[12]] * 3,
        rows[-1],
        rows[-2],
    ]
    path = str(tmp_path / "archive")
    last_id = len(htmls) - 1
    warc.write_warc(
        make_pages_df(spark, rows),
        path,
        warc.WarcOptions(segment_bytes=700, chunk_bytes=64),
    )

    records_df = warc.resolve_revisits(
        materialize(warc.read_warc(spark, path)), ["payload"]
    )
    expected = Counter()
    for page_id, _, html in rows:
        is_revisit = html == large_html and page_id not in (last_id, None)
        type_and_ref = ("revisit", last_id) if is_revisit else ("response", None)
        expected[(page_id, (html or "").encode(), *type_and_ref, 200, None)] += 1
    columns = "page_id payload record_type refers_to status problem".split()
    assert row_multiset(records_df, *columns) == expected
    assert len(row_multiset(records_df, "record_id")) == len(rows)

    files = list((tmp_path / "archive").glob("*.warc.gz"))
    assert (
        len(files) == 3 + 1
    )  # One file per input partition, plus one for duplicate rows
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1") and header.endswith(
                b"Length: %d" % (len(block) - 4)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_reassembles_unordered_segments_and_flags_corrupt_records(spark, tmp_path):
    valid = make_segments("good")
    missing_middle = make_segments("gap")
    missing_last = make_segments("endless")
    bad_length = [
        segment.replace(b"Total-Length: ", b"Total-Length: 1")
        for segment in make_segments("long")
    ]
    bad_digest = make_segments("forged", **{"WARC-Payload-Digest": "sha1:" + "0" * 40})
    folded_header = warc_format.format_record(
        {"WARC-Record-ID": "\r\n note"}, b"plain\r\n"
    )
    truncated = warc_format.format_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-9]
    gzip_parts = [
        *valid[:0:-1],
        missing_middle[0],
        *missing_middle[2:],
        *missing_last[:-1],
        b"stray\r\nlines\r\n",
        folded_header,
        *bad_length,
    ]
    plain_parts = [*valid[:2], *make_segments("headless")[1:], *bad_digest, truncated]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_parts)))
    (tmp_path / "b.warc").write_bytes(b"".join(plain_parts))
    actual = row_multiset(
        warc.read_warc(spark, str(tmp_path)), "record_id", "payload", "problem"
    )
    assert actual == Counter(
        [
            ("good", b"a payload of some length", None),
            ("forged", b"a payload of some length", "wrong digest"),
            ("note", b"plain\r\n", None),
            *(
                (name, None, "missing segment")
                for name in ("gap", "endless", "headless")
            ),
            ("long", None, "wrong total length"),
            ("cut", None, "cut off"),
            (None, None, "not a record"),
        ]
    )


def members(n_records):
    """Return one gzip member per record, using the record's index as its ID."""
    blocks = [generate_text(i, 300).encode() for i in range(n_records)]
    records = (
        warc_format.format_record({"WARC-Record-ID": i}, block)
        for i, block in enumerate(blocks)
    )
    return [gzip.compress(record, mtime=0) for record in records]


def test_recovers_valid_records_from_corrupt_gzip_files(spark, tmp_path):
    a, b, c = members(3)
    files = {
        "sound": a + b + c + bytes(9),
        "cut": a + b + c[:-200],
        "corrupt": a + b[:100] + bytes(50) + b[150:] + c,
        "spliced": a + b[:-200] + c,
        "solid": gzip.compress(gzip.decompress(a + b + c))[:-200],
        "plain": b"not compressed\r\n",
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    records_df = warc.read_warc(spark, str(tmp_path))
    assert "Scan text" not in get_executed_plan(records_df)
    results_by_file = {name: [] for name in files}
    for file, record_id, error in row_multiset(
        records_df, "file", "record_id", "problem"
    ).elements():
        results_by_file[file.rpartition("/")[2].partition(".")[0]].append(
            "!" if error else record_id
        )
    expected = ["012", "!01", "!02", "!02", "!01", "!", ""]
    assert [
        "".join(sorted(results)) for results in results_by_file.values()
    ] == expected


def test_handles_gzip_truncation_at_any_offset():
    a, b = members(2)
    for length in range(1, len(b)):
        content = a + b[:length]
        chunks = (
            content[offset : offset + 100] for offset in range(0, len(content), 100)
        )
        errors = [error for *_, error in warc_format.parse_compressed(chunks)]
        assert errors[0] is None and sum(map(bool, errors)) == 1


def test_parses_large_members_and_records_spanning_members():
    block = random.Random(1).randbytes(3 << 20)
    record = warc_format.format_record({}, block)
    content = b"".join(
        gzip.compress(part, 1) for part in (record, record[:9], record[9:])
    )
    records = warc_format.parse_compressed(iter([content]))
    assert [parsed[1:] for parsed in records] == [(block, None)] * 2


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"A;name=value\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789\r\n",
        ),
        (b"0\r\n\r\n", b""),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"ffffffffffffffff\r\nabc", None),
        (b"-1\r\n", None),
    ],
)
def test_chunk_framing(body, payload):
    expected_error = "bad chunk framing" if payload is None else None
    assert warc_format.parse_response(CHUNKED_RESPONSE_HEADER + body) == (
        200,
        payload,
        expected_error,
    )


def test_empty_table(spark, tmp_path):
    warc.write_warc(make_pages_df(spark, []), str(tmp_path / "archive"))
    assert warc.read_warc(spark, str(tmp_path / "archive")).collect() == []
