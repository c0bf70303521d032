"""Tests for lossless WARC round trips and handling of deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, create_df, generate_text
from tests.support import database
from tillstream.llm import queries, statements
from tillstream.llm.warc import (
    read_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from tillstream.llm.warc_records import (
    format_record,
    encode_chunked,
    extract_http_payload,
)
from tillstream.session import materialize

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTRANSFER-encoding: gzip, Chunked\r\n\r\n"


def pages(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read_resolved_captures(spark, archive_dir):
    return resolve_revisits(materialize(read_captures(spark, str(archive_dir))))


def build_segment_records(
    record_id: str, segments: list[bytes], total: int | None = None
) -> list[bytes]:
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": record_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total or sum(map(len, segments))
    }
    segment_headers = [
        first_headers,
        *[continuation_headers] * (len(segments) - 2),
        last_headers,
    ]
    return [
        format_record(headers | {"WARC-Segment-Number": number}, segment)
        for number, (headers, segment) in enumerate(zip(segment_headers, segments), 1)
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HEADERS
            + b"1;x=1\r\na\r\nA \r\n0\r\n\r\n45678\r\n0\r\nX: y\r\n\r\n",
            b"a0\r\n\r\n45678",
        ),
        (CHUNKED_HEADERS + encode_chunked(b"", 5), b""),
        (
            b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked",
            b"Transfer-Encoding: chunked",
        ),
        (CHUNKED_HEADERS + b"3\r\nabcd\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"f" * 30 + b"\r\nabc", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_chunk_framing(message, payload):
    assert extract_http_payload(message) == payload


def test_edge_case_pages_round_trip_with_segments_spanning_files(
    spark, as_if_large, tmp_path
):
    long_text = generate_text(1, 60_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n0\r\n\r\n😀\x00"
    rows = [(3, "u", long_text), (1, "a b\r\nX: é", long_text), (2, None, None)]
    rows += [(4, "u", ""), (None, "u", "")]
    rows += [
        (5, "v", warc_like_text),
        (5, "w", warc_like_text),
        (5, "v", "another"),
        (None, "u", "no id"),
    ]
    archive_dir = tmp_path / "with space é"
    file_count = write_archives(
        pages(spark, rows),
        str(archive_dir),
        segment_bytes=999,
        chunk_bytes=77,
        file_bytes=40_000,
    )
    assert file_count == len(list(archive_dir.iterdir()))
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in archive_dir.iterdir()
    )
    continuations_df = read_records(spark, str(archive_dir)).filter(
        "record_type = 'continuation'"
    )
    assert continuations_df.select("archive").distinct().count() > 3

    captures_df = read_resolved_captures(spark, archive_dir)
    assert to_multiset(
        captures_df.select("page_id", "url", "payload", "record_type", "refers_to")
    ) == Counter(
        [
            (1, "a%20b%0D%0AX:%20é", long_text.encode(), "response", None),
            (3, "u", long_text.encode(), "revisit", 1),
            (2, None, b"", "response", None),
            (4, "u", b"", "revisit", 2),
            (None, "u", b"", "revisit", 2),
            (5, "v", warc_like_text.encode(), "response", None),
            (5, "w", warc_like_text.encode(), "revisit", 5),
            (5, "v", b"another", "response", None),
            (None, "u", b"no id", "response", None),
        ]
    )
    for row in captures_df.collect():
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(row.payload), digest)
        assert row.problem is None


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    large_html = "large " * 100
    small_html = "small " * 20
    rows = (
        [(1, "u", large_html)] * 3
        + [(2, "u", small_html)] * 2
        + [(None, None, large_html + "!")] * 2
    )
    archive_dir = str(tmp_path / "out")
    write_archives(
        pages(spark, rows).coalesce(1),
        archive_dir,
        min_revisit_bytes=200,
        segment_bytes=64,
    )
    captures_df = read_resolved_captures(spark, archive_dir)
    assert to_multiset(
        captures_df.select(
            "page_id", "payload_bytes", "record_type", "refers_to", "problem"
        )
    ) == {
        (1, 600, "response", None, None): 1,
        (1, 600, "revisit", 1, None): 2,
        (2, 120, "response", None, None): 2,
        (None, 601, "response", None, None): 1,
        (None, 601, "revisit", None, None): 1,
    }
    assert set(
        to_multiset(read_records(spark, archive_dir).select("record_id")).values()
    ) == {1}


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=4)
    captures_df = read_resolved_captures(spark, tmp_path / "out").select(
        "page_id", "refers_to"
    )
    assert dict(captures_df.collect()) == {1: None, 2: None, 3: None, 4: 3}
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path / "out"))


def test_reassembles_external_archives_and_reports_errors(spark, tmp_path):
    segments = [random.Random(seed).randbytes(50) for seed in range(12)]
    response_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        *build_segment_records("whole", segments) * 2,
        *build_segment_records("gap", segments[:3])[::2],
        *build_segment_records("headless", segments)[1:],
        *build_segment_records("endless", segments)[:-1],
        *build_segment_records("disputed", [b"a", b"b"])
        + build_segment_records("disputed", [b"a", b"c"]),
        *build_segment_records("short", segments, total=601),
        format_record(
            response_headers | {"WARC-Record-ID": "torn"}, CHUNKED_HEADERS + b"9\r\nabc"
        ),
        format_record(
            response_headers
            | {"WARC-Record-ID": "altered", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"HTTP/1.1 200 OK\r\n\r\nabc",
        ),
        format_record({"WARC-Type": "revisit", "WARC-Record-ID": "orphan"}, b""),
        b"WARC/1.0\nwarc-type: resource\nWARC-Record-ID:\n  folded\ncontent-length: 2\n\nok\n\n",
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:30])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + b"junk"
    )
    assert to_multiset(
        read_resolved_captures(spark, tmp_path).select(
            "record_id", "problem", "payload"
        )
    ) == {
        ("whole", None, b"".join(segments)): 1,
        ("folded", None, b"ok"): 1,
        **{
            (record_id, "broken_segments", None): 1
            for record_id in "gap headless endless disputed".split()
        },
        ("short", "wrong_length", None): 1,
        ("torn", "broken_framing", None): 1,
        ("altered", "wrong_digest", b"abc"): 1,
        ("orphan", "missing_original", None): 1,
        (None, "damaged_archive", None): 2,
    }


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "out")) == 0
    assert read_resolved_captures(spark, tmp_path / "out").count() == 0


def test_archived_pages_matches_reference_sql(spark, sample):
    expected = Counter(database(sample).sql(statements.ARCHIVED_PAGES_SQL).fetchall())
    assert (
        expected and to_multiset(queries.archived_pages(spark, str(sample))) == expected
    )
