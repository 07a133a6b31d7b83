import base64
import gzip
import hashlib
import io
import random

import pytest

from rainfare.llm.formats.warc import (
    build_gzip_record,
    build_record_index,
    get_quarantined_ranges,
    read_archives,
    resolve_revisits,
    write_archives,
)
from rainfare.llm.formats.warc_salvage import CorruptRange, Record, recover_records
from rainfare.llm.jobs import archive_round_trip
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id long, url string, html string"
# These records, and all corruption applied to them below, are synthetic test data.
GZIP_MEMBERS = [
    build_gzip_record(
        i,
        f"http://example.com/{i}",
        generate_text(i, 900).encode(),
        None,
        "2024-01-01T00:00:00Z",
    )
    for i in range(6)
]
UNCOMPRESSED_RECORDS = list(map(gzip.decompress, GZIP_MEMBERS))


def expected_records(rows):
    pages = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in pages:
        earlier_ids = [
            other_id
            for other_id, other_payload in pages
            if None not in (other_id, page_id)
            and other_id < page_id
            and other_payload == payload
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "revisit" if earlier_ids else "response"
        ), min(earlier_ids, default=None)


def read(data):
    entries = list(recover_records(io.BytesIO(data), len(data)))
    page_ids = [
        int(entry.headers["page-id"]) for entry in entries if isinstance(entry, Record)
    ]
    return page_ids, [
        (entry.offset, entry.length)
        for entry in entries
        if isinstance(entry, CorruptRange)
    ]


@pytest.mark.parametrize(
    "records", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
@pytest.mark.parametrize("place", [0, 2, 5])
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:700] + bytes([data[700] ^ 1]) + data[701:],
        lambda data: data[: len(data) // 2],
        lambda data: data[:60],
        lambda data: data[5:],
        lambda data: bytes(200_000),
        lambda data: b"WARC/1.0\r\nnoise\x1f\x8b\x08"
        + random.Random(1).randbytes(70_000),
    ],
)
def test_skips_only_corrupt_record_and_reports_exact_byte_range(records, place, damage):
    prefix = b"".join(records[:place])
    corrupt_record = damage(records[place])
    page_ids, corrupt_ranges = read(
        prefix + corrupt_record + b"".join(records[place + 1 :])
    )
    assert page_ids == [page_id for page_id in range(6) if page_id != place]
    assert corrupt_ranges == [(len(prefix), len(corrupt_record))]


def test_handles_whole_file_gzip_and_archive_nested_in_payload():
    assert read(gzip.compress(b"".join(UNCOMPRESSED_RECORDS))) == (list(range(6)), [])
    nested = gzip.decompress(
        build_gzip_record(
            9,
            None,
            UNCOMPRESSED_RECORDS[0] + GZIP_MEMBERS[1],
            None,
            "2024-01-01T00:00:00Z",
        )
    )
    assert read(nested + UNCOMPRESSED_RECORDS[2]) == ([9, 2], [])


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_read_archives_quarantines_corrupt_ranges(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a b.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:99] + GZIP_MEMBERS[2]
    )
    (tmp_path / "c.warc").write_bytes(UNCOMPRESSED_RECORDS[3])
    (tmp_path / "empty.warc").write_bytes(b"")
    entries = read_archives(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(
        entries.select("payload").dropna(),
        [(generate_text(i, 900).encode(),) for i in (0, 2, 3)],
    )
    assert_same_rows(
        get_quarantined_ranges(entries).select("offset", "length"),
        [(len(GZIP_MEMBERS[0]), 99)],
    )


@pytest.mark.parametrize(
    "long_page", ["é" * 100_000, "x" * 17 * 2**20], ids=["long", "over_16_mb"]
)
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, long_page):
    rows = [
        (page_id, "http://example.com/é\r\nWARC-Type: x", "<p>same</p>")
        for page_id in range(50, 10, -1)
    ]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "u", "\r\n\r\n\0"),
        (3, "u", "\r\n\r\n\0"),
        (None, "u", ""),
        (4, "u", long_page),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(table(spark, rows, SCHEMA), str(archive_dir))
    assert_same_rows(
        resolve_revisits(build_record_index(read_archives(spark, str(archive_dir)))),
        expected_records(rows),
    )
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1")
        for file in archive_dir.glob("*.warc.gz")
    ) == len(rows)


def test_handles_empty_table(spark, tmp_path):
    write_archives(table(spark, [], SCHEMA), f"{tmp_path}/archives")
    assert (
        resolve_revisits(
            build_record_index(read_archives(spark, f"{tmp_path}/archives"))
        ).collect()
        == []
    )


def test_job_is_idempotent(spark, small_dir, tmp_path):
    expected = list(
        expected_records(
            collect_rows(read_table_with_file_schema(spark, small_dir, "pages"))
        )
    )
    for _ in range(2):
        assert_same_rows(archive_round_trip(spark, small_dir, str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0
