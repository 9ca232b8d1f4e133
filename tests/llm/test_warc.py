import io
import random
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from riskloom.llm import queries
from riskloom.llm.seekable_zstd import FrameReader, FrameWriter
from riskloom.llm.warc import BundleConfig, resolve_revisits, write_warc
from tests.llm import brute_force
from tests.llm.corpus import generate_prose, with_colliding_columns
from tests.support import assert_same_rows, collect_by_key, make_df, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_BUNDLING = BundleConfig(frame_bytes=3000, bundle_records=5)


def test_frames_are_independent_and_listed_in_the_footer():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=10, level=3)
    locations = [
        writer.append(record) for record in (b"aaaa", b"bbbb", b"c" * 30, b"dd")
    ]
    writer.finish()
    compressed = bytearray(sink.getvalue())
    assert locations == [(0, 0), (0, 4), (1, 0), (2, 0)]
    assert compressed[-9:] == struct.pack("<IBI", 3, 0, 0x8F92EAB1)

    # Corrupt the first frame to check that the others remain readable.
    compressed[11] ^= 1
    reader = FrameReader(pa.BufferReader(bytes(compressed)))
    assert (reader.read(2, 0, 2), reader.read(1, 0, 30)) == (b"dd", b"c" * 30)
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 4, 4)


def test_edge_case_pages_round_trip(spark, tmp_path, cluster_plans):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_html = generate_prose(1, 50_000)
    # This payload mimics the end of one WARC record and the start of the next.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (1, "http://a.test/1", at_threshold, "revisit", 3),
        (1, "http://a.test/1", at_threshold, "revisit", 3),
        (None, "http://a.test/0", at_threshold, "revisit", 3),
        (3, "http://a.test/3", at_threshold, "response", None),
        (3, "http://a.test/3", at_threshold, "response", None),
        (4, None, below_threshold, "response", None),
        (5, "", below_threshold, "response", None),
        (6, "http://a.test/ü b\r\nPage-ID: 0", None, "response", None),
        (7, "http://a.test/7", "", "response", None),
        (8, "http://a.test/8", fake_boundary, "response", None),
        (-9, "http://a.test/9", long_html, "response", None),
    ]
    pages = with_colliding_columns(
        make_df(spark, PAGES_SCHEMA, *(row[:3] for row in rows))
    )
    records = write_warc(
        pages, f"{tmp_path}/archive", bundling=SMALL_BUNDLING
    ).records()
    resolved_records = rows_of(resolve_revisits(records, "payload"))
    columns = ("page_id", "payload", "record_type", "refers_to")
    assert_same_rows(
        [{name: record[name] for name in columns} for record in resolved_records],
        [
            dict(zip(columns, (row[0], (row[2] or "").encode(), *row[3:])))
            for row in rows
        ],
    )
    urls = {record["page_id"]: record["url"] for record in resolved_records}
    assert (urls[4], urls[6]) == (
        "about:blank",
        "http://a.test/%C3%BC%20b%0D%0APage-ID:%200",
    )


def test_bundles_are_standard_warc_and_support_lookup_by_id(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", generate_prose(page_id % 9, 200))
        for page_id in range(12)
    ]
    pages = make_df(spark, PAGES_SCHEMA, *rows).coalesce(1)
    archive = write_warc(
        pages, f"{tmp_path}/archive", datetime(2026, 6, 1, tzinfo=UTC), SMALL_BUNDLING
    )

    record_types = []
    for bundle in sorted((tmp_path / "archive" / "bundles").iterdir()):
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            headers = dict(
                line.decode().strip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            stream.read(int(headers["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert headers["WARC-Date"] == "2026-06-01T00:00:00Z"
            record_types.append(headers["WARC-Type"])
    assert [
        record_types.count(record_type)
        for record_type in ("warcinfo", "revisit", "response")
    ] == [3, 3, 9]

    (record,) = rows_of(archive.records(wanted=archive.index().where("page_id = 7")))
    assert record["payload"].decode() == rows[7][2]


def test_empty_input(spark, tmp_path):
    archive = write_warc(make_df(spark, PAGES_SCHEMA), f"{tmp_path}/archive")
    assert rows_of(resolve_revisits(archive.records(), "payload")) == []


def test_random_pages_match_reference_records(spark, tmp_path):
    rng = random.Random(9)
    payloads = [
        None,
        "",
        "x" * 999,
        "x" * 1000,
        "é" * 500,
        *(generate_prose(i, 20 * i) for i in range(30)),
    ]
    pages = [
        (page_id, rng.choice(payloads)) for page_id in rng.sample(range(-99, 999), 200)
    ]
    rows = ((page_id, f"http://a.test/{page_id % 7}", html) for page_id, html in pages)
    make_df(spark, PAGES_SCHEMA, *rows).write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert collect_by_key(
        archived_df, *archived_df.columns
    ) == brute_force.archived_pages(pages)
