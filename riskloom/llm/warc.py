"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder of ``bundles/<number>.warc.zst`` files and a Parquet table ``index``, which
maps each record id to its bundle, frame and offset within that frame. Spark commits the index only
after all bundles are written, so an archive with an index is complete.
"""

from base64 import b32encode
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from riskloom.llm.files import (
    creating,
    generate_file_numbers,
    open_file,
    require_new_location,
)
from riskloom.llm.seekable_zstd import FrameReader, FrameWriter
from riskloom.llm.tasks import (
    Batches,
    map_batches,
    find_run_bounds,
    slice_batches,
    repartition_by_keys,
)
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized, qualify_path

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle long, frame long, offset long, length long"
)
_RECORDS_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, "
    "refers_to_record string, payload binary"
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_LOCATION_COLUMNS = ("bundle", "frame", "offset", "length")
_BYTES_PER_BATCH = 8 << 20
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
# Punctuation that does not need percent-encoding in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class BundleConfig:
    """Storage settings. Smaller frames make single-record reads cheaper but compress less well."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    bundle_records: int = 250_000
    level: int = 3
    revisit_from_bytes: int = 1000


class _Capture(NamedTuple):
    page_id: int | None
    url: str | None

    def record_id(self, digest: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((self.page_id, self.url, digest))).urn}>"

    def target(self) -> str:
        return quote(self.url, safe=_URI_SAFE_CHARS) if self.url else _PLACEHOLDER_URL


@dataclass(frozen=True)
class WarcArchive:
    """Reader for a completed WARC archive."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return the record id, page id and location of every record."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` is in ``wanted``.

        A revisit record has a null payload and references its response in ``refers_to_record``.
        """
        locations = self.index()
        if wanted is not None:
            locations = lookup_join(
                locations, wanted.select("record_id").distinct(), "record_id", "semi"
            )
        by_frame = repartition_by_keys(
            locations.select(*_LOCATION_COLUMNS), "bundle", "frame"
        )
        read = partial(_read_records, qualify_path(self.spark, self.folder))
        return map_batches(
            by_frame.sortWithinPartitions(*_LOCATION_COLUMNS), read, _RECORDS_SCHEMA
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    bundling: BundleConfig = BundleConfig(),
) -> WarcArchive:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record in a new folder.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest id becomes a response record and the others become revisit records that reference it.
    Duplicates are found by shuffling digests, with partial aggregation in each task. Records are
    dated ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and characters
    that are invalid in a URI are percent-encoded. Null ids sort first, and ties on id are broken by
    URL. Duplicate rows write the same record again. A large page gets its own frame. Other columns
    are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = require_new_location(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        struct(col("page_id").cast("long"), make_valid_utf8("url").alias("url"))
        .cast("struct<page_id: long, url: string>")
        .alias("capture"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("contents", unhex(sha2("payload", 256)))
    originals = (
        captures.where(length("payload") >= bundling.revisit_from_bytes)
        .select("contents", "capture")
        .groupBy("contents")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    # Sort deterministically so that a retried task writes the same bundles as the first attempt.
    ordered = lookup_join(
        captures, materialized(originals), "contents"
    ).sortWithinPartitions("capture.page_id", "capture.url", "contents")
    write = partial(_write_bundles, folder, date, bundling)
    map_batches(ordered.drop("contents"), write, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return WarcArchive(spark, folder)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page id as ``refers_to``."""
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_record"])
    revisits = lookup_join(
        records.where(is_revisit).drop(*columns), targets, "refers_to_record"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _write_bundles(
    folder: str, date: str, bundling: BundleConfig, batches: Batches
) -> Batches:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    for bundle, first_row in zip(generate_file_numbers(), rows):
        path = _bundle_path(folder, bundle)
        index_entries = []
        with creating(path) as file:
            writer = FrameWriter(file, bundling.frame_bytes, bundling.level)
            writer.append(_build_warcinfo_record(path, date))
            for row in chain([first_row], rows):
                capture = _Capture(**row["capture"])
                original = _Capture(**row["original"]) if row["original"] else capture
                record_id, record = _build_page_record(
                    capture, original, row["payload"], date
                )
                location = bundle, *writer.append(record), len(record)
                index_entries.append((record_id, capture.page_id, *location))
                if (
                    file.tell() >= bundling.bundle_bytes
                    or len(index_entries) >= bundling.bundle_records
                ):
                    break
            writer.finish()
        yield _to_record_batch(index_entries, _INDEX_SCHEMA)


def _read_records(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        bundles, *location_arrays = (
            batch[name].to_numpy() for name in _LOCATION_COLUMNS
        )
        # Both terms are non-decreasing, so their sum changes at each new bundle or full batch.
        for start, end in find_run_bounds(
            bundles + np.cumsum(location_arrays[-1]) // _BYTES_PER_BATCH
        ):
            with open_file(_bundle_path(folder, bundles[start])) as file:
                reader = FrameReader(file)
                locations = zip(
                    *(values[start:end].tolist() for values in location_arrays)
                )
                records = [
                    _parse_record(reader.read(*location)) for location in locations
                ]
            yield _to_record_batch(records, _RECORDS_SCHEMA)


def _build_warcinfo_record(path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, path).urn}>",
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: riskloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    capture: _Capture, original: _Capture, payload: bytes, date: str
) -> tuple[str, bytes]:
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if capture == original:
        block += payload
    else:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
        }
    return fields["WARC-Record-ID"], _serialize_record(fields, block)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("the index does not lead to a whole record")
    payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
    return (
        fields["WARC-Record-ID"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
        payload if fields["WARC-Type"] == "response" else None,
    )


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, dtypes = zip(*(column.split() for column in schema.split(",")))
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype])
        for values, dtype in zip(zip(*rows), dtypes)
    ]
    return pa.record_batch(arrays, names=names)


def _bundle_path(folder: str, bundle: int) -> str:
    return f"{folder}/bundles/{bundle:014d}.warc.zst"
