"""Read and write WARC 1.1 files (one gzip member per record) with a manifest of record offsets and checksums.

The manifest has one row (file, record, offset, length, sha256, page_id, url) per record, numbered from 0
within each file. It lets multiple tasks read one large file in parallel. Tasks access the files through
`pyarrow.fs`, so a folder must be an absolute path on a shared mount or a URI such as `s3://`.
"""

import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, suppress
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, substring_index

from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import stage

_MANIFEST_SCHEMA = "file string, record long, offset long, length long, sha256 string, page_id long, url string"
_MANIFEST_ARROW_SCHEMA = pa.schema(
    [
        tuple(field.replace("long", "int64").split())
        for field in _MANIFEST_SCHEMA.split(", ")
    ]
)
_STRIPE_BYTES = 32 * 2**20
_READ_BYTES = 2**16
_LINE, _BLANK_LINE = "\r\n", b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 2**30
) -> DataFrame:
    """Write `pages` (page_id, url, html) as resource records into files of about `file_bytes`; return the manifest.

    No shuffle is needed. Each file is renamed to a content-derived name only once it is complete, so task
    retries are idempotent. Rows are not deduplicated. Headers with null values are omitted, and control
    characters in URLs are percent-encoded. An empty DataFrame writes no files.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for file_index, first_row in enumerate(rows):
            stem = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}"
            yield _write_file(
                itertools.chain([first_row], rows), folder, stem, date, file_bytes
            )

    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("binary"),
    )
    return stage(typed_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest for the `*.warc.gz` files currently in `folder`. Fails if a file is already corrupt."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            entries = []
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for compressed, record in _iter_gzip_members(stream):
                    page_id, url, _ = _parse_record(record)
                    entries.append(
                        (
                            len(compressed),
                            hashlib.sha256(compressed).hexdigest(),
                            page_id,
                            url,
                        )
                    )
            if entries:
                yield _build_manifest_batch(name, entries)

    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return stage(
        listing.select(substring_index("path", "/", -1).alias("file")).mapInArrow(
            index_partition, _MANIFEST_SCHEMA
        )
    )


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the pages (page_id, url, html) in the manifest. Fails on corrupt records; run an audit to find them."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (
                _parse_record(zlib.decompress(compressed, wbits=31))
                for compressed, _ in read_byte_ranges(batch, folder)
            )
            while chunk := list(itertools.islice(pages, 256)):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    ranges = repartition_by_stripe(manifest.select("file", "offset", "length").dropna())
    return ranges.mapInArrow(read_partition, "page_id long, url string, html string")


def repartition_by_stripe(ranges: DataFrame) -> DataFrame:
    """Repartition by `file` and `offset` stripe so that each task reads a few large byte ranges sequentially."""
    # Set the partition count explicitly to prevent AQE coalescing: rows are tiny compared to the data they reference.
    stripes = ranges.repartition(
        get_shuffle_partitions(ranges), "file", floor(col("offset") / _STRIPE_BYTES)
    )
    return stripes.sortWithinPartitions("file", "offset")


def read_byte_ranges(
    ranges: pa.RecordBatch, folder: str
) -> Iterator[tuple[bytes, int | None]]:
    """Yield the available bytes and the file size (None if the file is missing) for each (file, offset, length)."""
    fs, root = FileSystem.from_uri(folder)
    requested_ranges = ranges.select(["file", "offset", "length"]).to_pylist()
    for name, file_ranges in itertools.groupby(
        requested_ranges, lambda row: row["file"]
    ):
        with ExitStack() as stack:
            size = None
            with suppress(FileNotFoundError):
                source = stack.enter_context(fs.open_input_file(f"{root}/{name}"))
                size = source.size()
            start, buffer = 0, b""
            for row in file_ranges:
                offset, end = row["offset"], min(
                    row["offset"] + row["length"], size or 0
                )
                if offset < end and not start <= offset < end <= start + len(buffer):
                    # Read ahead to issue one request per megabyte instead of one per record.
                    start, buffer = offset, source.read_at(
                        max(end - offset, 2**20), offset
                    )
                yield (
                    buffer[offset - start : end - start] if offset < end else b""
                ), size


def _write_file(
    rows: Iterable[list], folder: str, stem: str, date: str, file_bytes: int
) -> pa.RecordBatch:
    """Write `rows` until they are exhausted or the file reaches `file_bytes`, and return its manifest batch."""
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    content_hash = hashlib.sha256(stem.encode())
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for page_id, url, html in rows:
            record_id = uuid.uuid5(
                uuid.NAMESPACE_URL, f"{date} {page_id} {url} {content_hash.hexdigest()}"
            )
            compressed = gzip.compress(
                _format_record(record_id, date, page_id, url, html),
                compresslevel=4,
                mtime=0,
            )
            stream.write(compressed)
            record_hash = hashlib.sha256(compressed)
            content_hash.update(record_hash.digest())
            entries.append((len(compressed), record_hash.hexdigest(), page_id, url))
            if stream.tell() >= file_bytes:
                break
    name = f"{stem}-{content_hash.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{name}")
    return _build_manifest_batch(name, entries)


def _build_manifest_batch(name: str, entries: list[tuple]) -> pa.RecordBatch:
    lengths, *other_columns = zip(*entries)
    offsets = list(itertools.accumulate(lengths[:-1], initial=0))
    return pa.record_batch(
        [[name] * len(entries), range(len(entries)), offsets, lengths, *other_columns],
        _MANIFEST_ARROW_SCHEMA,
    )


def _format_record(
    record_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str | None,
    html: bytes | None,
) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "Page-ID": page_id,
        "Content-Type": None if html is None else "text/html; charset=utf-8",
        "Content-Length": len(html or b""),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _LINE.join(lines).encode() + _BLANK_LINE + (html or b"") + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[int | None, str | None, str | None]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split(_LINE)[1:]
    )
    headers = {name.lower(): value.removeprefix(" ") for name, _, value in fields}
    payload = body[: int(headers["content-length"])].decode(errors="replace")
    page_id = int(headers["page-id"]) if "page-id" in headers else None
    return (
        page_id,
        headers.get("warc-target-uri"),
        payload if "content-type" in headers else None,
    )


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed and decompressed bytes of each gzip member."""
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(wbits=31)
        compressed = []
        decompressed = []
        while not decompressor.eof:
            if not pending:
                raise EOFError("The archive ends inside a record.")
            decompressed.append(decompressor.decompress(pending))
            compressed.append(pending[: len(pending) - len(decompressor.unused_data)])
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield b"".join(compressed), b"".join(decompressed)
