"""Write web pages to WARC 1.1 archives and read records and pages back.

Each record is a separate gzip member, which allows random access by offset. Payloads are
deduplicated: the page with the smallest `page_id` gets the `response` record and its duplicates get
`revisit` records. `capture_index` sorts captures by URL and timestamp.

Each input row produces one record. Null html becomes an empty payload, and a null or empty url is
written as `about:blank`. Spaces and control characters in a url are percent-encoded. A null
`page_id` sorts last, and all rows tied for a payload's smallest ID are written as responses.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, time
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    isnull,
    lit,
    lpad,
    nullif,
    sha1,
    struct,
    substring,
    translate,
)

from coverhouse.llm import blobs
from coverhouse.llm.arrays import let
from coverhouse.llm.corpus import text_or_empty
from coverhouse.llm.tasks import (
    SLICE_SIZE,
    map_partitions,
    shuffle_partitions,
    slice_batches,
)
from coverhouse.operators.lookups import lookup
from coverhouse.settings import DEFAULT_RUN_DATE
from coverhouse.storage.files import qualify_path
from coverhouse.storage.scratch import materialize, write_and_reread

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_SPLIT_BYTES = 4 << 20

_CAPTURE_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string,"
    " page_id long, url string, captured_at string, digest string, refers_to_record string"
)
_RECORD_SCHEMA = f"{_CAPTURE_SCHEMA}, payload binary"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, without an algorithm prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hex digits convert to eight base-32 digits.
        parts = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        return concat(*[lpad(part, 8, "0") for part in parts])

    digits = let(sha1(payload), hex_to_base32)
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime = datetime.combine(DEFAULT_RUN_DATE, time()),
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` in a new folder and return each record's location.

    `captured_at` is a UTC timestamp, either a constant or a column; nulls default to 1970-01-01.
    Payloads smaller than `min_revisit_bytes` are never deduplicated. The result is saved as the
    `captures` table in the folder, and only the archives it lists are valid output.
    """
    folder = qualify_path(pages.sparkSession, folder)
    if isinstance(captured_at, datetime):
        captured_at = lit(captured_at.isoformat())
    timestamp = coalesce(
        captured_at.cast("timestamp_ntz"), expr("timestamp_ntz '1970-01-01'")
    )
    page = struct(
        isnull("page_id").alias("is_unnamed"),
        col("page_id").cast("long").alias("page_id"),
        substring(timestamp.cast("string"), 1, 19).alias("captured_at"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]):
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        return _iter_column_batches(
            _append_records(map(_record, rows), folder, archive_bytes)
        )

    with_originals = lookup(captures, materialize(originals.drop("copies")), "digest")
    return write_and_reread(
        map_partitions(with_originals, write_partition, _CAPTURE_SCHEMA),
        f"{folder}/captures",
    )


def _record_identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return a page's record ID, URL and date. The ID is deterministic across task retries."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    date = f"{page['captured_at'].replace(' ', 'T')}Z"
    record_key = f"{page['page_id']} {date} {digest} {url}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, record_key)}>", url, date


def _record(row: dict) -> tuple[dict[str, str], bytes]:
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    record_id, url, date = _record_identity(page, digest)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(row["payload"])
    )
    if not is_revisit:
        return headers, block + row["payload"]
    header_names = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        **dict(zip(header_names, _record_identity(original, digest))),
    }
    return headers, block


def _build_gzip_member(headers: dict[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    return compressor.compress(header_bytes + block + _BLANK_LINE) + compressor.flush()


def _append_records(
    records: Iterator[tuple[dict[str, str], bytes]], folder: str, archive_bytes: int
) -> Iterator[tuple]:
    for first_record in records:
        archive = f"{blobs.task_attempt_file_name('pages')}.warc.gz"
        offset = 0
        with blobs.create(f"{folder}/{archive}") as file:
            for headers, block in chain([first_record], records):
                length = file.write(_build_gzip_member(headers, block))
                yield _build_index_row(archive, offset, length, headers)
                offset += length
                if offset >= archive_bytes:
                    break


def _build_index_row(
    archive: str, offset: int, length: int, headers: dict[str, str]
) -> tuple:
    get_header = {
        name.lower().removeprefix("warc-"): value for name, value in headers.items()
    }.get
    page_id = get_header("page-id", "")
    return (
        archive,
        offset,
        length,
        get_header("type"),
        get_header("record-id"),
        int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        get_header("target-uri"),
        get_header("date"),
        get_header("payload-digest", "").removeprefix("sha1:") or None,
        get_header("refers-to"),
    )


def _parse_record(archive: str, offset: int, length: int, record: bytes) -> tuple:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError(f"{archive} holds no whole WARC record at offset {offset}.")
    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return *_build_index_row(archive, offset, length, headers), payload


def _iter_column_batches(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += sum(len(value) for value in record if isinstance(value, str | bytes))
        if size >= SLICE_SIZE:
            yield [*zip(*batch)]
            batch, size = [], 0
    if batch:
        yield [*zip(*batch)]


def fetch_records(locations: DataFrame, folder: str) -> DataFrame:
    """Read the record at each (`archive`, `offset`, `length`), with its `payload` as stored."""
    spark = locations.sparkSession
    folder = qualify_path(spark, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        location_rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for archive, archive_locations in groupby(location_rows, itemgetter(0)):
            with blobs.open_for_seeking(f"{folder}/{archive}") as file:
                for _, offset, length in archive_locations:
                    record = zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
                    yield _parse_record(archive, offset, length, record)

    locations_by_split = (
        locations.select("archive", "offset", "length")
        .repartition(
            shuffle_partitions(spark), "archive", expr(f"offset div {_SPLIT_BYTES}")
        )
        .sortWithinPartitions("archive", "offset")
    )
    return map_partitions(
        locations_by_split,
        lambda batches: _iter_column_batches(fetch_partition(batches)),
        _RECORD_SCHEMA,
    )


def scan_archives(
    spark: SparkSession, folder: str, archives: Sequence[str]
) -> DataFrame:
    """Read all records from the given `.warc.gz` files in a folder, without requiring an index."""
    folder = qualify_path(spark, folder)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with blobs.open_for_seeking(f"{folder}/{archive}") as file:
                while (offset := file.tell()) < file.size():
                    record = _read_gzip_member(file, archive)
                    yield _parse_record(archive, offset, file.tell() - offset, record)

    archive_names = spark.createDataFrame(
        pa.table({"archive": pa.array(archives, pa.string())})
    )
    partitioned = archive_names.repartition(max(1, len(archives)))
    return map_partitions(
        partitioned,
        lambda batches: _iter_column_batches(scan_partition(batches)),
        _RECORD_SCHEMA,
    )


def _read_gzip_member(file: pa.NativeFile, archive: str) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := file.read(1 << 14)):
            raise ValueError(f"{archive} is cut off.")
        parts.append(decompressor.decompress(chunk))
    file.seek(file.tell() - len(decompressor.unused_data))
    return b"".join(parts)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response and add the response's `page_id` as `refers_to`.

    These values are null if the response is missing from `records`.
    """
    content = struct("page_id", *columns)
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(any_value(content).alias("_response"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup(
        records.filter(is_revisit), responses, "refers_to_record"
    ).withColumns(
        {name: col(f"_response.{name}") for name in columns}
        | {"refers_to": col("_response.page_id")}
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits.drop("_response"))
