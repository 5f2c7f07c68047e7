"""Read and write WARC (ISO 28500) files as DataFrames of records.

Each record is a row with two binary columns. `head` holds everything before the payload: the WARC
header and any HTTP header, verbatim. `payload` holds the rest of the record's content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    translate,
)

from tripmill.functions import let_bind

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
PAGE_ID_FIELD = "Page-ID"

# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
_BATCH_BYTES = 8 << 20


def sha1_base32(data: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""

    def encode(hex_digest: Column) -> Column:
        chunks = (substring(hex_digest, start, 10) for start in range(1, 40, 10))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    return translate(let_bind(sha1(data), encode), _CONV_DIGITS, _BASE32_DIGITS)


def header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = substring_index(head.cast("string"), RECORD_END, 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(header, pattern, 1), lit(""))


def response_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record from each `page_id`, `url` and `html`, with the ID as `record_key`.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Header fields for a null ID or
    URL are omitted, and line breaks in URLs are percent-encoded. Record IDs are derived from the
    row contents, so reruns produce identical bytes.
    """
    url = col("url").cast("string")
    for character in LINE_END:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    records = records.withColumn("digest", sha1_base32(col("payload")))

    payload_length = length("payload")
    http_header = _build_header(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8"}, payload_length
    )
    record_hash = md5(concat_ws(" ", "page_id", "url", "digest", lit(fetched_at)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": regexp_replace(
            record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
    }
    head = concat(
        _build_header("WARC/1.1", fields, length(http_header) + payload_length),
        http_header,
    ).cast("binary")
    return records.select(
        col("page_id").alias("record_key"), head.alias("head"), "payload"
    )


def write_warc_files(records: DataFrame, path: str, gzipped: bool = True) -> None:
    """Write one WARC file per partition to a new directory.

    Each record is a separate gzip member, so readers can seek directly to it using an index. Null
    payloads are written as empty. Files use Spark's default text file names, even when gzipped.
    """

    # Spark appends a separator to every row, so it supplies each gzip member's last byte. That is
    # the high byte of the record size, which is zero below 16 MB. Larger records are followed by
    # an empty member so that they also end in zero.
    @arrow_udf("binary")
    def compress_records(raw_records: pa.Array) -> pa.Array:
        rows = []
        for record in raw_records.to_pylist():
            member = gzip.compress(record + RECORD_END.encode(), _GZIP_LEVEL, mtime=0)
            padding = gzip.compress(b"", mtime=0) if member[-1] else b""
            rows.append((member + padding)[:-1])
        return pa.array(rows, pa.binary())

    record = concat("head", coalesce("payload", lit(b"")))
    row, separator = (
        (compress_records(record), "\0") if gzipped else (record, RECORD_END)
    )
    records.select(row.cast("string")).write.text(
        path, compression="none", lineSep=separator
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, keyed by `file` and record `number`.

    Each task reads whole files, which are limited to 2 GB each. A corrupt record fails the job.
    """
    schema = "file string, number long, head binary, payload binary"

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                buffer, buffered_bytes = [], 0
                for record_index, (head, payload) in enumerate(
                    parse_records(content.as_py())
                ):
                    buffer.append(
                        {
                            "file": file_path,
                            "number": record_index,
                            "head": head,
                            "payload": payload,
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(head) + len(payload)
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
                if buffer:
                    yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    record_key = struct("file", "number").alias("record_key")
    return files.mapInArrow(parse_files, schema).select(record_key, "head", "payload")


def parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in a WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := _read_header(stream):
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"a WARC record doesn't end where it says: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
        http_header = _read_header(io.BytesIO(block)) if is_http else b""
        yield header + http_header, block[len(http_header) :]


def _read_header(stream: BinaryIO) -> bytes:
    """Read lines up to and including the first empty line."""
    lines = []
    for line in stream:
        lines.append(line)
        if not line.strip(b"\r\n"):
            break
    return b"".join(lines)


def _build_header(
    first_line: str, fields: dict[str, Column | str], content_length: Column
) -> Column:
    header_fields = (fields | {"Content-Length": content_length}).items()
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in header_fields
    )
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))
