"""Write pages as deduplicated WARC archives and read them back.

Headers are grouped by payload digest; the page with the smallest id keeps the
payload as a ``response`` record and the others become ``revisit`` records that
point to it.  Archives are gzip files of plain WARC/1.1 records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.stored import new_folder

SMALLEST_SHARED = 100  # bytes; a revisit record would save nothing on smaller payloads
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
RECORDS_EACH = 5000


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks inside a value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Null html is an empty payload.  Pages without an id never hold the original
    of a page with one; equal payloads without any id are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).alias("size"))
    first = (pages.where(F.col("size") >= SMALLEST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        _header("WARC-Profile", F.when(
            revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    # Two line breaks end every record, which makes them the line separator of a text file.
    (pages.join(first, "digest", "left").select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_EACH).text(path))


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, unpacking the archive a piece at a time."""
    unpack, at, buffer = zlib.decompressobj(31), 0, b""

    def fill(size: int) -> None:
        nonlocal at, buffer
        parts, have = [buffer], len(buffer)
        while have < size and at < len(data):
            parts.append(unpack.decompress(data[at:at + 65536]))
            have, at = have + len(parts[-1]), at + 65536
        buffer = b"".join(parts)

    while True:
        size = 4096
        fill(size)
        while (end := buffer.find(b"\r\n\r\n")) < 0 and len(buffer) >= size:
            size *= 2
            fill(size)
        if end < 0:
            return
        lines = buffer[:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        fill(end + 4 + length + 4)
        yield headers, buffer[end + 4:end + 4 + length]
        buffer = buffer[end + 4 + length + 4:]


FIELDS = ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To")
RECORD = "record_id string, record_type string, url string, digest string, refers_to string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; revisits have no payload."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for headers, block in _records(content.as_buffer().to_pybytes()):
                    payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                    found.append((*(headers.get(f) for f in FIELDS), payload))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                        found, size = [], 0
                if found:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    schema = pa.schema([(f.split()[0], pa.binary() if "binary" in f else pa.string()) for f in RECORD.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(rows, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` and ``payload_digest``, for revisits those of the response they point to."""
    sized = records.select("record_id", "record_type", "refers_to", F.sha2("payload", 256).alias("sha"),
                           F.octet_length("payload").cast("long").alias("bytes"))
    originals = sized.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(F.struct("bytes", "sha")).alias("original"))
    wanted = sized.where("record_type = 'revisit'").select("refers_to").distinct()
    originals = originals.join(wanted, "refers_to", "left_semi")
    return sized.join(originals, "refers_to", "left").select(
        "record_id", "record_type", "refers_to", F.coalesce("bytes", "original.bytes").alias("payload_bytes"),
        F.coalesce("sha", "original.sha").alias("payload_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored pages, read the archives back and report each page's record."""
    path = f"{new_folder(spark)}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return resolve_revisits(read_archives(spark, path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
