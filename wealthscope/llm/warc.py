"""Web archives (WARC 1.1) whose repeated payloads are stored once.

Every record is a gzip member of its own, as readers with an index expect, and the
members follow each other without gaps.  Spark's text writer puts them into files, so
archives are written in parallel, to any store and with Spark's own recovery.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.sources.workspace import run_dir

_END = "\r\n\r\n"
_ID = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()),
        ("uri", pa.string()),
        ("payload", pa.binary()),
        ("record_id", pa.string()),
        ("refers_to_id", pa.string()),
    ]
)


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a value in base 32, five bits a character."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(value), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def _heads(pages: DataFrame) -> DataFrame:
    """Identifier, payload digest and payload size of every page, written once."""
    return staged(pages.select("page_id", base32_sha1(_payload()).alias("digest"), F.length(_payload()).alias("size")), "heads")


def _revisits(heads: DataFrame, least_bytes: int) -> DataFrame:
    """The pages whose payload an earlier page (smaller ``page_id``) has too, with that page.

    Only digests and ids are shuffled.  Payloads under ``least_bytes`` are left out.
    """
    heads = heads.where(F.col("size") >= least_bytes)
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    again = firsts.where("refers_to <> last").drop("last")
    return heads.join(again, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero that the writer adds again.

    A member ends in the highest byte of its size.  Where that isn't zero (records of
    16 MB and more), an empty member follows, which ends in one.
    """
    for batch in batches:
        for record in batch.column("record"):
            member = gzip.compress(record.as_py(), mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = 256 << 20) -> None:
    """Write one record per page to gzipped archives in the new folder ``path``.

    A file holds about ``file_bytes`` of payload before compression, or less.  Its name
    ends in ``.txt``, after the writer; readers tell the format by its first bytes.

    The first page with a payload is a response; others are revisits that name it and
    hold no payload.  A null ``html`` is an empty payload, a null ``url`` becomes the
    record's own identifier.  Rows without a ``page_id`` are responses without an
    identifier.  Other columns are ignored.
    """
    spark = pages.sparkSession
    heads = _heads(pages)
    first = staged(_revisits(heads, least_bytes), "revisits")
    total = heads.agg(F.sum("size")).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // file_bytes + 1)
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html")).repartition(files, "page_id").join(first, "page_id", "left")
    again = F.col("refers_to").isNotNull()
    own = F.concat(F.lit(_ID), F.col("page_id").cast("string"))
    uri = F.regexp_replace(F.coalesce("url", own), r"[\x00-\x20\x7F]", "%20")
    body = F.when(again, "").otherwise(F.col("html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(_END))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), own, F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(again, _PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields])
    record = F.concat(head, F.lit(_END), "http", "body", F.lit(_END)).cast("binary")
    members = by_batch(known.withColumns({"http": http, "body": body}).select(record.alias("record")), _members, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _fields(lines: list[bytes]) -> dict[str, str]:
    parts = (x.decode(errors="replace").partition(":") for x in lines)
    return {k.strip().lower(): v.strip() for k, _, v in parts}


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, one at a time, however many members hold them."""
    plain = io.BytesIO(archive)
    stream = gzip.open(plain) if archive[:2] == b"\x1f\x8b" else plain
    while line := stream.readline():
        if not line.strip():
            continue
        lines = list(iter(lambda: stream.readline().strip(), b""))
        fields = _fields(lines)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def _row(fields: dict[str, str], block: bytes) -> dict:
    """A record as a row of RECORDS."""
    record_id, refers = fields.get("warc-record-id", "").strip("<>"), fields.get("warc-refers-to", "").strip("<>")
    page = {i: int(i[len(_ID) :]) for i in (record_id, refers) if re.fullmatch(_ID + r"-?\d+", i)}
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(_END.encode())
        http = _fields(head.split(b"\r\n")[1:])
    again = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if record_id in page and not again and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {record_id}")
    stated = http.get("content-length", "") if again else ""
    return {
        "page_id": page.get(record_id),
        "record_type": fields["warc-type"],
        "payload_digest": digest or None,
        "payload_bytes": int(stated) if stated.isdecimal() else len(payload),
        "refers_to": page.get(refers),
        "uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "payload": None if again else payload,
        "record_id": record_id or None,
        "refers_to_id": refers or None,
    }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in _records(content.as_py()):
                rows.append(_row(fields, block))
                size += len(block) + 1000
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, gzipped or not, from this writer or others.

    ``record_id`` and ``refers_to_id`` are the records' own identifiers; ``page_id`` and
    ``refers_to`` are the page numbers in them, null in archives of other writers.  A revisit
    has no payload.  Payloads of other writers come as stored (transfer encodings stay).
    A cut-off record fails the read, and so does a payload written here that does not match
    its digest.  A task holds one compressed file, and unpacks it record by record.
    """
    files = spark.read.format("binaryFile").load(path)
    return by_batch(files.select("content"), _parse, from_arrow_schema(RECORDS))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = run_dir(spark, "archives")
    write_archives(documents(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
