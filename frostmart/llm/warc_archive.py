"""Web archives (WARC 1.1) without repeated payloads.

Pages with the same payload are stored once, as a `response` record; the
others become `revisit` records that refer to it. Records are built by SQL
expressions and written by Spark's text writer, so archives land whole or not
at all, on any file system that Spark writes to.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from gzip import decompress as gunzip
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostmart.llm.shared import sized, written

#: Bytes of payload in one archive file, about; a task reads an archive whole.
ARCHIVE_BYTES = 16_000_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base 32."""
    digits = F.sha1(payload.cast("binary"))
    blocks = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*blocks), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of `pages` (page_id, url, html) to archives below `path`.

    Among equal payloads the smallest page_id is the response; rows that
    repeat it revisit it too. A null html is an empty payload, a null url an
    empty one. The first of equal payloads is found from headers alone, map-side
    first, and only digests found twice or more are joined back. Payloads are
    not shuffled unless there are very many of these.
    """
    records = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        payload_digest(F.coalesce("html", F.lit(""))).alias("digest"),
    ).withColumn("row", F.xxhash64("page_id", "url", "digest"))
    # `copies` are rows equal in everything, which have the same number.
    first = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row", "copies")
    repeated = written(
        records.groupBy("digest", "page_id", "row").agg(F.count("*").alias("copies"))
        .groupBy("digest").agg(F.min(first).alias("first"), F.sum("copies").alias("pages"))
        .where("pages > 1").select("digest", "first"),
        "repeated-payloads",
    )
    joined = records.join(sized(repeated), "digest", "left")
    revisits = F.coalesce(F.col("row") != F.col("first.row"), F.lit(False))
    resolved = joined.select(_record(revisits).alias("value"))
    if not repeated.where("first.copies > 1").isEmpty():
        copied = F.coalesce(~revisits & (F.col("first.copies") > 1), F.lit(False))
        response = joined.where(copied).dropDuplicates(["digest"])
        others = response.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("first.copies") - 1)))
        resolved = (
            joined.where(~copied).select(_record(revisits).alias("value"))
            .union(response.select(_record(F.lit(False)).alias("value")))
            .union(others.withColumn("row", F.xxhash64("row", "copy")).select(_record(F.lit(True)).alias("value")))
        )
    size, rows = pages.agg(F.sum(F.octet_length("html")), F.count("*")).first()
    resolved.write.option("lineSep", _END).option(
        "maxRecordsPerFile", max(1, int(ARCHIVE_BYTES * rows / max(size or 0, 1)))
    ).text(path)


def _record(revisits: Column) -> Column:
    """Header lines, an empty line and the block: the HTTP response, without its body in a revisit."""
    page = lambda of: F.concat(F.lit("<urn:page:"), F.coalesce(of["page_id"].cast("string"), F.lit("")), F.lit(":"), of["row"], F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html"), F.lit(_END),
    )
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    fields = [
        F.lit("WARC/1.1"),
        F.when(revisits, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), page({"page_id": F.col("page_id"), "row": F.col("row")})),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.concat(F.lit(f"WARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), page(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(_END), block)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives below `path`, as its own headers and block say.

    Archives may be compressed with gzip and hold records of any type. The
    payload is the body of an HTTP message, else the whole block.

    Columns: record_id, record_type, url, payload_digest (of the header),
    refers_to (record id), payload (null for revisits or without `payloads`),
    payload_bytes and computed_digest (null for revisits).
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(_parse(content.as_py(), payloads)), schema=_PARSED)

    return files.mapInArrow(
        parse,
        "record_id string, record_type string, url string, payload_digest string, refers_to string, "
        "payload binary, payload_bytes long, computed_digest string",
    )


_PARSED = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "url", "payload_digest", "refers_to")]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("computed_digest", pa.string())]
)


def _parse(content: bytes, payloads: bool) -> Iterator[dict]:
    if content.startswith(b"\x1f\x8b"):
        content = gunzip(content)
    end, at = _END.encode(), 0
    while at < len(content):
        body = content.index(end, at) + len(end)
        lines = content[at : body - len(end)].decode().split("\r\n")[1:]
        field = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        after = body + int(field["content-length"])
        record = {
            "record_id": field["warc-record-id"],
            "record_type": field["warc-type"],
            "url": field.get("warc-target-uri"),
            "payload_digest": field.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": field.get("warc-refers-to"),
        }
        if record["record_type"] != "revisit":
            is_http = field.get("content-type", "").startswith("application/http")
            head = content.find(end, body, after) if is_http else -1
            payload = content[head + len(end) if head >= 0 else body : after]
            record |= {"payload_bytes": len(payload), "computed_digest": b32encode(sha1(payload).digest()).decode()}
            record["payload"] = payload if payloads else None
        yield record
        at = after + len(end)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with payload_bytes, computed_digest and payload of revisits taken from
    the responses they refer to.

    A response that very many revisits share is joined by its record id; Spark
    splits such a join.
    """
    full = ["payload", "payload_bytes", "computed_digest"]
    responses = records.where("record_type <> 'revisit'")
    originals = responses.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), *full)
    revisits = records.where("record_type = 'revisit'").drop(*full).join(originals, "refers_to", "left")
    return responses.unionByName(revisits)
