"""Write web pages as WARC archives that store each payload once, and read them back.

Only headers are shuffled to find equal payloads: page id, digest and length,
stored once and grouped by digest. The page with the smallest id keeps the payload in a
response record. Pages that repeat it become revisit records that refer to it.
Reading joins revisits to their responses again.
"""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table
from tideline.session import materialize, shared_root

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def base32(digits: Column) -> Column:
    """Base32 of hexadecimal digits, whose number must be a multiple of five: 20 bits make four characters."""
    alphabet = F.array(*(F.lit(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))

    def characters(fives: Column) -> Column:
        bits = F.conv(fives, 16, 10).cast("int")
        return F.concat(*(F.get(alphabet, F.shiftright(bits, n).bitwiseAND(31)) for n in (15, 10, 5, 0)))

    return F.array_join(F.transform(F.regexp_extract_all(digits, F.lit("(.{5})")), characters), "")


def _digested(pages: DataFrame) -> DataFrame:
    """Pages with the hexadecimal SHA-1 and the length of their payloads."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    return source.withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html").cast("long"))


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record per page to gzipped archives in ``path``.

    ``pages`` has an integer page_id, url and html (null: empty payload); other columns are ignored.
    Payloads of fewer than ``least_bytes`` are always written in full. Rows equal in page_id and
    html are written alike. A null url is left out of the record.
    """
    rows = _digested(pages)
    stored = materialize(rows.select("page_id", "digest", "bytes"))
    first = stored.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    headers = stored.select("page_id", "digest").distinct().join(first, "digest", "left")
    revisits = headers.where(F.col("first") < F.col("page_id"))
    made = rows.join(revisits, ["page_id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        line("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first"), F.col("digest"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("X-Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.octet_length(http) + F.col("bytes")).cast("string")),
        F.lit(_END),
        F.when(revisit, "").otherwise(F.concat(http, "html")),
    )
    # A record ends in two line ends, which the text writer puts after every row.
    made.select(head.alias("record")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def parse_records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from archive text cut at every double line end.

    A block may hold double line ends itself, so its parts are put together up to Content-Length.
    """
    head, block, size, need = None, [], 0, 0
    for part in parts:
        if head is None:
            lines = part.lstrip(b"\r\n").decode("utf-8", "replace").split("\r\n")
            if lines == [""]:
                continue
            head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
            block, size, need = [], 0, int(head["content-length"])
        else:
            block += [part, _END.encode()]
            size += len(part) + len(_END)
        if size >= need:
            yield head, b"".join(block)[:need]
            head = None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of archives written by ``write_archives``, revisits joined to their responses.

    Returns page_id, url, record_type, payload_bytes and payload_digest (of the full payload, also
    for revisits), refers_to (page_id of the response) and html (null for revisits).
    """

    def parse(batches):
        parts = (x for batch in batches for x in batch["value"].cast(pa.binary()).to_pylist())
        rows = []
        for head, block in parse_records(parts):
            response = head["warc-type"] == "response"
            payload = block.partition(_END.encode())[2] if response else None
            rows.append((head["warc-record-id"], head.get("warc-refers-to"), int(head["x-page-id"]) if head["x-page-id"] else None, head.get("warc-target-uri"), head["warc-type"],
                         payload and len(payload) or (0 if response else None), payload_digest(payload) if response else head["warc-payload-digest"].partition(":")[2], payload))
            if sum(len(r[-1] or b"") for r in rows[-1:]) > 1 << 20 or len(rows) >= 500:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows):
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        *columns, html = zip(*rows)
        return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(html, pa.binary())], names)

    names = ["record_id", "target", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "html"]
    # Gzipped archives are never split, so each task reads whole records in order.
    text = spark.read.option("lineSep", _END).text(path)
    records = text.mapInArrow(parse, "record_id string, target string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, html binary")
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("target"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full")).distinct()
    return records.join(responses, "target", "left").select(
        "page_id", "url", "record_type", F.coalesce("payload_bytes", "full").alias("payload_bytes"), "payload_digest", "refers_to", F.col("html").cast("string").alias("html")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and list the records found in them."""
    path = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
