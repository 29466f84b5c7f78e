"""Web pages as WARC archives, and captures put together from archives.

Every page becomes a transaction of three records: the request, the response
(or a revisit of an earlier equal payload) and metadata.  Request and metadata
name the response in ``WARC-Concurrent-To``, and reading joins the three over
that identifier into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored

BREAK = "\r\n"
RECORDS_DDL = ("record_id string, type string, concurrent_to string, url string, refers_to string, "
               "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def _record(kind: Column | str, capture: Column, url: Column, content_type: str, block: Column, *more: Column) -> Column:
    """One record without the two line breaks that end it; null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat_ws(
        BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), _id(capture, kind)),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), url), *more, F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.concat(F.lit(BREAK), block))


def _id(capture: Column, kind: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture, F.lit(":"), F.when(kind == "revisit", "response").otherwise(kind), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, archive_bytes: int = 64_000_000) -> None:
    """Write ``page_id, url, html`` as compressed archives of about ``archive_bytes`` before compression.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest page_id is stored and the others revisit it.
    """
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    pages = pages.select("page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha2("html", 256)
    capture = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.hex(F.xxhash64("url", "digest")))
    pages = pages.withColumn("digest", digest).withColumn("capture", capture)
    # only ids and digests are compared; the pages themselves stay where they are unless there are many revisits
    light = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest", "capture")
    first = (light.groupBy("digest").agg(F.min(F.struct("page_id", "capture")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", F.col("first.page_id").alias("first_page"), F.col("first.capture").alias("original")))
    revisits = stored(light.join(first, "digest").where(F.col("page_id") != F.col("first_page"))
                      .select("page_id", "capture", "original").distinct(), "revisits")
    average = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    pages = pages.join(revisits, ["page_id", "capture"], "left")

    again = F.col("original").isNotNull()
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), _id(F.col("capture"), F.lit("response")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"),
                    F.when(again, "").otherwise(F.col("html")))
    where = F.regexp_extract("url", r"^[^:/]+://([^/?#]*)([^#]*)", 1), F.regexp_extract("url", r"^[^:/]+://([^/?#]*)([^#]*)", 2)
    get = F.concat(F.lit("GET "), F.coalesce(where[1], F.lit("")), F.lit(f" HTTP/1.1{BREAK}Host: "),
                   F.coalesce(where[0], F.lit("")), F.lit(BREAK + BREAK))
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                      F.lit(f"{BREAK}payload-length: "), F.octet_length("html"), F.lit(BREAK))
    own = F.col("capture"), F.col("url")
    records = F.concat_ws(
        BREAK + BREAK,
        _record("request", *own, "application/http; msgtype=request", get, concurrent),
        _record(F.when(again, "revisit").otherwise("response"), *own, "application/http; msgtype=response", http,
                F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
                F.concat(F.lit("WARC-Refers-To: "), _id(F.col("original"), F.lit("response")))),
        _record("metadata", *own, "application/warc-fields", fields, concurrent))
    (pages.select(records.alias("value")).write
     .option("lineSep", BREAK + BREAK).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(archive_bytes // (average + 1000)))).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        stop = archive.index(b"\r\n\r\n", at)
        lines = archive[at:stop].decode().split(BREAK)[1:]
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = stop + 4 + int(headers["content-length"])
        yield headers, archive[stop + 4:at]
        at += 4


def read_records(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of some types, one archive at a time.

    Digest and size of a response are those of the payload as read; a revisit
    has the digest of its header.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "url", "refers_to", "payload_digest")]
                           + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        for content in (c for b in batches for c in b.column(0)):
            rows = []
            for headers, block in parse_records(gzip.decompress(content.as_py())):
                kind = headers["warc-type"]
                if kind not in kinds:
                    continue
                row = {"record_id": headers["warc-record-id"], "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
                       "url": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
                       "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None}
                if kind == "response":
                    payload = block.partition(b"\r\n\r\n")[2]
                    row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
                elif kind == "metadata":
                    row["fields"] = re.findall(r"([^:\r\n]+): *([^\r\n]*)", block.decode())
                else:
                    row["payload"] = block
                rows.append(row)
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORDS_DDL)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: ``page_id, url, request, response, metadata``.

    A null html is an empty payload; a null url stays null.  A page that occurs
    twice is two captures.  Missing request or metadata records leave nulls.
    """

    def beside(kind: str, *columns: str) -> DataFrame:
        found = read_records(spark, path, (kind,)).select("concurrent_to", F.struct("record_id", *columns).alias(kind))
        # copies of a page write equal records; one of them serves every copy of the response
        return found.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.first(kind).alias(kind))

    responses = read_records(spark, path, ("response", "revisit"))
    joined = (responses.drop("concurrent_to", "fields").join(beside("request", "payload"), "record_id", "left")
              .join(beside("metadata", "fields"), "record_id", "left"))
    size = F.coalesce("payload_bytes", F.col("metadata.fields")["payload-length"].cast("long"))
    page = F.when(F.col("metadata.fields")["page-id"] != "", F.col("metadata.fields")["page-id"]).cast("long")
    return joined.select(
        page.alias("page_id"), "url", "request",
        F.struct("record_id", "type", "refers_to", "payload_digest", size.alias("payload_bytes"), "payload").alias("response"),
        "metadata")


def page_of(record_id: Column) -> Column:
    """The page_id inside a record identifier of these archives."""
    found = F.regexp_extract(record_id, r"^<urn:capture:(-?\d+):", 1)
    return F.when(found != "", found).cast("long")
