"""WARC archives: writing page captures and assembling them again from their records."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.session import delete_at_exit, work_path
from strata.sources.sinks import materialize

END = "\r\n"
MIN_REVISIT = 1000  # bytes from which an equal payload is stored once
RECORDS_PER_FILE = 1500


def _record(kind: str, capture: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the blank line that ends it. Headers with a NULL value are left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
             *[F.concat(F.lit(f"{name}: "), value) for name, value in headers],
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block)


def write_captures(pages: DataFrame, folder: str) -> None:
    """Write a main, a request and a metadata record for every page as gzip-compressed WARC files.

    Of equal payloads of at least MIN_REVISIT bytes, the page with the largest
    id is stored in full; the others become revisit records without payload.
    NULL html is an empty payload; repeated pages are each written. Needs the
    columns page_id, url and html. Line breaks in urls become blanks.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    stored = materialize(rows.filter(F.col("size") >= MIN_REVISIT).groupBy(F.col("digest").alias("same"))
                         .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "equal-payloads")
    linked = (rows.join(stored, rows["digest"] == stored["same"], "left")
              .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
              .withColumn("capture", F.uuid()))

    def urn(part: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f"{part}>"))

    target, main = ("WARC-Target-URI", F.col("url")), ("WARC-Record-ID", urn(""))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END + END))
    response = _record("response", F.col("capture"), [main, target, digest], F.concat(http, F.col("html")))
    revisit = _record("revisit", F.col("capture"), [main, target, digest, (
        "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))], http)
    request = _record("request", F.col("capture"), [("WARC-Record-ID", urn("-request")), ("WARC-Concurrent-To", urn("")), target],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("")), F.lit(" HTTP/1.1" + END + END)))
    fields = F.concat_ws(END, F.concat(F.lit("page: "), F.col("page_id").cast("string")),
                         F.concat(F.lit("refers-to-page: "), F.col("refers_to").cast("string")))
    metadata = _record("metadata", F.col("capture"), [("WARC-Record-ID", urn("-metadata")), ("WARC-Concurrent-To", urn("")), target], fields)
    main_record = F.when(F.col("refers_to").isNull(), response).otherwise(revisit)
    (linked.select(F.explode(F.array(request, main_record, metadata)).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record; the block is read by its stated length."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder's WARC files, read one file at a time.

    payload is the block without its HTTP head; payload_digest and
    payload_bytes come from the payload itself, or from the headers where a
    revisit record has none.
    """
    schema = ("type string, record_id string, concurrent_to string, url string, payload binary, "
              "payload_digest string, payload_bytes long, fields map<string,string>")

    def rows(data: bytes) -> Iterator[tuple]:
        source = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
        for headers, block in parse_records(source):
            kind, payload, fields = headers["warc-type"], block, {}
            digest = size = None
            if kind in ("response", "revisit"):
                head, _, payload = block.partition(b"\r\n\r\n")
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                if kind == "revisit":
                    sent = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:])
                    digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(sent[b"content-length"])
            elif kind == "metadata":
                fields = dict(x.split(": ", 1) for x in block.decode().split(END) if ": " in x)
            yield (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
                   payload, digest, size, list(fields.items()))

    types = [pa.string()] * 4 + [pa.binary(), pa.string(), pa.int64(), pa.map_(pa.string(), pa.string())]
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = []
                for row in rows(batch.column(0)[i].as_py()):
                    found.append(row)
                    if len(found) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
                        found = []
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(run, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the main record with its request and metadata.

    Requests and metadata name the main record in their concurrent-to
    identifier and are joined through it. ``records`` should be stored, since
    it is read three times. Missing parts are NULL.
    """
    main = records.filter("type IN ('response', 'revisit')").select(
        "record_id", F.struct("type", "url", "payload", "payload_digest", "payload_bytes").alias("main"))
    for kind in ("request", "metadata"):
        part = records.filter(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct("url", "payload", "fields").alias(kind))
        main = main.join(part, "record_id", "left")
    return main


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    folder = work_path(spark, "warc")
    write_captures(read_table(spark, tables_dir, "pages"), folder)
    delete_at_exit(spark, folder)
    captures = assemble_captures(materialize(read_records(spark, folder), "warc-records"))
    return captures.select(F.col("metadata.fields")["page"].cast("long").alias("page_id"), F.col("main.payload_bytes"),
                           F.col("main.payload_digest"), F.col("main.type").alias("record_type"),
                           F.col("metadata.fields")["refers-to-page"].cast("long").alias("refers_to"))
