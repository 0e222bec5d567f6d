"""Write crawled pages as WARC archives and assemble captures from archives.

Every capture is written as three records: the request, the response and metadata. A page
whose payload equals that of an earlier page is written as a revisit without the
payload. Reading joins requests and metadata to their response or revisit through
``WARC-Concurrent-To``, whichever of the two names the other, and gives one nested row for each capture.

A null page gives an empty payload, a null address an empty target. Rows that repeat an id
and a payload are all written in full if the id is the smallest with that payload. An
empty table gives an empty archive. Requests and metadata that belong to no response
are left out when reading; missing ones are null. Very long pages are kept whole. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table
from envmart.workspace import new_workspace, table_path

#: A record ends with two empty lines, and the next one follows at once.
RECORD_END = "\r\n\r\n"
#: Records in an archive; readers hold one archive at a time.
RECORDS_PER_FILE = 6000
#: Smallest payload, in bytes, that a revisit may stand for.
MIN_REVISIT_BYTES = 0
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, target_uri string, payload_digest string, "
    "payload_bytes long, payload string, fields map<string,string>"
)


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text in UTF-8, written in the base-32 letters A-Z and 2-7."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, name: Column, headers: list[Column], block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name), *headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", *lines, length), F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files under ``path``."""
    pages = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    firsts = (
        pages.filter(F.octet_length("html") >= min_bytes).groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    pages = pages.join(firsts, "digest", "left").withColumn("capture", F.expr("uuid()"))
    again = F.col("first.page_id") < F.col("page_id")
    name = lambda kind: F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f":{kind}>"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    at = [header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                            "yyyy-MM-dd'T'HH:mm:ss'Z'")), header("WARC-Target-URI", F.col("url"))]
    with_response = header("WARC-Concurrent-To", name("response"))
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(RECORD_END), F.when(again, "").otherwise(F.col("html")),
    )
    records = F.array(
        _record(F.lit("request"), name("request"), [*at, with_response, F.lit("Content-Type: application/http;msgtype=request")],
                F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1"), F.lit(RECORD_END))),
        _record(F.when(again, "revisit").otherwise("response"), name("response"), [
            *at, header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.when(again, F.concat(
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                header("WARC-Refers-To-Target-URI", F.col("first.url")))),
            F.lit("Content-Type: application/http;msgtype=response")], answer),
        _record(F.lit("metadata"), name("metadata"), [*at, with_response, F.lit("Content-Type: application/warc-fields")],
                F.concat_ws("\r\n", header("page-id", F.col("page_id").cast("string")),
                            F.when(again, header("refers-to-page-id", F.col("first.page_id").cast("string"))))),
    )
    pages.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_CONCURRENT = re.compile(rb"^warc-concurrent-to:[ \t]*([^\r\n]*[^\s])", re.I | re.M)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {key.strip().lower(): value.strip() for key, colon, value in pairs if colon}


def parse_archive(content: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, gzipped or not; lengths alone say where a record ends."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = data.find(b"WARC/")
    while at >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        headers = _fields(data[at:body])
        end = body + int(headers["content-length"])
        kind, block = headers["warc-type"], data[body:end]
        record = {
            "record_id": headers["warc-record-id"], "type": kind,
            "concurrent_to": [name.decode("utf-8", "replace") for name in _CONCURRENT.findall(data[at:body])],
            "target_uri": headers.get("warc-target-uri"), "fields": list(_fields(block).items()) if kind == "metadata" else None,
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            record["payload_bytes"] = len(payload)
            if kind == "revisit":
                record["payload_bytes"] = int(_fields(http).get("content-length", 0))
            else:
                record["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record["payload"] = payload.decode("utf-8", "replace") if with_payload else None
        yield record
        at = data.find(b"WARC/", end)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``."""
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    names = schema.names
    types = pa.schema([
        (n, {"payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "concurrent_to": pa.list_(pa.string())}
         .get(n, pa.string())) for n in names
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                for record in parse_archive(content.as_py(), with_payload):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, types)

    return files.mapInArrow(parse, schema)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with its ``request`` and ``metadata`` nested."""
    answers = records.filter(F.col("type").isin("response", "revisit"))
    named_by_answer = answers.select(F.col("record_id").alias("answer"), F.explode("concurrent_to").alias("record_id"))

    def beside(kind: str, *columns: str) -> DataFrame:
        own = records.filter(F.col("type") == kind).select("record_id", "concurrent_to", F.struct("record_id", *columns).alias(kind))
        pairs = own.select(F.explode("concurrent_to").alias("answer"), kind).union(
            own.join(named_by_answer, "record_id").select("answer", kind))
        return pairs.groupBy(F.col("answer").alias("record_id")).agg(F.min_by(kind, f"{kind}.record_id").alias(kind))

    return (
        answers.drop("concurrent_to", "fields")
        .join(beside("request", "target_uri"), "record_id", "left")
        .join(beside("metadata", "fields"), "record_id", "left")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = table_path(new_workspace(spark, "llm"), "warc")
    write_archives(table(spark, root, "pages"), path)
    fields = F.col("metadata.fields")
    records = stored(read_records(spark, path, with_payload=False), "records")
    return captures(records).select(
        fields["page-id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.try_element_at(fields, F.lit("refers-to-page-id")).cast("long").alias("refers_to"),
        "target_uri",
    )
