r"""Write pages to WARC archives and read them back, in pieces of bounded size.

Archives are text files of WARC/1.1 records, written and read by Spark's own
readers and writers, so they may lie in any store that Spark reaches. A payload is
handled as a table of chunks: record id, chunk number, bytes. A
chunk is one record: the first a ``response``, the others its ``continuation``. When read back,
chunks stream in order through a running SHA-1, and nothing puts an oversized payload together.

Files are split for reading at the line that starts a record, ``WARC/1.1\r\n``. A
payload that holds this line is cut within it, so that no record does.

Of pages with equal payloads, the one with the largest id is stored; the others become
``revisit`` records that refer to it.

Defined results: null html is an empty payload; a null id stays null, and no page refers to
it unless all equal pages lack an id; equal rows are all stored; an empty table gives no
records. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import run_dir
from sessionflow.llm.common import stored
from sessionflow.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 1 << 20
# Records leave a task in batches of about so many bytes.
BATCH_BYTES = 16 << 20


def chunks(payload: bytes, most: int = CHUNK_BYTES) -> Iterator[tuple[int, memoryview, bool]]:
    """Number (from 1), bytes, and whether it is the last, of each part of a payload."""
    breaks = [m.start() + 5 for m in re.finditer(re.escape(VERSION), payload)]
    view, at, number = memoryview(payload), 0, 0
    for end in [*breaks, len(payload)]:
        while at < end or not number:
            part = view[at : min(end, at + most)]
            if part[-8:] == VERSION[:8]:  # the empty line that follows would complete it
                part = part[:-3]
            at, number = at + len(part), number + 1
            yield number, part, at == len(payload)


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def records(page: dict, date: str, most: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The records of one page, without the two empty lines that end each."""
    payload = page["payload"]
    number = "" if page["page_id"] is None else page["page_id"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{number}>", "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        revisit = {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": PROFILE}
        yield _record(fields | revisit, http)
        return
    for n, part, last in chunks(payload, most):
        if n == 1:
            yield _record(fields | {"WARC-Segment-Number": None if last else 1}, http + part)
        else:
            more = {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{number}:{n}>", "WARC-Segment-Number": n,
                "WARC-Segment-Origin-ID": f"<urn:page:{number}>", "WARC-Segment-Total-Length": len(http) + len(payload) if last else None,
            }
            yield _record({k: fields[k] for k in ("WARC-Date", "WARC-Payload-Digest")} | more, bytes(part))


def _written(batches: Iterable[pa.RecordBatch], date: str, most: int) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            for record in records({c: batch[c][i].as_py() for c in batch.schema.names}, date, most):
                out.append(record)
                size += len(record)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Small where few pages are equal; Spark then broadcasts it, and no payload is shuffled.
    equal = stored(
        rows.groupBy("sha1").agg(F.count("*").alias("n"), F.max("page_id").alias("largest")).where("n > 1").drop("n"),
        "equal_payloads",
    )
    refers_to = F.when(F.col("largest") != F.coalesce("page_id", F.lit(-1)), F.col("largest"))
    rows = rows.join(equal, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))
    (
        rows.mapInArrow(functools.partial(_written, date=date, most=chunk_bytes), "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n").text(path)
    )


def _base32(sha1: Column) -> Column:
    """Base32 of 40 hexadecimal digits: five of them make four letters."""
    parts = [F.lpad(F.conv(F.substring(sha1, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunked record of a partition sorted by record and number.

    Each chunk goes into the running digest and is let go. Equal pages under one
    id have equal chunks; each number is then counted once, and the row repeated.
    """
    name, number, size, copies, digest = None, 0, 0, 0, None

    def row() -> pa.RecordBatch:
        values = {"name": name[0], "payload_bytes": size, "sha1": digest.hexdigest()}
        return pa.RecordBatch.from_pylist([values] * copies, schema)

    schema = pa.schema([("name", pa.string()), ("payload_bytes", pa.int64()), ("sha1", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            own, n = (batch["name"][i].as_py(), batch["digest"][i].as_py()), batch["number"][i].as_py()
            if own != name:
                if name is not None:
                    yield row()
                name, number, size, copies, digest = own, 0, 0, 0, hashlib.sha1()
            copies += n == 1
            if n > number:
                data = batch["payload"][i].as_buffer()
                digest.update(data)
                number, size = n, size + data.size
    if name is not None:
        yield row()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Sizes and digests of stored payloads are taken from the bytes read.
    """
    text = spark.read.option("lineSep", VERSION.decode()).text(path).where("value != ''")
    head = F.substring_index("value", "\r\n\r\n", 1)

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: <?(?:urn:page:|sha1:)?([^>\r]*)", 1)
        return F.when(found != "", found)

    parts = text.select(head.alias("head"), F.col("value").cast("binary").alias("raw")).select(
        field("WARC-Type").alias("type"), F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("name"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Payload-Digest").alias("digest"),
        field("WARC-Segment-Number").cast("int").alias("number"),
        F.col("raw").substr(F.octet_length("head") + 5, field("Content-Length").cast("int")).alias("block"),
    )
    # The block of a response begins with the HTTP header.
    http = F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)
    first = F.col("type") != "continuation"
    parts = parts.withColumn("http", F.when(first, http)).withColumn(
        "payload", F.when(first, F.col("block").substr(F.octet_length("http") + 5, F.octet_length("block"))).otherwise(F.col("block"))
    )
    length = F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")
    whole = parts.where("number is null").select(
        "name", F.when(F.col("type") == "revisit", length).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(_base32(F.sha1("payload"))).alias("payload_digest"),
        "type", "refers_to",
    )
    chunked = parts.where("number is not null").select("name", "digest", "number", "payload")
    chunked = chunked.repartition("name", "digest").sortWithinPartitions("name", "digest", "number")
    joined = chunked.mapInArrow(_joined, "name string, payload_bytes long, sha1 string").select(
        "name", "payload_bytes", _base32(F.col("sha1")), F.lit("response"), F.lit(None).cast("string")
    )
    return whole.union(joined).select(
        F.col("name").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path)
