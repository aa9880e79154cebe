"""WARC archives written and read as tables of record chunks.

A page's payload travels as rows of record id and chunk number, of bounded
size. Digests are carried from chunk to chunk, so no task holds a whole large
record; in the archive its chunks become a response record and continuations.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import slices, write_stage
from quarry.session import fresh_path
from quarry.sources.tables import read_table

CHUNK_CHARS = 1 << 20
_VERSION = "WARC/1.1\r\nWARC-Warcinfo-ID: "
_RECORD_END = "\r\n\r\n"
_PAGE = "urn:page:"

_CHUNKS = "page_id long, record long, chunk int, last boolean, data binary"
_DIGESTS = "page_id long, record long, payload_bytes long, payload_digest string"


def chunk_rows(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replace ``payload`` by rows of ``chunk`` (from 0), ``last`` and ``data``, in order; an empty payload has one."""
    last = F.floor((F.greatest(F.char_length("payload"), F.lit(1)) - 1) / chunk_chars).cast("int")
    rows = pages.withColumn("final", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("final"))))
    data = F.when(F.col("final") == 0, F.col("payload")).otherwise(
        F.col("payload").substr(F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)))
    return rows.withColumns({"last": F.col("chunk") == F.col("final"), "data": data.cast("binary")}).drop("payload", "final")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and SHA-1 of every payload, from its chunks in order."""
    running, size = hashlib.sha1(), 0
    for batch in slices(batches, "data"):
        rows = []
        for page, record, chunk, last, data in zip(*(batch.column(c) for c in ("page_id", "record", "chunk", "last", "data"))):
            if chunk.as_py() == 0:
                running, size = hashlib.sha1(), 0
            part = data.as_buffer()
            running.update(part)
            size += part.size
            if last.as_py():
                rows.append((page.as_py(), record.as_py(), size, base64.b32encode(running.digest()).decode()))
        yield pa.RecordBatch.from_pylist([dict(zip(_digest_schema.names, row)) for row in rows], _digest_schema)


_digest_schema = pa.schema([("page_id", pa.int64()), ("record", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string())])


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add size and digest of each payload, and for a repeated one the page and record that have it first."""
    digests = write_stage(chunk_rows(pages.drop("url")).mapInArrow(_digest, _DIGESTS), "payloads")
    same = ["payload_digest", "payload_bytes"]
    named = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "record"))
    firsts = write_stage(digests.where(F.col("payload_bytes") >= least_bytes).groupBy(*same).agg(
        F.min(named).alias("first")), "originals")
    known = digests.join(firsts, same, "left").select(
        "record", *same, F.when(F.col("first.page_id") != F.col("page_id"), F.col("first")).alias("refers_to"))
    return pages.join(known, "record")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` gets a response record, the others revisit records
    that refer to it. Every row gets a record of its own, also if it repeats
    another's id and payload. A null ``html`` is an empty payload. Every record names
    the archive's random id in its first header, which also separates records
    safely: no payload can hold it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"), F.monotonically_increasing_id().alias("record"))
    rows = _with_originals(write_stage(rows, "records"), least_bytes)
    again = F.col("refers_to").isNotNull()
    chunks = chunk_rows(rows.withColumn("payload", F.when(again, "").otherwise(F.col("payload"))), chunk_chars)
    urn = lambda page, record, part=F.lit(""): F.concat(
        F.lit(f"<{_PAGE}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), record, part, F.lit(">"))
    http = F.when(F.col("chunk") == 0, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes",
        F.lit(_RECORD_END))).otherwise("")
    split = ~(F.col("last") & (F.col("chunk") == 0))
    fields = {
        "WARC-Type": F.when(F.col("chunk") > 0, "continuation").when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": urn("page_id", "record", F.when(F.col("chunk") > 0, F.concat(F.lit("#"), "chunk")).otherwise("")),
        "WARC-Date": F.lit(datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        # White space and control characters would end the header.
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(again, urn("refers_to.page_id", "refers_to.record")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Origin-ID": F.when(F.col("chunk") > 0, urn("page_id", "record")),
        "WARC-Segment-Number": F.when(split, (F.col("chunk") + 1).cast("string")),
        "WARC-Segment-Total-Length": F.when(split & F.col("last"), F.col("payload_bytes").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length("data")).cast("string"),
    }
    lines = F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    start = f"{_VERSION}<urn:uuid:{uuid.uuid4()}>\r\n"
    record = F.concat(F.lit(start), lines, F.lit(_RECORD_END), http, F.col("data").cast("string"))
    chunks.select(record.alias("value")).write.text(path, compression="gzip", lineSep=_RECORD_END)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Record chunks of an archive that ``write_archive`` made.

    Returns ``page_id, record, chunk, last, data`` with the payload bytes, and
    from the headers ``record_type, refers_to, declared_bytes, declared_digest``.
    """
    first = spark.read.text(path, lineSep="\r\n").where(F.startswith("value", F.lit("WARC-Warcinfo-ID: "))).head()
    if first is None:
        return spark.createDataFrame([], f"{_CHUNKS}, record_type string, refers_to long, declared_bytes long, "
                                         "declared_digest string")
    start = f"WARC/1.1\r\n{first.value}\r\n"
    records = spark.read.text(path, lineSep=_RECORD_END + start).select(
        F.when(F.startswith("value", F.lit(start)), F.substr("value", F.lit(len(start) + 1))).otherwise(
            F.col("value")).alias("value"))
    head = F.substring_index("value", _RECORD_END, 1)
    records = records.select("value", head.alias("head"))
    field = lambda name, pattern: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(_RECORD_END) + 1,
                        field("Content-Length", r"(\d+)").cast("int"))
    chunk = F.coalesce(field("WARC-Segment-Number", r"(\d+)").cast("int") - 1, F.lit(0))
    parsed = records.select(
        field("WARC-Record-ID", rf"<{_PAGE}(-?\d+):[#\d]+>").cast("long").alias("page_id"),
        field("WARC-Record-ID", rf"<{_PAGE}-?\d*:(\d+)[#\d]*>").cast("long").alias("record"),
        chunk.alias("chunk"), field("WARC-Type", r"(\w+)").alias("record_type"), block.alias("block"),
        field("WARC-Refers-To", rf"<{_PAGE}(-?\d+):\d+>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("declared_digest"),
        (field("WARC-Segment-Number", r"(\d+)").isNull() | field("WARC-Segment-Total-Length", r"(\d+)").isNotNull()).alias("last"))
    http = F.when(F.col("chunk") == 0, F.concat(F.substring_index(F.col("block").cast("string"), _RECORD_END, 1),
                                                F.lit(_RECORD_END))).otherwise("")
    return parsed.withColumn("http", http).select(
        "page_id", "record", "chunk", "last",
        F.substring("block", F.octet_length("http") + 1, F.lit(2**31 - 1)).alias("data"), "record_type", "refers_to",
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).try_cast("long").alias("declared_bytes"), "declared_digest")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Size, digest, record type and original of every page of an archive.

    Digests of responses are computed again from the stored payload. Only
    payloads of several chunks are shuffled, to bring their chunks in order.
    """
    records = read_archive(spark, path)
    again = records.where("record_type = 'revisit'").select(
        "page_id", F.col("declared_bytes").alias("payload_bytes"), F.col("declared_digest").alias("payload_digest"),
        "record_type", "refers_to")
    stored = records.where("record_type != 'revisit'").select("page_id", "record", "chunk", "last", "data")
    split = stored.where("NOT (chunk = 0 AND last)").repartition("record").sortWithinPartitions("record", "chunk")
    whole = stored.where("chunk = 0 AND last")
    responses = whole.mapInArrow(_digest, _DIGESTS).unionByName(split.mapInArrow(_digest, _DIGESTS))
    return responses.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
                            F.lit(None).cast("long").alias("refers_to")).unionByName(again)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and read the archive back."""
    path = fresh_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return archived_pages(spark, path)
