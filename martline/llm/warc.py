"""Keep web captures in an archive that stores equal payloads once.

An archive is two tables. ``records`` has one row per capture with its exact WARC header block, and the SHA-256
of its payload as an address. ``payloads`` has the bytes behind each address, once. Joining the two gives every record
back as it was, whether its header calls it a ``response`` or a ``revisit`` of an earlier one. What is read is
hashed again, so a damaged payload stops the job instead of passing for a capture.

:func:`write_files` and :func:`read_files` exchange whole records with ordinary WARC files.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import written
from martline.operators.relational import bounded_broadcast

#: Payloads with copies (an address and a page number each) that are sent to every executor; more join by shuffle.
MAX_BROADCAST_COPIED = 500_000

_LINE = "\r\n"
_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers carry it."""
    digits = F.upper(F.sha1(payload))
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(captured_at: dt.datetime) -> Column:
    """The header block of a record, from page_id, url, bytes, sha1 and response (the page it revisits, or null)."""
    revisit = F.col("response").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))

    def page(number: Column) -> Column:
        return F.concat(F.lit(f"<{_PAGE}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    # A line break within an address would end its header.
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page(F.col("response"))), line("WARC-Profile", F.lit(_SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
    )


def header(name: str) -> Column:
    """A field of the column ``headers``; null where it is absent."""
    found = F.regexp_extract("headers", rf"(?i)\r\n{name}:[ \t]*([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def page_number(name: str) -> Column:
    """The page that a header field names."""
    return F.regexp_extract(header(name), f"{_PAGE}([0-9-]+)", 1).try_cast("bigint")


@dataclass(frozen=True)
class Archive:
    """``records`` (headers, address) and ``payloads`` (address, payload)."""

    records: DataFrame
    payloads: DataFrame


def _stored_once(rows: DataFrame, copied: DataFrame) -> DataFrame:
    """(address, payload) of ``rows``, each address once; ``copied`` holds the addresses on several rows."""
    single = rows.join(copied, "address", "left_anti")
    return single.unionByName(rows.join(copied, "address", "left_semi").dropDuplicates(["address"]))


def archive(pages: DataFrame, captured_at: dt.datetime | None = None) -> Archive:
    """Archive the ``html`` of every row of ``pages`` (page_id, url, html) in UTF-8; null is an empty payload.

    Among equal payloads, the one with the largest page_id is the response, and the others revisit it. Rows that
    share that page_id too are responses alike; without any page_id, so are all. The payload is
    stored once in every case. Other columns are left out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    addressed = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.unhex(F.sha2("payload", 256)))
    captures = written(addressed.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")), "warc-captures")
    copied = written(captures.groupBy("address").agg(F.count("*").alias("n"), F.max("page_id").alias("last")).where("n > 1").drop("n"), "warc-copied")
    copied = bounded_broadcast(copied, MAX_BROADCAST_COPIED)
    linked = captures.join(copied, "address", "left").withColumn("response", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last")))
    records = linked.select(_headers(captured_at or dt.datetime.now(dt.timezone.utc)).alias("headers"), "address")
    payloads = _stored_once(addressed.select("address", "payload"), copied.select("address"))
    return Archive(written(records, "warc-records"), written(payloads, "warc-payloads"))


def restored(kept: Archive) -> DataFrame:
    """Every record of an archive with its full payload: ``headers`` and ``payload``.

    A payload that is missing, or differs from its address, fails the job.
    """
    rows = kept.records.join(kept.payloads, "address", "left")
    sound = F.coalesce(F.unhex(F.sha2("payload", 256)) == F.col("address"), F.lit(False))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))).cast("binary")
    return rows.select("headers", F.when(sound, F.col("payload")).otherwise(damaged).alias("payload"))


def write_files(records: DataFrame, path: str) -> None:
    """Write ``records`` (headers, payload in UTF-8) as gzipped WARC files in the new folder ``path``.

    A revisit has an empty block, as its header says.
    """
    block = F.when(header("Content-Length") == "0", F.lit("")).otherwise(F.col("payload").cast("string"))
    whole = records.select(F.concat("headers", F.lit(_LINE), block).alias("value"))
    whole.write.option("lineSep", _LINE * 2).option("compression", "gzip").text(path)


def _parsed(data: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    while first := data.readline():
        if not first.strip():
            continue
        lines, length = [first], 0
        while (line := data.readline()).strip():
            lines.append(line)
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length":
                length = int(value)
        yield b"".join(lines).decode(), data.read(length)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The records (``headers``, ``payload``) of the WARC files in a folder, gzipped or plain.

    A file is read by one task, so it must fit into its memory; records pass one by one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content.as_py())
                packed = raw.getbuffer()[:2] == b"\x1f\x8b"
                for headers, payload in _parsed(gzip.GzipFile(fileobj=raw) if packed else raw):
                    yield pa.RecordBatch.from_pydict({"headers": [headers], "payload": [payload]})

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, "headers string, payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all web pages, then read the archive back: what kind of record each page has, and its payload's digest."""
    records = restored(archive(spark.read.parquet(f"{tables}/pages.parquet")))
    return records.select(
        page_number("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        page_number("WARC-Refers-To").alias("refers_to"),
    )
