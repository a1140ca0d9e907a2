"""Structured Streaming jobs over landing toll member lines.

* :func:`plaza_counts` keeps running pass counts per archive day and plaza
  from plaza lines (a stateful aggregation with checkpointed state).
* :func:`archive_consolidator` consolidates archives as their member lines
  land. Members of one archive may arrive in different micro-batches, so
  each batch first appends its lines to a landed-lines table partitioned by
  archive and then consolidates the archives it touched anew, reading
  just their folders. Their text files, one ordered file per archive, take the place of
  the earlier ones once the batch is logged. So every record appears once, also after a replayed
  batch or a new checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.functions import archive_date, field
from martline.operators.relational import fits
from martline.plans.toll import TSV_MEMBER, consolidate
from martline.sinks.text import write_ordered_lines
from martline.sources.lines import scan_lines

_LANDED = "member string, line_no bigint, line string, batch string, archive string"
_LISTING = "path string, modificationTime timestamp, length bigint, content binary, version string, archive string"

# Up to this many archives in one micro-batch are named for partition pruning.
PRUNE_ARCHIVES = 10_000


def plaza_counts(stream: DataFrame) -> DataFrame:
    """Running passes per (archive_date, plaza_id) from plaza TSV lines (null plaza is a value)."""
    plaza = stream.where(F.col("member") == TSV_MEMBER).select(
        archive_date(F.col("archive")).alias("archive_date"),
        field(F.translate(F.col("line"), "\r", ""), "\t", 6).try_cast("bigint").alias("plaza_id"),
    )
    return plaza.groupBy("archive_date", "plaza_id").agg(F.count(F.lit(1)).alias("passes"))


def archive_consolidator(lines_path: str, text_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: land the batch's lines, replace the text of the archives it touched."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Versions sort by time: the numbers of batches start again with a new checkpoint.
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        batch = batch.select("archive", "member", "line_no", "line").persist()
        try:
            batch.write.mode("errorifexists").partitionBy("archive").parquet(f"{lines_path}/batch={version}")
            touched = batch.select("archive").distinct()
            landed = spark.read.schema(_LANDED).parquet(lines_path).select("archive", "member", "line_no", "line")
            if fits(touched, PRUNE_ARCHIVES):
                # A micro-batch touches few archives: naming them prunes the landed lines to their folders.
                mine = landed.where(F.col("archive").isin([r["archive"] for r in touched.collect()]))
            else:
                mine = landed.join(touched, "archive", "left_semi")
            write_ordered_lines(consolidate(mine), f"{text_path}/version={version}", "archive", "line_no", "line")
            # A single file: the texts of all touched archives are replaced at once.
            log = touched.select("archive", F.lit(version).alias("version"))
            log.coalesce(1).write.mode("append").parquet(f"{text_path}_log")
        finally:
            batch.unpersist()

    return run


def _current_versions(spark: SparkSession, text_path: str) -> DataFrame:
    """(archive, version): which version holds each archive's text. One row per archive."""
    log = spark.read.schema("archive string, version string").parquet(f"{text_path}_log")
    return log.groupBy("archive").agg(F.max("version").alias("version"))


def current_consolidation(spark: SparkSession, text_path: str) -> DataFrame:
    """The records of every archive's current text file: ``(archive, line_no, line)``."""
    current = _current_versions(spark, text_path)
    lines = scan_lines(spark, text_path, folders=["version", "archive"])
    return lines.join(current, ["archive", "version"], "left_semi").select("archive", "line_no", "line")


def current_text_files(spark: SparkSession, text_path: str) -> DataFrame:
    """``(archive, path)``: the one text file that holds each archive's lines as far as they have landed."""
    current = _current_versions(spark, text_path)
    listing = spark.read.format("binaryFile").schema(_LISTING).option("pathGlobFilter", "part-*").load(text_path)
    return listing.join(current, ["archive", "version"], "left_semi").select("archive", "path")


def start_archive_stream(
    stream: DataFrame, lines_path: str, text_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(archive_consolidator(lines_path, text_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
