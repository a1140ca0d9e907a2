"""Text files read as numbered lines, and expected files checked against a listing.

Line position is the identity of a row in the toll members, so numbering
must follow file order even when Spark splits a large file into many
tasks. Within one task the ids from ``monotonically_increasing_id`` are
consecutive, and one split of a file is read by one task from its first
line to its last. So :func:`scan_lines` aggregates, per split, its line
count and its first id (one small row per split, not per line), and a
running sum per file gives the lines of the earlier splits. A line's
number is its id minus the first id of its split plus that sum. The
numbering is a broadcast join against the split table: no line is
shuffled, nothing passes through the driver, and it happens straight
after the scan, before any filter. Both passes read the same file splits
in the same order, so the ids agree.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.operators.relational import bounded_broadcast


def relative_path_col(path: Column, root: str | None) -> Column:
    """``path`` with everything up to and including ``root/`` removed (JVM-side)."""
    if not root:
        return path
    return F.regexp_replace(path, "^.*?" + re.escape(root.strip("/")) + "/", "")


# File splits up to this many are broadcast; more of them join by shuffle.
BROADCAST_SPLITS = 1_000_000


def scan_lines(spark: SparkSession, path: str, root: str | None = None, folders: Sequence[str] = ()) -> DataFrame:
    """``(source, line_no, line)`` for every line of the text files under ``path``, at any depth.

    Lines end at LF only; a CR before it stays part of the line. ``source``
    is each file's path relative to ``root`` when given. Where the files lie in one folder per value
    of some columns, as :func:`martline.sinks.text.write_ordered_lines` leaves them, ``folders`` names those columns, and they
    take the place of ``source``.
    """
    reader = spark.read.option("lineSep", "\n")
    if folders:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in ("value", *folders)]))
        names = [F.col(c) for c in folders]
    else:
        reader = reader.option("recursiveFileLookup", "true")
        # Paths are encoded as in an address, where a plus stands for itself.
        decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        names = [relative_path_col(decoded, root).alias("source")]
    raw = (
        reader.text(path)
        .select(
            *names,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per file split: few next to the lines.
    numbered = raw.join(bounded_broadcast(offsets, BROADCAST_SPLITS), ["_file", "_start"])
    return numbered.select(
        *(folders or ["source"]),
        (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("long").alias("line_no"),
        "line",
    )


def missing_files(spark: SparkSession, expected: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Rows of ``expected`` whose file (relative to ``root``) is absent or empty under ``root``.

    The listing comes from Spark's ``binaryFile`` source with only the
    ``path`` and ``length`` columns, so no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .where(F.col("length") > 0)
        .select(relative_path_col(F.col("path"), root).alias(path_col))
    )
    return expected.join(listing, path_col, "left_anti")
