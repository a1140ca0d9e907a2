"""Global ranks without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. :func:`global_row_number` instead range-sorts the data across all
tasks, checkpoints the sorted result (so both passes below see the same
partitioning), counts the rows of each sorted partition, and adds to each
row's position within its partition the number of rows in earlier
partitions. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with a 1-based ``name`` column in the given total order, and the row count.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    from martline.session import shared_dir

    shared_dir(spark)  # makes sure a checkpoint folder is set
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_part"], r["n"]) for r in sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)], "_part int, _offset long"
    )
    total = sum(n for _, n in counts)
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_seq"))
    ranked = sorted_df.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + local).cast("long"))
    return ranked.drop("_part", "_seq", "_offset"), total


def ntile_of(row_number: Column, total: int, buckets: int) -> Column:
    """The ``ntile(buckets)`` group (1-based) of a 1-based row number among ``total`` rows.

    Groups are consecutive, their sizes differ by at most one, and the
    larger groups come first.
    """
    if total <= 0:
        return F.lit(None).cast("int")
    size, extra = divmod(total, buckets)
    big = extra * (size + 1)
    in_big = F.floor((row_number - 1) / F.lit(size + 1)) + 1
    in_small = F.lit(extra) + F.floor((row_number - F.lit(big) - 1) / F.lit(max(size, 1))) + 1
    return F.when(row_number <= F.lit(big), in_big).otherwise(in_small).cast("int")
