"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_ordered_lines(df: DataFrame, path: str, group_col: str, order_col: str, line_col: str, partitions: int | None = None) -> None:
    """Write ``line_col`` as headerless, unquoted text: one folder with one file per group, lines in order.

    Groups are spread over tasks, and each group is sorted and written by one task.
    """
    laid_out = df.select(group_col, order_col, line_col).repartition(*([partitions] if partitions else []), group_col)
    (
        laid_out.sortWithinPartitions(group_col, order_col)
        .select(F.col(group_col), F.col(line_col).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(path)
    )
