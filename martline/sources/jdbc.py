"""Relational database tables read in parallel through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int | str,
    upper: int | str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``column``.

    ``column`` is numeric, date or timestamp. Spark splits ``[lower, upper)``
    into equal strides; the first range is open below and also takes the
    rows where ``column`` is null, and the last range is open above, so every
    row is read exactly once whatever the bounds. Filters applied to the
    result (``.where(...)``) are pushed into each range query.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_predicates(
    spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict[str, str] | None = None
) -> DataFrame:
    """Read ``table`` with one parallel query per predicate.

    The predicates must cover every row exactly once (for example disjoint
    ranges plus an ``IS NULL`` case); each becomes the ``WHERE`` clause of
    one task's query.
    """
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
