"""Intermediate tables in the folder that all executors share, and the size of what goes to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.session import fresh_dir

#: Bytes of the rows that go to Python together.
BATCH_BYTES = 1 << 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and the
    work behind ``df`` is not repeated for each use.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about ``BATCH_BYTES``, unless the session has a bound of its own.

    Spark otherwise only counts rows. Ten thousand texts are tens of megabytes, and each
    task holds them several times over, in the JVM and in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))
