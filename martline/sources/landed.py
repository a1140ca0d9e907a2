"""Landed tables: declared schemas and typed readers.

Each landed table is a Parquet dataset ``<tables_dir>/<name>.parquet``. The
readers declare the schema instead of inferring it, so a drifted column type
fails at the scan rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions import parse_double

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("gender_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("shopping_mall_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

USER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MASTER_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

GENDER_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

TOLL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "customer_transaction": TRANSACTION_SCHEMA,
    "user_pages": USER_PAGES_SCHEMA,
    "master_sheets": MASTER_SHEETS_SCHEMA,
    "gender_docs": GENDER_DOCS_SCHEMA,
    "toll_lines": TOLL_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction lines, as stored (price still as its text)."""
    return read_table(spark, tables_dir, "customer_transaction")


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Transactions with ``price`` parsed to a double (trimmed; NaN to null).

    Every row is kept; a price text that is not a number fails the job.
    """
    return raw.select(*[parse_double("price").alias("price") if c == "price" else F.col(c) for c in TRANSACTION_COLUMNS])


def transactions_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the landed transaction lines with a declared schema and a parsed price."""
    return typed_transactions(read_transactions(spark, tables_dir))


def toll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered toll member lines, one row per (archive, member, line_no).

    A key repeated by a re-delivery is an exact copy; the toll jobs aggregate
    by key (``max`` of the line, distinct line numbers) so copies never count
    twice, without paying a separate de-duplication shuffle here.
    """
    return read_table(spark, tables_dir, "toll_lines")


def master_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet rows, one per (workbook, sheet, row_no)."""
    return read_table(spark, tables_dir, "master_sheets").dropDuplicates(["workbook", "sheet", "row_no"])
