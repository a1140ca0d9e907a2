"""Data-quality reports over the landed transactions.

These read the landed table as stored (price still as text) and explain
what the load will do with it: repeated lines, invoice numbers that differ
only in case or spaces, late arrivals, ids with no master record, and a
per-column profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.plans.masters import upsert
from martline.sources.landed import TRANSACTION_COLUMNS, master_sheet_rows, read_table, read_transactions
from martline.sources.masters import gender_records, sheet_records
from martline.sources.user_api import page_records


def quality_report(tx: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values and, for price, bad values.

    A single aggregation pass computes every column's counts (the distinct
    counts share one expand-and-aggregate plan), then the wide row is
    unpivoted into one row per column.
    """
    price = F.trim(F.col("price"))
    parsed = price.try_cast("double")
    bad_price = F.sum(
        F.when(price.isNotNull() & ((price == "NaN") | (parsed <= 0)), 1).otherwise(0)
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in TRANSACTION_COLUMNS:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    aggs.append(bad_price.alias("price__bad"))
    wide = tx.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__distinct`, {('`price__bad`' if c == 'price' else '0L')}"
        for c in TRANSACTION_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(TRANSACTION_COLUMNS)}, {stack}) AS (column_name, nulls, distinct_values, bad_values)", "rows"
    ).select(
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        F.col("bad_values").cast("long").alias("bad_values"),
    )


def duplicate_rows(tx: DataFrame) -> DataFrame:
    """Rows landed more than once (all ten columns equal, nulls equal), with the copy count."""
    return tx.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def invoice_key_variants(tx: DataFrame) -> DataFrame:
    """Invoice numbers written more than one way (surrounding spaces, letter case)."""
    normalised = F.translate(F.trim(F.col("invoice_no")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    spellings = (
        tx.where(F.col("invoice_no").isNotNull())
        .groupBy(normalised.alias("normalised_no"), "invoice_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("normalised_no")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def late_arrivals(tx: DataFrame, late_days: int = 2) -> DataFrame:
    """Per invoice date with a late line: all rows, late rows and the longest delay in days."""
    delay = F.datediff(F.to_date(F.col("received_at")), F.col("invoice_date"))
    per_date = (
        tx.where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((delay >= late_days).cast("long")).alias("late_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )
    return per_date.where(F.col("late_rows") > 0)


def unmatched_dimension_ids(tx: DataFrame, dims: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Transaction ids with no record in their dimension: (dimension, id, rows).

    ``dims`` maps a dimension name to (transaction column, DataFrame of ids).
    Ids are first counted per (dimension, id) so each dimension's anti-join
    sees one row per id rather than one per transaction.
    """
    names = list(dims)
    stacked = tx.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(dims[n][0]).alias("id")) for n in names])
        ).alias("d")
    ).select("d.dimension", "d.id")
    counted = stacked.where(F.col("id").isNotNull()).groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(
        DataFrame.unionByName,
        [dims[n][1].select(F.lit(n).alias("dimension"), F.col("id")).where(F.col("id").isNotNull()) for n in names],
    ).distinct()
    return counted.join(known, ["dimension", "id"], "left_anti")


# -- jobs ----------------------------------------------------------------------


def transaction_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: per-column profile of the landed transactions."""
    return quality_report(read_transactions(spark, tables_dir))


def duplicate_transaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: transaction rows landed more than once, with their copy counts."""
    return duplicate_rows(read_transactions(spark, tables_dir))


def invoice_key_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: invoice numbers the exact-text load treats as different invoices."""
    return invoice_key_variants(read_transactions(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: late transaction lines per invoice date."""
    return late_arrivals(read_transactions(spark, tables_dir))


def unmatched_dimension_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: transaction ids with no user, gender, category, payment method or mall record."""
    records = sheet_records(master_sheet_rows(spark, tables_dir))
    patched = upsert(records)

    def sheet(name: str) -> DataFrame:
        return patched.where(F.col("sheet") == name).select("id")

    dims = {
        "user": ("user_id", page_records(read_table(spark, tables_dir, "user_pages")).select("id")),
        "gender": ("gender_id", gender_records(read_table(spark, tables_dir, "gender_docs")).select("id")),
        "category": ("category_id", sheet("master_category")),
        "payment_method": ("payment_method_id", sheet("master_payment_method")),
        "shopping_mall": ("shopping_mall_id", sheet("master_shopping_mall")),
    }
    return unmatched_dimension_ids(read_transactions(spark, tables_dir), dims)


__all__ = [
    "quality_report",
    "duplicate_rows",
    "invoice_key_variants",
    "late_arrivals",
    "unmatched_dimension_ids",
]


# -- the same results in SQL (DuckDB), for the tests, over the landed tables ------------------------------

TYPED_TRANSACTIONS_SQL = """
SELECT invoice_no, invoice_date, user_id, gender_id, category_id, quantity,
       CASE WHEN isnan(CAST(trim(price) AS DOUBLE)) THEN NULL ELSE CAST(trim(price) AS DOUBLE) END AS price,
       payment_method_id, shopping_mall_id, received_at
FROM customer_transaction
"""

DUPLICATE_ROWS_SQL = """
SELECT invoice_no, invoice_date, user_id, gender_id, category_id, quantity, price, payment_method_id,
       shopping_mall_id, received_at, count(*) AS copies
FROM customer_transaction GROUP BY ALL HAVING count(*) >= 2
"""

INVOICE_KEY_VARIANTS_SQL = """
SELECT translate(trim(invoice_no), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalised_no, count(DISTINCT invoice_no) AS spellings, count(*) AS rows
FROM customer_transaction WHERE invoice_no IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT invoice_no) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT invoice_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - invoice_date >= 2) AS late_rows,
       CAST(max(CAST(received_at AS DATE) - invoice_date) AS INTEGER) AS max_delay_days
FROM customer_transaction WHERE invoice_date IS NOT NULL
GROUP BY invoice_date HAVING count(*) FILTER (WHERE CAST(received_at AS DATE) - invoice_date >= 2) > 0
"""

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(DISTINCT {c}) AS distinct_values,
       {"count(*) FILTER (WHERE trim(price) = 'NaN' OR TRY_CAST(trim(price) AS DOUBLE) <= 0)" if c == "price" else "0"} AS bad_values
FROM customer_transaction"""
    for c in TRANSACTION_COLUMNS
)

REJECTED_ROWS_SQL = """
SELECT *, CASE WHEN price IS NULL THEN 'null' WHEN trim(price) = 'NaN' THEN 'nan' ELSE 'not_positive' END AS reason
FROM customer_transaction
WHERE invoice_date < DATE '{run_date}'
  AND (price IS NULL OR trim(price) = 'NaN' OR CAST(trim(price) AS DOUBLE) <= 0)
"""

UNMATCHED_DIMENSION_IDS_SQL = """
WITH ids AS (
  SELECT 'user' AS dimension, user_id AS id FROM customer_transaction UNION ALL
  SELECT 'gender', gender_id FROM customer_transaction UNION ALL
  SELECT 'category', category_id FROM customer_transaction UNION ALL
  SELECT 'payment_method', payment_method_id FROM customer_transaction UNION ALL
  SELECT 'shopping_mall', shopping_mall_id FROM customer_transaction
), known AS (
  SELECT 'user' AS dimension, id FROM page_records UNION
  SELECT 'gender', id FROM gender_records UNION
  SELECT 'category', id FROM masters WHERE sheet = 'master_category' UNION
  SELECT 'payment_method', id FROM masters WHERE sheet = 'master_payment_method' UNION
  SELECT 'shopping_mall', id FROM masters WHERE sheet = 'master_shopping_mall'
)
SELECT i.dimension, i.id, count(*) AS rows FROM ids i
WHERE i.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = i.dimension AND k.id = i.id)
GROUP BY 1, 2
"""
