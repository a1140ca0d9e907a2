"""Master data patching: the daily workbook over the base workbook.

All functions work on the id-label records of
:func:`martline.sources.masters.sheet_records` and match base and daily
rows by ``(sheet, id)``. Master sheets are small, so the patches are plain
joins; none of them drops an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions import replace_values
from martline.operators.relational import bounded_broadcast, fill_by_key, unique_key_violations, update_by_key, upsert_by_key
from martline.plans.warehouse import FACT_SCHEMA, Warehouse
from martline.sources.landed import master_sheet_rows
from martline.sources.masters import sheet_records

KEYS = ["sheet", "id"]

# Master labels up to this many are broadcast; more of them join by shuffle.
MASTER_BROADCAST_ROWS = 100_000


class MasterKeyError(ValueError):
    """A workbook repeats an id within a sheet, or has a row with no id."""


def _side(records: DataFrame, workbook: str) -> DataFrame:
    return records.where(F.col("workbook") == workbook).select("sheet", "id", "label")


def check_unique_ids(records: DataFrame) -> None:
    """Reject repeated or null ids within any sheet of either workbook."""
    bad = unique_key_violations(records.select("workbook", "sheet", "id"), ["workbook", "sheet", "id"]).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r['workbook']}/{r['sheet']} id={r['id']} x{r['n']}" for r in bad)
        raise MasterKeyError(f"master sheets must have unique, non-null ids: {listed}")


def upsert(records: DataFrame) -> DataFrame:
    """Daily non-null labels win, new ids are added, nothing is deleted."""
    return upsert_by_key(_side(records, "base"), _side(records, "daily"), KEYS)


def update(records: DataFrame) -> DataFrame:
    """Base ids only; a non-null daily label overwrites the base label."""
    return update_by_key(_side(records, "base"), _side(records, "daily"), KEYS)


def fill(records: DataFrame) -> DataFrame:
    """Base and daily ids; the base label wins, daily only fills base gaps."""
    return fill_by_key(_side(records, "base"), _side(records, "daily"), KEYS)


def change_log(records: DataFrame) -> DataFrame:
    """Ids the daily workbook adds or relabels: change, old_label, new_label.

    Labels compare as values: null to text is a change, null to null is not.
    """
    base = _side(records, "base").select("sheet", "id", F.col("label").alias("old_label"), F.lit(True).alias("_in_base"))
    patched = upsert(records).select("sheet", "id", F.col("label").alias("new_label"))
    joined = patched.join(base, KEYS, "left")
    return joined.where(
        F.col("_in_base").isNull() | ~F.col("old_label").eqNullSafe(F.col("new_label"))
    ).select(
        "sheet",
        "id",
        F.when(F.col("_in_base").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        "old_label",
        "new_label",
    )


HISTORY_COLUMNS = ["sheet", "id", "version", "label", "is_current"]


def next_versions(labels: DataFrame, history: DataFrame) -> DataFrame:
    """The versions that ``labels`` (sheet, id, label) add to a history: one for each id that is new or has another label than its latest version."""
    latest = history.groupBy(*KEYS).agg(F.max_by(F.struct("version", "label"), "version").alias("_last"))
    joined = labels.join(latest, KEYS, "left")
    changed = F.col("_last").isNull() | ~F.col("label").eqNullSafe(F.col("_last.label"))
    version = F.coalesce(F.col("_last.version"), F.lit(0)) + 1
    return joined.where(changed).select("sheet", "id", version.cast("int").alias("version"), "label")


def mark_current(versions: DataFrame) -> DataFrame:
    """Flag each id's highest version as current."""
    latest = versions.groupBy("sheet", "id").agg(F.max("version").alias("_latest"))
    return versions.join(latest, KEYS).select(
        "sheet", "id", F.col("version").cast("int").alias("version"), "label",
        (F.col("version") == F.col("_latest")).alias("is_current"),
    )


def master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: each master sheet patched by the daily workbook (ids checked first)."""
    records = sheet_records(master_sheet_rows(spark, tables_dir))
    check_unique_ids(records)
    return upsert(records)


def master_update_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: base labels overwritten by non-null daily labels; no ids added."""
    return update(sheet_records(master_sheet_rows(spark, tables_dir)))


def master_fill_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: union of base and daily ids; base labels win."""
    return fill(sheet_records(master_sheet_rows(spark, tables_dir)))


def master_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: ids the daily workbook adds or relabels, with old and new labels."""
    return change_log(sheet_records(master_sheet_rows(spark, tables_dir)))


HISTORY_SCHEMA = "sheet string, id bigint, version int, label string"


def create_history(spark: SparkSession, history_path: str) -> None:
    """Create an empty label-history table."""
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("errorifexists").parquet(history_path)


def append_history(history_path: str, labels: DataFrame) -> DataFrame:
    """Append to the history table at ``history_path`` what ``labels`` (sheet, id, label), the current ones, change.

    Old versions are never rewritten, and the same labels again add nothing. Returns
    the whole history with ``is_current`` derived on read.
    """
    spark = labels.sparkSession
    next_versions(labels, spark.read.schema(HISTORY_SCHEMA).parquet(history_path)).write.mode("append").parquet(history_path)
    return mark_current(spark.read.schema(HISTORY_SCHEMA).parquet(history_path))


def master_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: a versioned label history in the shared folder: the base labels, then those patched by the daily workbook."""
    from martline.session import fresh_dir

    records = sheet_records(master_sheet_rows(spark, tables_dir))
    path = fresh_dir(spark, "master-history")
    create_history(spark, path)
    append_history(path, _side(records, "base"))
    return append_history(path, upsert(records)).select(*HISTORY_COLUMNS)


# -- the same results in SQL (DuckDB), for the tests, over ``sheet_records`` -------------------------------

UPDATE_BY_KEY_SQL = """
SELECT b.sheet, b.id, coalesce(d.label, b.label) AS label
FROM (SELECT * FROM sheet_records WHERE workbook = 'base') b
LEFT JOIN (SELECT * FROM sheet_records WHERE workbook = 'daily') d ON b.sheet = d.sheet AND b.id = d.id
"""

FILL_BY_KEY_SQL = """
SELECT coalesce(b.sheet, d.sheet) AS sheet, coalesce(b.id, d.id) AS id, coalesce(b.label, d.label) AS label
FROM (SELECT * FROM sheet_records WHERE workbook = 'base') b
FULL JOIN (SELECT * FROM sheet_records WHERE workbook = 'daily') d ON b.sheet = d.sheet AND b.id = d.id
"""

CHANGE_LOG_SQL = """
SELECT p.sheet, p.id, CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.label AS old_label, p.label AS new_label
FROM masters p
LEFT JOIN (SELECT * FROM sheet_records WHERE workbook = 'base') b ON p.sheet = b.sheet AND p.id = b.id
WHERE b.id IS NULL OR b.label IS DISTINCT FROM p.label
"""

HISTORY_SQL = """
SELECT sheet, id, CAST(version AS INTEGER) AS version, label,
       version = max(version) OVER (PARTITION BY sheet, id) AS is_current
FROM (
  SELECT sheet, id, 1 AS version, label FROM sheet_records WHERE workbook = 'base'
  UNION ALL
  SELECT sheet, id, CASE WHEN change = 'added' THEN 1 ELSE 2 END, new_label FROM (""" + CHANGE_LOG_SQL + """) c
) v
"""


# -- labels stored in the fact versus the current masters ------------------------------

# Fact columns holding each master dimension's id and label, by sheet.
FACT_DIMENSIONS = {
    "master_category": ("category", "category_id", "category"),
    "master_payment_method": ("payment_method", "payment_method_id", "payment_method"),
    "master_shopping_mall": ("shopping_mall", "shopping_mall_id", "shopping_mall"),
}


def label_drift(fact: DataFrame, patched: DataFrame, relabel: dict[str, str]) -> DataFrame:
    """Fact labels that differ from the current patched master label.

    Fact rows are first counted per (dimension, id, stored label), so the
    join with the small master table sees one row per distinct label, not
    one per fact row. Only ids present in the patched sheet are compared;
    labels compare as values (null to text differs) and exactly. The
    category relabel the staging applies is applied to the master label
    before comparing.
    """
    stacked = fact.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(dim).alias("dimension"), F.col(id_col).alias("id"), F.col(label_col).alias("fact_label"))
                    for dim, id_col, label_col in FACT_DIMENSIONS.values()
                ]
            )
        ).alias("d")
    ).select("d.*")
    counted = (
        stacked.where(F.col("id").isNotNull())
        .groupBy("dimension", "id", "fact_label")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    sheet_to_dim = F.create_map(*[x for sheet, (dim, _, _) in FACT_DIMENSIONS.items() for x in (F.lit(sheet), F.lit(dim))])
    label = F.col("label")
    for old, new in relabel.items():
        label = F.when(
            (F.col("sheet") == "master_category") & (F.col("label") == F.lit(old)), F.lit(new)
        ).otherwise(label)
    current = patched.select(sheet_to_dim[F.col("sheet")].alias("dimension"), "id", label.alias("current_label"))
    joined = counted.join(bounded_broadcast(current, MASTER_BROADCAST_ROWS), ["dimension", "id"])
    return joined.where(~F.col("fact_label").eqNullSafe(F.col("current_label"))).select(
        "dimension", "id", "fact_label", "current_label", "fact_rows"
    )


def restated(fact: DataFrame, patched: DataFrame, relabel: dict[str, str]) -> DataFrame:
    """``fact`` with the current master label, null included, of every id that a patched sheet lists.

    ``patched`` has unique ids. Other labels, rows and columns stay as they are.
    """
    columns = fact.columns
    for sheet, (_, id_col, label_col) in FACT_DIMENSIONS.items():
        label = replace_values("label", relabel) if sheet == "master_category" else F.col("label")
        current = patched.where(F.col("sheet") == sheet).select(F.col("id").alias(id_col), F.struct(label.alias("label")).alias("_now"))
        fact = fact.join(bounded_broadcast(current, MASTER_BROADCAST_ROWS), id_col, "left")
        stored = F.when(F.col("_now").isNotNull(), F.col("_now.label")).otherwise(F.col(label_col))
        fact = fact.withColumn(label_col, stored).drop("_now")
    return fact.select(columns)


def restate_labels(warehouse: Warehouse, patched: DataFrame, relabel: dict[str, str]) -> str | None:
    """Give the whole committed fact its current labels; returns the new folder's id, or None if it has them already.

    Only folders that hold an outdated label are rewritten, all of them at once (:meth:`Warehouse.rewrite`).
    """
    patched = patched.cache()
    try:
        before = warehouse.fact_with_load_id()
        labels = [label for _, _, label in FACT_DIMENSIONS.values()]
        kept = before.select("*", F.struct(*labels).alias("_stored"))
        outdated = restated(kept, patched, relabel).where(~F.struct(*labels).eqNullSafe(F.col("_stored")))
        folders = outdated.select("load_id").distinct().cache()
        try:
            if folders.isEmpty():
                return None
            return warehouse.rewrite("fact", FACT_SCHEMA, lambda rows: restated(rows, patched, relabel), folders)
        finally:
            folders.unpersist()
    finally:
        patched.unpersist()


def fact_label_restatement(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-15") -> DataFrame:
    """Job: an initial and a daily load, then the fact restated with the labels that the daily workbook brought."""
    from martline.plans.retail import CATEGORY_RELABEL, new_warehouse, run_load

    warehouse = new_warehouse(spark, "restatement")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    run_load(spark, tables_dir, warehouse, run_date, "daily")
    restate_labels(warehouse, master_upsert(spark, tables_dir), CATEGORY_RELABEL)
    return warehouse.fact()


def fact_label_drift(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-15") -> DataFrame:
    """Job: after an initial and a daily load, fact rows whose stored master label
    differs from the current patched label."""
    from martline.plans.retail import CATEGORY_RELABEL, new_warehouse, run_load

    warehouse = new_warehouse(spark, "label-drift")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    run_load(spark, tables_dir, warehouse, run_date, "daily")
    records = sheet_records(master_sheet_rows(spark, tables_dir))
    check_unique_ids(records)
    return label_drift(warehouse.fact(), upsert(records), CATEGORY_RELABEL)


LABEL_DRIFT_SQL = """
SELECT dimension, id, fact_label, current_label, count(*) AS fact_rows
FROM (
  SELECT 'category' AS dimension, category_id AS id, category AS fact_label FROM fact
  UNION ALL SELECT 'payment_method', payment_method_id, payment_method FROM fact
  UNION ALL SELECT 'shopping_mall', shopping_mall_id, shopping_mall FROM fact
) f
JOIN (
  SELECT CASE sheet WHEN 'master_category' THEN 'category' WHEN 'master_payment_method' THEN 'payment_method'
                    ELSE 'shopping_mall' END AS dimension, id,
         CASE WHEN sheet = 'master_category' AND label = 'Food & Beverage' THEN 'Food and Beverage' ELSE label END AS current_label
  FROM masters
) m USING (dimension, id)
WHERE f.id IS NOT NULL AND f.fact_label IS DISTINCT FROM m.current_label
GROUP BY ALL
"""

LABEL_RESTATEMENT_SQL = """
SELECT invoice_no, invoice_date, user_id, full_name, gender_id, gender, category_id,
       CASE WHEN c.id IS NULL THEN category WHEN c.label = 'Food & Beverage' THEN 'Food and Beverage' ELSE c.label END AS category,
       quantity, price, payment_method_id, CASE WHEN p.id IS NULL THEN payment_method ELSE p.label END AS payment_method,
       shopping_mall_id, CASE WHEN m.id IS NULL THEN shopping_mall ELSE m.label END AS shopping_mall
FROM fact
LEFT JOIN (SELECT * FROM masters WHERE sheet = 'master_category') c ON c.id = category_id
LEFT JOIN (SELECT * FROM masters WHERE sheet = 'master_payment_method') p ON p.id = payment_method_id
LEFT JOIN (SELECT * FROM masters WHERE sheet = 'master_shopping_mall') m ON m.id = shopping_mall_id
"""
