"""Master data readers: worksheet rows of the master workbooks and the gender XML.

Worksheets arrive as numbered rows of cell texts (see
:mod:`martline.sources.workbook` for reading ``.xlsx`` files into that
shape). Row 1 of a sheet is a title, row 2 the header (``id`` and the label
column), data starts on row 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions import blank_to_null, parse_bigint
from martline.sources.landed import master_sheet_rows, read_table

# The three master sheets of each workbook, and the label column each one carries.
MASTER_SHEETS = {
    "master_category": "category",
    "master_payment_method": "payment_method",
    "master_shopping_mall": "shopping_mall",
}


def workbook_role(path: F.Column) -> F.Column:
    """The folder holding a workbook: ``landing/base/masters.xlsx`` is ``base``."""
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def sheet_records(rows: DataFrame) -> DataFrame:
    """Id-label records of every worksheet: one row per data row with a non-blank cell.

    Columns: workbook (``base`` or ``daily``), sheet, id (first cell parsed,
    spaces trimmed; malformed fails), label (second cell as stored, null if
    blank), label_column (the header's second cell).
    """
    header = rows.where(F.col("row_no") == 2).select(
        "workbook", "sheet", F.get(F.col("cells"), 1).alias("label_column")
    )
    data = rows.where((F.col("row_no") > 2) & F.exists("cells", lambda c: c.isNotNull()))
    return data.join(F.broadcast(header), ["workbook", "sheet"], "left").select(
        workbook_role(F.col("workbook")).alias("workbook"),
        "sheet",
        parse_bigint(F.get(F.col("cells"), 0), "sheet id").alias("id"),
        blank_to_null(F.get(F.col("cells"), 1)).alias("label"),
        "label_column",
    )


def master_sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: every master sheet of both workbooks as id-label records."""
    return sheet_records(master_sheet_rows(spark, tables_dir))


def sheet_dimension(records: DataFrame, workbook: str, sheet: str) -> DataFrame:
    """One sheet of one workbook as a two-column dimension ``(id, <label column>)``."""
    label = MASTER_SHEETS[sheet]
    return records.where((F.col("workbook") == workbook) & (F.col("sheet") == sheet)).select(
        "id", F.col("label").alias(label)
    )


GENDER_XML_SCHEMA = T.StructType(
    [
        T.StructField(
            "gender",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_id", T.StringType()),
                        T.StructField("name", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def gender_records(docs: DataFrame) -> DataFrame:
    """``(id, gender_name)`` for every ``<gender>`` that is a direct child of a root.

    The whole document is parsed as one row (the root is the row element), so
    genders nested deeper, such as inside ``<retired>``, are not picked up.
    Names keep their surrounding spaces; an empty or missing ``<name>`` is
    null; a missing or non-numeric id fails the job.
    """
    parsed = docs.select(
        F.from_xml(
            F.col("content"),
            GENDER_XML_SCHEMA,
            {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"},
        ).alias("doc")
    )
    genders = parsed.select(F.inline(F.coalesce(F.col("doc.gender"), F.array().cast(GENDER_XML_SCHEMA["gender"].dataType))))
    return genders.select(
        parse_bigint(F.col("_id"), "gender id").alias("id"),
        F.nullif(F.col("name"), F.lit("")).alias("gender_name"),
    )


def gender_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, gender_name)`` from XML files under ``path``, one document per file."""
    docs = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("content").cast("string").alias("content"))
    )
    return gender_records(docs)


def gender_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the gender XML master as id and name records."""
    return gender_records(read_table(spark, tables_dir, "gender_docs"))


EXPECTED_WORKBOOKS = ("landing/base/masters.xlsx", "landing/daily/masters.xlsx")
EXPECTED_GENDER_XML = "landing/base/genders.xml"


def missing_master_inputs(
    spark: SparkSession,
    sheet_rows: DataFrame,
    gender_docs: DataFrame,
    workbooks: tuple[str, ...] = EXPECTED_WORKBOOKS,
    gender_xml: str = EXPECTED_GENDER_XML,
) -> DataFrame:
    """Expected master inputs that are absent: ``(path, sheet)``; sheet null for the XML.

    A sheet is present when any of its rows landed (a header-only sheet
    counts); the XML is present when a document with its path landed.
    """
    expected = spark.createDataFrame(
        [(wb, sh) for wb in workbooks for sh in MASTER_SHEETS] + [(gender_xml, None)],
        "path string, sheet string",
    )
    present = sheet_rows.select(F.col("workbook").alias("path"), "sheet").distinct().unionByName(
        gender_docs.select("path", F.lit(None).cast("string").alias("sheet"))
    )
    missing = expected.join(
        present,
        (expected["path"] == present["path"]) & expected["sheet"].eqNullSafe(present["sheet"]),
        "left_anti",
    )
    return missing


class MissingInputsError(RuntimeError):
    """Raised before a load starts when expected master inputs are absent."""


def require_master_inputs(spark: SparkSession, tables_dir: str, sheet_rows: DataFrame | None = None) -> None:
    """Stop with an error naming every absent master input."""
    rows = sheet_rows if sheet_rows is not None else master_sheet_rows(spark, tables_dir)
    missing = missing_master_inputs(spark, rows, read_table(spark, tables_dir, "gender_docs").select("path"))
    absent = missing.limit(100).collect()
    if absent:
        names = ", ".join(f"{r['path']}" + (f" [{r['sheet']}]" if r["sheet"] else "") for r in absent)
        raise MissingInputsError(f"master inputs missing: {names}")


def missing_master_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: report expected master inputs that are absent."""
    return missing_master_inputs(
        spark, master_sheet_rows(spark, tables_dir), read_table(spark, tables_dir, "gender_docs")
    )


MISSING_INPUTS_SQL = """
SELECT e.path, e.sheet
FROM (VALUES ('landing/base/masters.xlsx', 'master_category'), ('landing/base/masters.xlsx', 'master_payment_method'),
             ('landing/base/masters.xlsx', 'master_shopping_mall'), ('landing/daily/masters.xlsx', 'master_category'),
             ('landing/daily/masters.xlsx', 'master_payment_method'), ('landing/daily/masters.xlsx', 'master_shopping_mall'),
             ('landing/base/genders.xml', NULL)) e(path, sheet)
WHERE NOT EXISTS (SELECT 1 FROM master_sheets m WHERE m.workbook = e.path AND m.sheet = e.sheet)
  AND NOT (e.sheet IS NULL AND EXISTS (SELECT 1 FROM gender_docs g WHERE g.path = e.path))
"""
