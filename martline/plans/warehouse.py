"""Warehouse tables with all-or-nothing loads on plain Parquet folders.

Layout below a root folder::

    fact/load_id=<id>/              rows appended by one load
    run_log/                        one row per committed load
    versions/                       one row per published table version
    staging/load_id=<id>/           the staged rows of that load
    quarantine/load_id=<id>/        rows the staging rejected
    mart_gender/load_id=<id>/       the mart rebuilt after that load
    loose_staging/load_id=<id>/     streamed rows without an invoice number (price as text)
    invoice_staging/load_id=<id>/   streamed rows with an invoice number (price as text)
    invoice_arrivals/load_id=<id>/  first arrival time of each invoice a stream loaded
    rewrites/                       one row per folder whose rows a later one holds instead

Every load writes into folders named by its own fresh ``load_id`` and
touches nothing else. The run log is the commit record: a load becomes
visible only once its log row is written, which happens after its fact
append has fully succeeded. Readers keep fact rows whose ``load_id`` is in
the log (a semi-join on the partition column against the broadcast log, so
rows of uncommitted folders never show). A load stopped half-way therefore leaves an unread
folder behind, and a rerun appends the same rows once: no row is lost or
doubled, and no file of an earlier run has to be deleted.

"Replacing" the staging table or a mart writes a new version folder and then
publishes it in the ``versions`` log; the current version of a table is its
latest published one, so a replace that stops half-way leaves the previous
version current.

Committed rows can also be rewritten, to compact small files or to change
stored labels (:meth:`Warehouse.rewrite`). The new files go to a folder of
their own. One file in the ``rewrites`` log then names that folder and all those it
stands for, so readers see the old rows or the new ones, never both and never neither.
One rewrite of a table runs at a time; loads may go on beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("gender_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shopping_mall_id", T.LongType()),
        T.StructField("shopping_mall", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Staged rows before the price is parsed (text), kept by the streamed load to
# compare later lines with.
STAGING_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("gender_name", T.StringType())
        if f.name == "gender"
        else T.StructField("price", T.StringType())
        if f.name == "price"
        else f
        for f in FACT_SCHEMA.fields
    ]
)

# First arrival time of each invoice loaded by a stream.
ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("invoice_no", T.StringType()), T.StructField("first_received_at", T.TimestampNTZType())]
)

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

REWRITES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("replaces", T.StringType()),
    ]
)

# Compacted files have about this size, or this many rows if that is less: one task sorts and writes
# a file, and holds its rows in memory (about 1 GB for this many rows of the fact).
FILE_BYTES = 256 << 20
FILE_ROWS = 4_000_000

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)


def _with_load_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("load_id", T.StringType())])


# The load id of the empty seed version; it is never written to the run log.
UNCOMMITTED_SEED = "L0seed"


def new_load_id(run_ts: dt.datetime) -> str:
    """A load id that sorts in run order and never repeats."""
    return f"L{run_ts.strftime('%Y%m%d%H%M%S%f')}{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Warehouse:
    """The fact, run log, staging, quarantine and mart tables below ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # -- creating --------------------------------------------------------------

    def create(self) -> "Warehouse":
        """Lay down empty fact and run-log tables so that readers never meet a missing path.

        The fact gets an empty version under a load id that is never
        committed, so it never shows through.
        """
        seeds = [
            (FACT_SCHEMA, f"{self.path('fact')}/load_id={UNCOMMITTED_SEED}"),
            (STAGING_TEXT_SCHEMA, f"{self.path('loose_staging')}/load_id={UNCOMMITTED_SEED}"),
            (STAGING_TEXT_SCHEMA, f"{self.path('invoice_staging')}/load_id={UNCOMMITTED_SEED}"),
            (ARRIVALS_SCHEMA, f"{self.path('invoice_arrivals')}/load_id={UNCOMMITTED_SEED}"),
            (RUN_LOG_SCHEMA, self.path("run_log")),
            (VERSIONS_SCHEMA, self.path("versions")),
            (REWRITES_SCHEMA, self.path("rewrites")),
        ]

        def seed(schema: T.StructType, path: str) -> None:
            self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)

        # Independent small writes: submitted together as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
            for done in [pool.submit(seed, schema, path) for schema, path in seeds]:
                done.result()
        return self

    # -- reading -------------------------------------------------------------

    def _read(self, table: str, schema: T.StructType) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path(table))
                .parquet(self.path(table))
            )
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def run_log(self) -> DataFrame:
        """Committed loads: load_id, run_ts, run_date, mode, rows_inserted."""
        log = self._read("run_log", RUN_LOG_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return log

    def run_log_view(self) -> DataFrame:
        """The run log numbered in run order (run_seq 1, 2, ...)."""
        # One row per load: the log is metadata, so one ordered window is cheap.
        order = Window.orderBy("run_ts", "load_id")
        return self.run_log().select(
            F.row_number().over(order).cast("bigint").alias("run_seq"),
            "run_ts",
            "run_date",
            "mode",
            "rows_inserted",
        )

    def run_log_view_with_ids(self) -> DataFrame:
        """:meth:`run_log_view` with each load's id."""
        order = Window.orderBy("run_ts", "load_id")
        return self.run_log().select(
            "load_id",
            F.row_number().over(order).cast("bigint").alias("run_seq"),
            "run_ts",
            "run_date",
            "mode",
            "rows_inserted",
        )

    def has_committed_load(self) -> bool:
        return self.run_log().limit(1).count() > 0

    def current_folders(self, table: str) -> DataFrame:
        """The ``load_id`` of every folder of ``table`` that readers see: committed, and not rewritten since.

        One short row per load: Spark broadcasts it for as long as its files are small.
        """
        ids = self.run_log().select("load_id")
        rewrites = self._read("rewrites", REWRITES_SCHEMA)
        if rewrites is None:
            return ids
        rewrites = rewrites.where(F.col("table_name") == table)
        ids = ids.union(rewrites.select("load_id").distinct())
        return ids.join(rewrites.select(F.col("replaces").alias("load_id")), "load_id", "left_anti")

    def fact_with_load_id(self) -> DataFrame:
        current = self.current_folders("fact")  # before the files are listed, so that all of its folders are found
        fact = self._read("fact", _with_load_id(FACT_SCHEMA))
        if fact is None:
            return self.spark.createDataFrame([], _with_load_id(FACT_SCHEMA))
        return fact.join(current, "load_id", "left_semi")

    def fact(self) -> DataFrame:
        """The committed fact table (14 columns)."""
        return self.fact_with_load_id().select(*FACT_COLUMNS)

    def fact_of_other_loads(self, mode: str) -> DataFrame:
        """The committed fact without the folders that loads of ``mode`` wrote; folders rewritten since are included."""
        loads = self.run_log().where(F.col("mode") == mode).select("load_id")
        return self.fact_with_load_id().join(loads, "load_id", "left_anti").select(*FACT_COLUMNS)

    def appended_by(self, load_id: str) -> DataFrame:
        """The fact rows one committed load appended, as they were then."""
        return self.read_version("fact", load_id, FACT_SCHEMA)

    def committed_rows(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed versions of an append-style side table (``schema`` columns)."""
        current = self.current_folders(table)
        rows = self._read(table, _with_load_id(schema))
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.join(current, "load_id", "left_semi").select(*schema.fieldNames())

    def read_version(self, table: str, load_id: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/load_id={load_id}")

    def all_versions(self, table: str, schema: T.StructType) -> DataFrame:
        """Every version of a replaced table, with its id as ``load_id``."""
        return self._read(table, _with_load_id(schema))

    def versions(self, table: str) -> DataFrame:
        """``(table_name, version_id, published_at)`` of every published version of ``table``."""
        log = self._read("versions", VERSIONS_SCHEMA)
        if log is None:
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return log.where(F.col("table_name") == table)

    def latest_version_id(self, table: str) -> str | None:
        """The id of the latest published version of ``table`` (None when there is none)."""
        newest = F.max_by("version_id", F.struct("published_at", "version_id"))
        return self.versions(table).agg(newest).first()[0]

    def current_version(self, table: str, schema: T.StructType) -> DataFrame:
        """The latest published version of ``table`` (empty when none was published)."""
        version = self.latest_version_id(table)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.read_version(table, version, schema)

    def latest_commit(self) -> str | None:
        """The load that ran last."""
        return self.run_log().agg(F.max_by("load_id", F.struct("run_ts", "load_id"))).first()[0]

    def latest_commit_before(self, load_id: str) -> str | None:
        """The load that ran last, apart from ``load_id``."""
        others = self.run_log().where(F.col("load_id") != load_id)
        return others.agg(F.max_by("load_id", F.struct("run_ts", "load_id"))).first()[0]

    # -- writing -------------------------------------------------------------

    def write_version(self, df: DataFrame, table: str, load_id: str) -> None:
        """Write ``df`` as the version of ``table`` that belongs to ``load_id`` (not yet published)."""
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/load_id={load_id}")

    def replace(self, df: DataFrame, table: str, version_id: str) -> None:
        """Replace ``table``: write ``df`` as a new version, then publish it as current."""
        self.write_version(df, table, version_id)
        published = [(table, version_id, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(published, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("versions")
        )

    def append_fact(self, rows: DataFrame, load_id: str) -> int:
        """Write ``rows`` as the fact rows of ``load_id``; returns how many were written.

        The count is observed on the write itself, so the rows are computed
        once and the number is exactly what landed in the files. Each task
        sorts its rows by invoice date before writing.
        """
        obs = Observation(f"append_{load_id}")
        observed = rows.select(*FACT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
        # Files sorted by date inside each task: row-group statistics then let
        # date filters on the fact skip most of each file.
        observed.sortWithinPartitions("invoice_date").write.mode("errorifexists").parquet(
            f"{self.path('fact')}/load_id={load_id}"
        )
        return int(obs.get["rows"])

    def commit(self, load_id: str, run_ts: dt.datetime, run_date: str, mode: str, rows_inserted: int) -> None:
        """Append the run-log row that makes ``load_id`` visible."""
        row = [(load_id, run_ts, dt.date.fromisoformat(run_date), mode, int(rows_inserted))]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("run_log"))

    # -- rewriting -------------------------------------------------------------

    def rewrite(
        self, table: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame], folders: DataFrame | None = None
    ) -> str:
        """Put ``change(rows)`` in the place of the committed rows of ``table``; returns the new folder's id.

        ``folders`` (``load_id``) limits it to some of the current folders. They are fixed
        first, so a load that commits meanwhile stays as it is. A rewrite that
        stops half-way changes nothing, and can be repeated. The old files are left for
        readers that are still at work.
        """
        load_id = "R" + new_load_id(dt.datetime.now(dt.timezone.utc))
        plan = f"{self.path('rewrite_plans')}/{load_id}"
        (folders if folders is not None else self.current_folders(table)).select("load_id").write.parquet(plan)
        chosen = self.spark.read.schema("load_id string").parquet(plan)
        rows = self._read(table, _with_load_id(schema)).join(chosen, "load_id", "left_semi").select(*schema.fieldNames())
        self.write_version(change(rows), table, load_id)
        # A single file: all folders are replaced at once.
        log = chosen.select(F.lit(table).alias("table_name"), F.lit(load_id).alias("load_id"), F.col("load_id").alias("replaces"))
        log.coalesce(1).write.mode("append").parquet(self.path("rewrites"))
        return load_id

    def folder_sizes(self, table: str) -> DataFrame:
        """``(load_id, files, bytes)`` of the current folders of ``table``, from a listing."""
        current = self.current_folders(table)
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.path(table))
            .select(F.regexp_extract("path", "/load_id=([^/]+)/", 1).alias("load_id"), "length")
        )
        sizes = listing.groupBy("load_id").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        return sizes.join(current, "load_id", "left_semi")

    def compact(
        self,
        table: str = "fact",
        schema: T.StructType = FACT_SCHEMA,
        order: Sequence[str] = ("invoice_date", "invoice_no"),
        file_bytes: int = FILE_BYTES,
        file_rows: int = FILE_ROWS,
    ) -> str | None:
        """Rewrite folders of small files as files of about ``file_bytes`` or ``file_rows``, sorted by ``order``.

        Rows stay the same, repeated ones included. Folders whose files have half the wanted size or rows on
        average are left alone. Returns the new folder's id, or None where nothing would become fewer.
        """
        rows = self._read(table, _with_load_id(schema)).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
        sizes = self.folder_sizes(table).join(rows, "load_id", "left").fillna(0, ["rows"])
        small = sizes.where((F.col("bytes") < F.col("files") * (file_bytes / 2)) & (F.col("rows") < F.col("files") * (file_rows / 2)))
        found = small.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("files", "bytes", "rows")]).first()
        wanted = max(-(-found["bytes"] // file_bytes), -(-found["rows"] // file_rows))
        if found["files"] <= wanted:
            return None

        def gathered(rows: DataFrame) -> DataFrame:
            # The hash spreads rows that share a date and have no invoice number.
            keys = [*order, F.xxhash64(*schema.fieldNames())]
            return rows.repartitionByRange(wanted, *keys).sortWithinPartitions(*order)

        return self.rewrite(table, schema, gathered, small)
