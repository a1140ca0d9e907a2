"""The retail star-schema load.

Flow of one load (initial or daily)::

    landed transactions --slice by run date--+
    user pages --parse--> users               |
    workbook rows --records--> masters -------+--> staging --> new invoices --> fact
    gender XML --parse--> genders ------------+        |                         |
                                                       +--> quarantine           +--> run log --> mart

The staging joins the five dimensions (left joins, a key listed k times
yields k rows, a null key matches nothing), drops rows equal in all 14
columns while the price is still its landed text, relabels one category,
parses the price and keeps positive prices. The fact append keeps staged
rows whose invoice number is not yet in the fact (exact text; rows with a
null invoice number always load). See :mod:`martline.plans.warehouse` for
how a load commits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions import full_name, parse_double, replace_values
from martline.operators.relational import (
    daily_slice,
    fits,
    history_slice,
    keep_positive,
    lookup_join,
    new_rows,
    revenue_by,
)
from martline.plans.masters import MASTER_BROADCAST_ROWS, check_unique_ids, upsert
from martline.plans.warehouse import FACT_COLUMNS, FACT_SCHEMA, STAGING_TEXT_SCHEMA, Warehouse, new_load_id
from martline.session import fresh_dir, shared_dir
from martline.sources.landed import TRANSACTION_COLUMNS, master_sheet_rows, read_table, read_transactions
from martline.sources.masters import MASTER_SHEETS, gender_records, require_master_inputs, sheet_records
from martline.sources.user_api import page_records

DEFAULT_RUN_DATE = "2024-03-15"

# The one category label the staging rewrites (whole-cell match only).
CATEGORY_RELABEL = {"Food & Beverage": "Food and Beverage"}

STAGING_COLUMNS = [
    "invoice_no",
    "invoice_date",
    "user_id",
    "full_name",
    "gender_id",
    "gender_name",
    "category_id",
    "category",
    "quantity",
    "price",
    "payment_method_id",
    "payment_method",
    "shopping_mall_id",
    "shopping_mall",
]

# Users up to this many are broadcast; more of them join by shuffle.
USER_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Dimensions:
    """The five lookup tables of a load, each ``(id, <label>)``."""

    users: DataFrame
    categories: DataFrame
    payments: DataFrame
    malls: DataFrame
    genders: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached dimension data."""
        for df in self.cached:
            df.unpersist()


def load_dimensions(
    spark: SparkSession, tables_dir: str, patched: bool, sheet_rows: DataFrame | None = None
) -> Dimensions:
    """Parse the master inputs; with ``patched`` the daily workbook is applied over the base.

    Each dimension is made distinct on (id, label) and its size is checked
    before it is marked for broadcast: the master sheets together (one check),
    the genders and the users. A dimension over its bound joins by shuffle.
    The checked dimensions are cached, so the check and the join read the
    inputs once; the independent checks run as concurrent Spark jobs.
    """
    rows = sheet_rows if sheet_rows is not None else master_sheet_rows(spark, tables_dir)
    records = sheet_records(rows)
    if patched:
        records = records.cache()
        sheets = upsert(records)
    else:
        sheets = records.where(F.col("workbook") == "base").select("sheet", "id", "label")
    sheets = sheets.distinct().cache()
    users = (
        page_records(read_table(spark, tables_dir, "user_pages"))
        .select("id", full_name("first_name", "last_name").alias("full_name"))
        .distinct()
        .cache()
    )
    genders = gender_records(read_table(spark, tables_dir, "gender_docs")).distinct().cache()

    with ThreadPoolExecutor(max_workers=4) as pool:
        ids_checked = pool.submit(check_unique_ids, records) if patched else None
        small_sheets = pool.submit(fits, sheets, MASTER_BROADCAST_ROWS)
        small_users = pool.submit(fits, users, USER_BROADCAST_ROWS)
        small_genders = pool.submit(fits, genders, MASTER_BROADCAST_ROWS)
        if ids_checked is not None:
            ids_checked.result()
        small_sheets, small_users, small_genders = small_sheets.result(), small_users.result(), small_genders.result()

    def sheet(name: str) -> DataFrame:
        label = MASTER_SHEETS[name]
        dim = sheets.where(F.col("sheet") == name).select("id", F.col("label").alias(label))
        return F.broadcast(dim) if small_sheets else dim

    return Dimensions(
        users=F.broadcast(users) if small_users else users,
        categories=sheet("master_category"),
        payments=sheet("master_payment_method"),
        malls=sheet("master_shopping_mall"),
        genders=F.broadcast(genders) if small_genders else genders,
        cached=(sheets, users, genders, records),
    )


SOURCE_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "received_at"]


def enrich(tx: DataFrame, dims: Dimensions, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join the five dimensions; returns the 14 staging columns (price as text)."""
    t = tx.select(*SOURCE_COLUMNS, *keep)
    j = lookup_join(t, dims.users, "user_id", "id", ["full_name"])
    j = lookup_join(j, dims.categories, "category_id", "id", ["category"])
    j = lookup_join(j, dims.payments, "payment_method_id", "id", ["payment_method"])
    j = lookup_join(j, dims.malls, "shopping_mall_id", "id", ["shopping_mall"])
    j = lookup_join(j, dims.genders, "gender_id", "id", ["gender_name"])
    return j.select(*STAGING_COLUMNS, *keep)


def finish(distinct: DataFrame) -> DataFrame:
    """Relabel the category, parse the price and keep positive prices."""
    relabelled = distinct.withColumn("category", replace_values("category", CATEGORY_RELABEL))
    parsed = relabelled.withColumn("price", parse_double("price"))
    return keep_positive(parsed, "price")


def clean(enriched: DataFrame) -> DataFrame:
    """Drop exact repeats (price still text), then :func:`finish`."""
    return finish(enriched.dropDuplicates())


def distinct_enriched(tx: DataFrame, dims: Dimensions) -> DataFrame:
    """The distinct 14-column staging rows (price still text) of a slice.

    Equal to ``enrich(tx, dims).dropDuplicates()``: every staging row is its
    source row's nine columns plus labels looked up by those columns, so two
    source rows that differ in any of the nine never meet, and with distinct
    dimensions one source row never yields two equal rows. De-duplicating the
    nine landed columns first shuffles narrower rows, before the joins, and
    the map-side partial step collapses re-sent copies within each task.
    """
    return enrich(tx.select(*SOURCE_COLUMNS).dropDuplicates(), dims)


def stage(tx: DataFrame, dims: Dimensions) -> DataFrame:
    """The staging rows of a transaction slice."""
    return finish(distinct_enriched(tx, dims)).select(*STAGING_COLUMNS)


def quarantine_reason() -> F.Column:
    """Why the staging would drop a row for its price: null, nan or not_positive."""
    return (
        F.when(F.col("price").isNull(), F.lit("null"))
        .when(F.trim(F.col("price")) == F.lit("NaN"), F.lit("nan"))
        .when(parse_double("price") <= 0, F.lit("not_positive"))
    )


def rejected_rows(tx: DataFrame) -> DataFrame:
    """Transaction rows the staging drops for their price, with the reason."""
    return tx.select(*TRANSACTION_COLUMNS, quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def to_fact_layout(staged: DataFrame) -> DataFrame:
    """Staging columns mapped onto the fact: ``gender_name`` is stored as ``gender``."""
    return staged.withColumnRenamed("gender_name", "gender").select(*FACT_COLUMNS)


def unseen_lines(tx: DataFrame, run_log: DataFrame) -> DataFrame:
    """The lines of ``tx`` that no committed load can have seen, from when they were received.

    A load covers its days as far as their lines had come in: an ``initial`` one what
    was dated and received before its run date, a ``catch_up`` one what was up to the end of its
    own, and a ``daily`` one its own day until that day was over.
    """
    loads = run_log.groupBy("run_date", "mode").agg(F.max("run_ts").alias("run_ts")).orderBy("run_ts").collect()  # days, not rows
    until, days = None, []
    for load in loads:
        if load["mode"] == "daily":
            days.append(load["run_date"])
        else:
            until, days = load["run_date"] + dt.timedelta(days=int(load["mode"] == "catch_up")), []
    day, received = F.col("invoice_date"), F.col("received_at")
    midnight = lambda date: date.cast("timestamp_ntz")
    seen = F.lit(False)
    if until is not None:
        seen = (day < F.lit(until)) & (received < midnight(F.lit(until)))
    if days:
        seen = seen | (day.isin(days) & (received < midnight(F.date_add(day, 1))))
    return tx.where(~F.coalesce(seen, F.lit(False)))


MART_SCHEMA = T.StructType(
    [T.StructField("gender", T.StringType()), T.StructField("total_transactions", T.DecimalType(38, 2))]
)


def gender_mart(fact: DataFrame) -> DataFrame:
    """Revenue by gender over the whole fact: ``(gender, total_transactions)``."""
    return revenue_by(fact, ["gender"]).withColumnRenamed("revenue", "total_transactions")


def publish_mart(warehouse: Warehouse, mart: DataFrame, load_id: str) -> str:
    """Replace the gender mart by ``mart``, the state after ``load_id``; returns the new version's id.

    Each attempt writes a version of its own, so one that stopped half-way is no obstacle.
    """
    version = f"{load_id}.{uuid.uuid4().hex[:8]}"
    warehouse.replace(mart.coalesce(1), "mart_gender", version)
    return version


def mart_load(warehouse: Warehouse) -> str | None:
    """The load whose state the current gender mart shows."""
    version = warehouse.latest_version_id("mart_gender")
    return version and version.split(".")[0]


def add_to_gender_mart(previous: DataFrame, appended: DataFrame) -> DataFrame:
    """The mart after appending rows, from the previous mart and the appended rows only.

    Sums are associative, so adding each group's new amount to its previous
    total equals a rebuild from the whole fact (a group whose amounts are all
    null stays null), while reading only the appended rows.
    """
    return (
        previous.unionByName(gender_mart(appended))
        .groupBy("gender")
        .agg(F.sum("total_transactions").cast("decimal(38,2)").alias("total_transactions"))
    )


def staging_text_schema() -> T.StructType:
    """The 14 staging columns before parsing: price still as its landed text."""
    return STAGING_TEXT_SCHEMA


def _staging_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("gender_name", T.StringType()) if f.name == "gender" else f for f in FACT_SCHEMA.fields]
    )


class LoadInterrupted(RuntimeError):
    """Raised by a stop hook to end a load part-way (used to rehearse restarts)."""


@dataclass(frozen=True)
class LoadResult:
    load_id: str
    mode: str
    run_ts: dt.datetime
    rows_inserted: int


def run_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse,
    run_date: str,
    mode: str,
    stop_at: Callable[[str], None] | None = None,
    quarantine: bool = False,
    received_before: str | None = None,
) -> LoadResult:
    """One load: ``initial`` stages the history before ``run_date`` with base masters;
    ``daily`` stages the rows of ``run_date`` with masters patched by the daily
    workbook; ``catch_up`` stages, with the same masters, everything up to and including ``run_date``
    that earlier loads cannot have seen (:func:`unseen_lines`). Staged rows with unseen invoices are appended, the load is
    committed to the run log, then the gender mart is rebuilt. With ``received_before`` (a date) the load
    sees only the lines that had landed by then.

    ``stop_at`` is called with each step name once the step is done; raising
    from it stops the load there. With ``quarantine`` the rows dropped for
    their price are also written beside the staging table.
    """
    if mode not in ("initial", "daily", "catch_up"):
        raise ValueError(f"unknown load mode {mode!r}")
    step = stop_at or (lambda _name: None)
    run_ts = dt.datetime.now(dt.timezone.utc)
    load_id = new_load_id(run_ts)

    tx = read_transactions(spark, tables_dir)
    if received_before is not None:
        tx = tx.where(F.col("received_at") < F.lit(received_before).cast("timestamp_ntz"))
    if mode == "initial":
        batch = history_slice(tx, "invoice_date", run_date)
    elif mode == "daily":
        batch = daily_slice(tx, "invoice_date", run_date)
    else:
        batch = unseen_lines(tx, warehouse.run_log()).where(F.col("invoice_date") <= F.lit(run_date).cast("date"))
    sheet_rows = master_sheet_rows(spark, tables_dir).cache()
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            inputs_checked = pool.submit(require_master_inputs, spark, tables_dir, sheet_rows)
            dims_loaded = pool.submit(load_dimensions, spark, tables_dir, mode != "initial", sheet_rows)
            inputs_checked.result()  # stops the load, before anything is written, if inputs are missing
            dims = dims_loaded.result()
        try:
            warehouse.replace(stage(batch, dims), "staging", load_id)
        finally:
            dims.release()
    finally:
        sheet_rows.unpersist()
    if quarantine:
        warehouse.replace(rejected_rows(batch), "quarantine", load_id)
    step("staging")

    staged = to_fact_layout(warehouse.read_version("staging", load_id, _staging_schema()))
    # Into an empty fact every staged row is new; otherwise keep the unseen invoices.
    unseen = new_rows(staged, warehouse.fact(), ["invoice_no"]) if warehouse.has_committed_load() else staged
    inserted = warehouse.append_fact(unseen, load_id)
    step("fact_append")

    warehouse.commit(load_id, run_ts, run_date, mode, inserted)
    step("run_log")

    publish_mart(warehouse, gender_mart(warehouse.fact()), load_id)
    step("mart")
    return LoadResult(load_id, mode, run_ts, inserted)


def scheduled_run(spark: SparkSession, tables_dir: str, warehouse: Warehouse, run_date: str) -> LoadResult:
    """The scheduled entry point: initial mode until a load has committed, daily after."""
    mode = "daily" if warehouse.has_committed_load() else "initial"
    return run_load(spark, tables_dir, warehouse, run_date, mode)


# -- jobs ----------------------------------------------------------------------


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a new folder below the shared folder."""
    return Warehouse(spark, fresh_dir(spark, purpose)).create()


def retail_staging_table(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: stage the history slice and replace the staging table with it."""
    warehouse = new_warehouse(spark, "staging")
    dims = load_dimensions(spark, tables_dir, patched=False)
    batch = history_slice(read_transactions(spark, tables_dir), "invoice_date", run_date)
    load_id = new_load_id(dt.datetime.now(dt.timezone.utc))
    warehouse.replace(stage(batch, dims), "staging", load_id)
    dims.release()
    return warehouse.read_version("staging", load_id, _staging_schema()).select(*STAGING_COLUMNS)


def retail_initial_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: first load into an empty warehouse; returns the fact table after it."""
    warehouse = new_warehouse(spark, "initial-load")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    return warehouse.fact()


def retail_daily_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: initial load, then the daily load of ``run_date``; returns the rows the daily load appended."""
    warehouse = new_warehouse(spark, "daily-load")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    daily = run_load(spark, tables_dir, warehouse, run_date, "daily")
    return warehouse.appended_by(daily.load_id)


def load_run_log(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: an initial and a daily load on an empty warehouse; returns the run log."""
    warehouse = new_warehouse(spark, "run-log")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    run_load(spark, tables_dir, warehouse, run_date, "daily")
    return warehouse.run_log_view()


def retail_scheduled_run(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, runs: int = 3) -> DataFrame:
    """Job: the scheduled run repeated ``runs`` times on the same date; returns the run log."""
    warehouse = new_warehouse(spark, "scheduled")
    for _ in range(runs):
        scheduled_run(spark, tables_dir, warehouse, run_date)
    return warehouse.run_log_view()


class _StoppingWarehouse(Warehouse):
    """Stops an append after some of its files are written."""

    def append_fact(self, rows: DataFrame, load_id: str) -> int:
        some = rows.where(F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(2)) == 0)
        super().append_fact(some, load_id)
        raise LoadInterrupted("stopped part-way through the fact append")


def retail_load_restart(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: an initial load stopped part-way through its fact append, then the scheduled
    run started again on the same state; returns the fact.
    """
    warehouse = new_warehouse(spark, "restart")
    try:
        run_load(spark, tables_dir, _StoppingWarehouse(spark, warehouse.root), run_date, "initial")
    except LoadInterrupted:
        pass
    scheduled_run(spark, tables_dir, warehouse, run_date)
    return warehouse.fact()


def retail_catch_up_load(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, through_date: str = "2024-03-31"
) -> DataFrame:
    """Job: an initial load that saw what had landed by ``run_date``, then, all later runs having been missed, one load
    of everything up to ``through_date``, late lines for loaded days included; returns the rows it appended.
    """
    warehouse = new_warehouse(spark, "catch-up")
    run_load(spark, tables_dir, warehouse, run_date, "initial", received_before=run_date)
    return warehouse.appended_by(run_load(spark, tables_dir, warehouse, through_date, "catch_up").load_id)


def mart_history(warehouse: Warehouse) -> DataFrame:
    """The gender mart as published after each load, and how each total changed from the load before.

    A gender that the mart before lacks, or a null total, counts as 0 there.
    """
    versions = warehouse.versions("mart_gender").withColumn("load", F.substring_index("version_id", ".", 1))
    latest = versions.groupBy("load").agg(F.max_by("version_id", F.struct("published_at", "version_id")).alias("version_id"))
    runs = warehouse.run_log_view_with_ids().join(latest, F.col("load_id") == F.col("load"))
    runs = runs.select("run_seq", "run_date", F.col("version_id").alias("load_id"))
    marts = warehouse.all_versions("mart_gender", MART_SCHEMA).join(runs, "load_id")
    before = marts.select((F.col("run_seq") + 1).alias("_next"), F.col("gender").alias("_gender"), F.col("total_transactions").alias("_total"))
    joined = marts.join(before, (F.col("run_seq") == F.col("_next")) & F.col("gender").eqNullSafe(F.col("_gender")), "left")
    zero = F.lit(0).cast("decimal(38,2)")
    change = (F.coalesce("total_transactions", zero) - F.coalesce("_total", zero)).cast("decimal(38,2)")
    return joined.select("run_seq", "run_date", "gender", "total_transactions", change.alias("change"))


def gender_mart_history(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: two scheduled runs on ``run_date`` and one on each of the next two days; every published mart with its changes."""
    warehouse = new_warehouse(spark, "mart-history")
    first = dt.date.fromisoformat(run_date)
    for days in (0, 0, 1, 2):
        scheduled_run(spark, tables_dir, warehouse, (first + dt.timedelta(days=days)).isoformat())
    return mart_history(warehouse)


# -- the loaded fact shared by the mart and analysis jobs -------------------------

_LOADED: dict[tuple[str, str, str], str] = {}


def landed_state(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and times of the landed files, from their listing."""
    tables = ("customer_transaction", "user_pages", "master_sheets", "gender_docs")
    files = spark.read.format("binaryFile").load([f"{tables_dir.rstrip('/')}/{t}.parquet" for t in tables])
    state = F.sum(F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)"))
    return f"{tables_dir.rstrip('/')} {files.agg(state).first()[0]}"


def loaded_warehouse(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> Warehouse:
    """A warehouse holding the fact after an initial load of ``run_date``.

    Analysis jobs read the fact the way they would in production: from the
    committed table. Within one session the initial load runs once per
    (tables, run date) and later jobs read its committed fact, until the landed files change.
    """
    key = (landed_state(spark, tables_dir), run_date, shared_dir(spark))
    root = _LOADED.get(key)
    if root is not None:
        warehouse = Warehouse(spark, root)
        if warehouse.has_committed_load():
            return warehouse
    warehouse = new_warehouse(spark, "fact")
    run_load(spark, tables_dir, warehouse, run_date, "initial")
    _LOADED[key] = warehouse.root
    return warehouse


def loaded_fact(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The committed fact after an initial load of ``run_date`` (see :func:`loaded_warehouse`)."""
    return loaded_warehouse(spark, tables_dir, run_date).fact()


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the gender mart from the whole committed fact and replace the mart table."""
    version = publish_mart(warehouse, gender_mart(warehouse.fact()), warehouse.latest_commit() or "none")
    return warehouse.read_version("mart_gender", version, MART_SCHEMA)


def gender_revenue_mart(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: rebuild the revenue-by-gender mart from the whole fact table and replace the mart."""
    return refresh_mart(loaded_warehouse(spark, tables_dir, run_date))


def load_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Per committed load: rows staged, rows appended, and rows skipped as already loaded.

    The staged rows are counted from each load's staging version; the
    appended rows are the run log's observed count. A re-run of a daily load
    shows its whole batch as skipped except the rows without an invoice
    number.
    """
    staging = warehouse.spark.read.schema(
        T.StructType([*_staging_schema().fields, T.StructField("load_id", T.StringType())])
    ).parquet(warehouse.path("staging"))
    staged = staging.groupBy("load_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    log = warehouse.run_log_view_with_ids()
    return log.join(staged, "load_id", "left").select(
        "run_seq",
        "run_date",
        "mode",
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        "rows_inserted",
        (F.coalesce(F.col("staged_rows"), F.lit(0)) - F.col("rows_inserted")).cast("bigint").alias("skipped_rows"),
    )


def retail_load_reconciliation(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: initial, daily and repeated daily load; per load, staged, appended and skipped rows."""
    warehouse = new_warehouse(spark, "reconciliation")
    for _ in range(3):
        scheduled_run(spark, tables_dir, warehouse, run_date)
    return load_reconciliation(warehouse)


def rejected_rows_quarantine(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: stage the history slice and write the rows it drops for their price
    beside the staging table, with the reason; returns the quarantined rows."""
    warehouse = new_warehouse(spark, "quarantine")
    load_id = new_load_id(dt.datetime.now(dt.timezone.utc))
    batch = history_slice(read_transactions(spark, tables_dir), "invoice_date", run_date)
    dims = load_dimensions(spark, tables_dir, patched=False)
    warehouse.replace(stage(batch, dims), "staging", load_id)
    dims.release()
    warehouse.replace(rejected_rows(batch), "quarantine", load_id)
    return spark.read.parquet(f"{warehouse.path('quarantine')}/load_id={load_id}")
