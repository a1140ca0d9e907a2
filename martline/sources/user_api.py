"""User API pages: parsing fetched JSON bodies, and fetching pages in parallel.

A page body is ``{"users": [{"id", "firstName", "lastName", ...}], "total",
"skip", "limit"}``. A fetch is *good* when its status is 200 and its body
parses as a JSON object holding a ``users`` array; every other fetch (an
error status, an HTML error page, a body cut off mid-transfer) yields no
users and is reported by :func:`page_errors`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions import full_name
from martline.sources.landed import read_table

USER_ELEMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
    ]
)
PAGE_BODY = T.StructType([T.StructField("users", T.ArrayType(USER_ELEMENT))])


def _with_users(pages: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("body"), PAGE_BODY, {"mode": "PERMISSIVE"})
    users = F.when(F.col("status") == 200, parsed.getField("users"))
    return pages.withColumn("_users", users)


def page_records(pages: DataFrame) -> DataFrame:
    """One row per user element of each good page.

    Columns: fetch_id, url, pos (0-based index in the array), id,
    first_name, last_name. Text is kept exactly as sent; a missing key or a
    JSON null gives null. A user repeated across pages gives one row per
    occurrence.
    """
    return _with_users(pages).select(
        "fetch_id",
        "url",
        F.posexplode("_users").alias("pos", "u"),
    ).select(
        "fetch_id",
        "url",
        F.col("pos").cast("int").alias("pos"),
        F.col("u.id").alias("id"),
        F.col("u.firstName").alias("first_name"),
        F.col("u.lastName").alias("last_name"),
    )


def page_errors(pages: DataFrame) -> DataFrame:
    """Fetches that failed or returned an unusable body.

    reason is ``status`` for a non-200 status, else ``body``. recovered is
    true when a good fetch of the same URL happened later.
    """
    marked = _with_users(pages).select(
        "fetch_id", "url", "fetched_at", "status", F.col("_users").isNotNull().alias("good")
    )
    last_good = marked.where("good").groupBy("url").agg(F.max("fetched_at").alias("last_good_at"))
    bad = marked.where(~F.col("good"))
    return bad.join(last_good, "url", "left").select(
        "fetch_id",
        "url",
        "status",
        F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
        F.coalesce(F.col("last_good_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def user_dimension(pages: DataFrame) -> DataFrame:
    """One current record per user id, from the latest fetch that returned it.

    Ties on fetch time go to the higher fetch_id, then the higher position.
    records counts how many times the API returned the id.
    """
    records = page_records(pages).where(F.col("id").isNotNull())
    fetched = pages.select("fetch_id", "fetched_at")
    ranked = records.join(fetched, "fetch_id")
    latest = ranked.groupBy("id").agg(
        F.max_by(
            F.struct("first_name", "last_name", "fetch_id"),
            F.struct("fetched_at", "fetch_id", "pos"),
        ).alias("rec"),
        F.count(F.lit(1)).alias("records"),
    )
    return latest.select(
        "id",
        F.col("rec.first_name").alias("first_name"),
        F.col("rec.last_name").alias("last_name"),
        full_name("rec.first_name", "rec.last_name").alias("full_name"),
        "records",
        F.col("rec.fetch_id").alias("fetch_id"),
    )


def user_id_conflicts(pages: DataFrame) -> DataFrame:
    """User ids returned with two or more different (first, last) name pairs."""
    records = page_records(pages).where(F.col("id").isNotNull())
    pairs = records.groupBy("id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("id")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def page_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved API responses under ``path`` (one JSON document per file) as fetched pages.

    Each file counts as a fetch with status 200; ``url`` is the file path and
    ``fetched_at`` its modification time, so :func:`page_records` and
    :func:`user_dimension` apply unchanged.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.xxhash64("path").alias("fetch_id"),
        F.col("path").alias("url"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("content").cast("string").alias("body"),
    )


def user_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: flatten the fetched user pages into one row per user element."""
    return page_records(read_table(spark, tables_dir, "user_pages"))


def user_page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: failed or unusable user-page fetches and whether a retry recovered them."""
    return page_errors(read_table(spark, tables_dir, "user_pages"))


def user_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: one current record per user with the full name the fact uses."""
    return user_dimension(read_table(spark, tables_dir, "user_pages"))


def user_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: user ids the API returned with differing names."""
    return user_id_conflicts(read_table(spark, tables_dir, "user_pages"))


FETCH_RESULT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _urllib_fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None)  # None for non-HTTP schemes such as file://
            return (int(status) if status is not None else None), resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return int(exc.code), body, f"HTTP {exc.code}"
    except Exception as exc:  # network errors are data here, one per URL
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_pages(
    urls: DataFrame,
    url_col: str = "url",
    partitions: int | None = None,
    timeout: float = 30.0,
    fetch: Callable[[str, float], tuple[int | None, str | None, str | None]] | None = None,
) -> DataFrame:
    """Fetch every URL of a table in parallel: one row per URL with status, body, error.

    The URL table is spread over ``partitions`` tasks; each task fetches its
    URLs one by one and hands results back in Arrow batches, so no URL list
    or body passes through the driver. A failed fetch is a row with an
    error, not a failed job.
    """
    do_fetch = fetch or _urllib_fetch
    src = urls.select(F.col(url_col).alias("url"))
    if partitions:
        src = src.repartition(partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_url, out_status, out_body, out_error = [], [], [], []
            for url in batch.column(0).to_pylist():
                status, body, error = do_fetch(url, timeout) if url is not None else (None, None, "null url")
                out_url.append(url)
                out_status.append(status)
                out_body.append(body)
                out_error.append(error)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out_url, pa.string()),
                    pa.array(out_status, pa.int32()),
                    pa.array(out_body, pa.string()),
                    pa.array(out_error, pa.string()),
                ],
                names=["url", "status", "body", "error"],
            )

    return src.mapInArrow(run, FETCH_RESULT)


__all__ = [
    "page_records",
    "page_errors",
    "user_dimension",
    "user_id_conflicts",
    "fetch_pages",
]


# -- the same results in SQL (DuckDB), for the tests, over ``user_pages`` and ``page_records`` ---------------

PAGE_ERRORS_SQL = """
WITH m AS (
  SELECT fetch_id, url, fetched_at, status,
         CASE WHEN status = 200 AND json_valid(body)
              THEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.users') = 'ARRAY', false)
              ELSE false END AS good
  FROM user_pages)
SELECT b.fetch_id, b.url, b.status, CASE WHEN b.status <> 200 THEN 'status' ELSE 'body' END AS reason,
       EXISTS (SELECT 1 FROM m g WHERE g.good AND g.url = b.url AND g.fetched_at > b.fetched_at) AS recovered
FROM m b WHERE NOT b.good
"""

USER_DIMENSION_SQL = """
SELECT r.id, arg_max(r.first_name, (p.fetched_at, r.fetch_id, r.pos)) AS first_name,
       arg_max(r.last_name, (p.fetched_at, r.fetch_id, r.pos)) AS last_name,
       arg_max(r.first_name || ' ' || r.last_name, (p.fetched_at, r.fetch_id, r.pos)) AS full_name,
       count(*) AS records, arg_max(r.fetch_id, (p.fetched_at, r.fetch_id, r.pos)) AS fetch_id
FROM page_records r JOIN user_pages p USING (fetch_id)
WHERE r.id IS NOT NULL GROUP BY r.id
"""

USER_ID_CONFLICTS_SQL = """
SELECT id, sum(n) AS records, count(*) AS variants
FROM (SELECT id, first_name, last_name, count(*) AS n FROM page_records WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""
