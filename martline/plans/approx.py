"""Approximate and predictive analyses.

* distinct customers per mall and day from mergeable HLL sketches
  (``hll_sketch_agg``): each task builds a small sketch per group and only
  sketches cross the shuffle, however many rows a hot group holds;
* invoice-amount quantiles from ``percentile_approx``, whose per-task
  summaries merge with a bounded rank error;
* heavy users from counts pre-combined in every task, so the shuffle
  carries one partial count per (task, user);
* a robust seasonal daily revenue forecast per mall.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions import line_amount
from martline.plans.marts import invoice_totals
from martline.plans.retail import DEFAULT_RUN_DATE, loaded_fact
from martline.sources.landed import read_transactions

# log2 of the HLL sketch size: 4096 registers, about 1.6% standard error.
HLL_LG_K = 12


def approx_distinct_customers(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per (invoice_date, shopping_mall_id)."""
    rows = tx.where(F.col("invoice_date").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("invoice_date", "shopping_mall_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("customers_est")
    )


def approx_quantiles(values: DataFrame, col: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column (rank error about 1/accuracy), as doubles."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    names = [f"p{round(p * 100)}" for p in probs]
    return values.where(F.col(col).isNotNull()).agg(q.alias("q")).select(
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_users(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding more than ``share`` of all landed lines (null users count in the total).

    The total is one count job; per-user counts are pre-combined in each task,
    so the shuffle carries one partial count per task and user.
    """
    total = tx.count()
    per_user = tx.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_user.where(F.col("rows") > F.lit(share * total)).select(
        "user_id",
        F.col("rows").cast("double").alias("rows_est"),
        (F.col("rows") / F.lit(total)).cast("double").alias("share_est"),
    )


def revenue_forecast(fact: DataFrame, horizon_days: int = 14, weeks: int = 8, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Forecast daily revenue per mall for the ``horizon_days`` from ``as_of``.

    A robust seasonal-naive model: each future day gets the median revenue of
    the same weekday over the last ``weeks`` weeks before ``as_of``, with days
    without sales counted as zero. The median keeps a few bulk or luxury
    lines from dragging a whole week of forecasts. Each mall's history is a
    fixed ``7 * weeks`` days, so the per-mall work is bounded and malls
    forecast in parallel.
    """
    start = dt.date.fromisoformat(as_of)
    window_start = start - dt.timedelta(days=7 * weeks)
    recent = fact.where((F.col("invoice_date") >= F.lit(window_start)) & (F.col("invoice_date") < F.lit(start)))
    daily = recent.groupBy("shopping_mall_id", "invoice_date").agg(
        F.sum(line_amount("price", "quantity")).alias("revenue")
    )
    days = F.sequence(F.lit(window_start), F.lit(start - dt.timedelta(days=1)))
    grid = recent.select("shopping_mall_id").distinct().select("shopping_mall_id", F.explode(days).alias("invoice_date"))
    # Null-safe, so that lines without a mall are forecast as one more mall.
    same_day = grid["shopping_mall_id"].eqNullSafe(daily["shopping_mall_id"]) & (grid["invoice_date"] == daily["invoice_date"])
    filled = grid.join(daily, same_day, "left").select(
        grid["shopping_mall_id"],
        F.dayofweek(grid["invoice_date"]).alias("dow"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
    by_weekday = filled.groupBy("shopping_mall_id", "dow").agg(F.median("revenue").alias("median_revenue"))
    horizon = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    future = recent.select("shopping_mall_id").distinct().select("shopping_mall_id", F.explode(horizon).alias("forecast_date"))
    joined = future.join(
        by_weekday,
        future["shopping_mall_id"].eqNullSafe(by_weekday["shopping_mall_id"]) & (F.dayofweek("forecast_date") == by_weekday["dow"]),
        "left",
    )
    return joined.select(
        future["shopping_mall_id"],
        "forecast_date",
        F.coalesce(F.col("median_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue_forecast"),
    )


# -- jobs ----------------------------------------------------------------------


def approx_distinct_customers_by_mall_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: estimated distinct customers per mall and invoice date."""
    return approx_distinct_customers(read_transactions(spark, tables_dir))


def approx_invoice_amount_quantiles(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: approximate median, 90th and 99th percentile of invoice amounts."""
    return approx_quantiles(invoice_totals(loaded_fact(spark, tables_dir, run_date)), "amount")


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: customers holding more than 1% of all landed transaction lines."""
    return heavy_users(read_transactions(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: next two weeks' daily revenue per mall from the fact history."""
    return revenue_forecast(loaded_fact(spark, tables_dir, run_date), as_of=run_date)


HEAVY_USERS_SQL = """
SELECT user_id, CAST(count(*) AS DOUBLE) AS rows_est,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM customer_transaction) AS share_est
FROM customer_transaction WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM customer_transaction)
"""
