"""Approximate jobs checked against exact answers on the landed tables."""

from pyspark.sql import functions as F

from martline.plans import approx
from martline.plans.marts import invoice_totals
from martline.plans.retail import loaded_fact
from martline.sources.landed import read_transactions


def test_distinct_customers_within_bounds(spark, sf001):
    tx = read_transactions(spark, sf001)
    est = approx.approx_distinct_customers(tx)
    exact = (
        tx.where(F.col("invoice_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("invoice_date", "shopping_mall_id")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    rows = est.join(exact, [est["invoice_date"] == exact["invoice_date"], est["shopping_mall_id"].eqNullSafe(exact["shopping_mall_id"])]).collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r["customers_est"] - r["exact"]) / r["exact"] for r in rows]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r["customers_est"] == r["exact"] for r in rows if r["exact"] <= 10)


def test_quantiles_rank_within_one_percent(spark, sf001):
    amounts = invoice_totals(loaded_fact(spark, sf001)).where(F.col("amount").isNotNull())
    values = sorted(float(r["amount"]) for r in amounts.collect())
    n = len(values)
    q = approx.approx_quantiles(amounts, "amount").first()
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q[name]]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_heavy_users_are_exact(spark, sf001):
    tx = read_transactions(spark, sf001)
    n = tx.count()
    got = {r["user_id"]: r["rows_est"] for r in approx.heavy_users(tx).collect()}
    counts = {r["user_id"]: r["count"] for r in tx.where("user_id IS NOT NULL").groupBy("user_id").count().collect()}
    assert got == {u: float(c) for u, c in counts.items() if c > 0.01 * n}


def test_forecast_covers_every_mall_and_day(spark, sf001):
    fact = loaded_fact(spark, sf001)
    out = approx.revenue_forecast(fact, horizon_days=7)
    malls = fact.where("invoice_date >= DATE'2024-01-19' AND invoice_date < DATE'2024-03-15'").select("shopping_mall_id").distinct().count()
    assert out.count() == 7 * malls
    assert out.where("revenue_forecast < 0").count() == 0


def test_forecast_beats_last_week_on_held_out_days(spark, sf001):
    from martline.functions import line_amount

    fact = loaded_fact(spark, sf001)
    as_of = "2023-12-01"
    actual = (
        fact.where((F.col("invoice_date") >= F.lit(as_of)) & (F.col("invoice_date") < F.date_add(F.lit(as_of), 14)))
        .groupBy("shopping_mall_id", F.col("invoice_date").alias("forecast_date"))
        .agg(F.sum(line_amount("price", "quantity")).alias("actual"))
    )
    last_week = (
        fact.where((F.col("invoice_date") >= F.date_sub(F.lit(as_of), 7)) & (F.col("invoice_date") < F.lit(as_of)))
        .groupBy("shopping_mall_id", F.dayofweek("invoice_date").alias("dow"))
        .agg(F.sum(line_amount("price", "quantity")).alias("naive"))
    )
    fc = approx.revenue_forecast(fact, horizon_days=14, as_of=as_of)
    j = fc.join(actual, ["shopping_mall_id", "forecast_date"], "full").fillna(0, ["actual"])
    j = j.join(
        last_week, [j["shopping_mall_id"].eqNullSafe(last_week["shopping_mall_id"]), F.dayofweek(j["forecast_date"]) == last_week["dow"]], "left"
    ).fillna(0, ["naive"])
    r = j.agg(
        F.sum(F.abs(F.coalesce(F.col("revenue_forecast"), F.lit(0)) - F.col("actual"))).alias("err"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive_err"),
    ).first()
    assert r["err"] < r["naive_err"]
