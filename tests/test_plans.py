"""Physical plan checks: pruning, pushdown, broadcasts and no row-wise Python in the load."""

from martline.operators.ranking import global_row_number, ntile_of
from martline.plans.retail import load_dimensions, stage
from martline.sources.landed import read_transactions
from pyspark.sql import functions as F


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan_prunes_pushes_and_broadcasts(spark, sf001):
    dims = load_dimensions(spark, sf001, patched=True)
    tx = read_transactions(spark, sf001).where("invoice_date = DATE'2024-03-15'")
    text = plan(stage(tx, dims))
    assert "PushedFilters: [IsNotNull(invoice_date), EqualTo(invoice_date,2024-03-15)]" in text
    assert "received_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert text.count("BroadcastHashJoin") + text.count("BroadcastExchange") >= 4
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_global_row_number_matches_a_sort(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    ranked, total = global_row_number(df.repartition(7), [F.col("v").desc(), F.col("id").asc()], "rn")
    got = [r["id"] for r in ranked.orderBy("rn").collect()]
    want = [r["id"] for r in df.orderBy(F.col("v").desc(), F.col("id").asc()).collect()]
    assert total == 1000 and got == want
    assert [r["rn"] for r in ranked.orderBy("rn").collect()] == list(range(1, 1001))


def test_ntile_sizes_differ_by_at_most_one(spark):
    for n in (1, 4, 5, 12, 13, 101):
        df = spark.range(1, n + 1).select(ntile_of(F.col("id"), n, 5).alias("g"))
        sizes = [r["count"] for r in df.groupBy("g").count().orderBy("g").collect()]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
