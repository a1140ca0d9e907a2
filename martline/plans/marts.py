"""Aggregate marts and analyses over the fact table.

Each function takes the fact DataFrame; each ``*_job`` reads the committed
fact after an initial load (:func:`martline.plans.retail.loaded_fact`).
Revenue is always the exact sum of cent-rounded price times quantity
(``decimal(38,2)``); null amounts add nothing and an all-null group is null.

Every aggregation is a hash aggregate with a map-side partial step, so a
hot key (the guest checkout account, one busy mall) is pre-combined in each
task before the shuffle and never lands whole in one task. Top-k reports
use ``orderBy().limit()`` (per-task top-k, then a merge) or a window over
already-aggregated keys.

The ``*_SQL`` constants state the same results in DuckDB SQL over a ``fact``
relation; ``{amount}`` stands for the line amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions import line_amount
from martline.operators.ranking import global_row_number, ntile_of
from martline.plans.retail import DEFAULT_RUN_DATE, loaded_fact
from martline.session import shared_dir


def _revenue() -> F.Column:
    return F.sum(line_amount("price", "quantity")).cast("decimal(38,2)")


def _distinct_nonnull(c: str) -> F.Column:
    return F.count_distinct(F.col(c))


# -- revenue marts ------------------------------------------------------------


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue, lines and distinct invoices per category label (null is a group)."""
    return fact.groupBy("category").agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"), _distinct_nonnull("invoice_no").alias("invoices")
    )


REVENUE_BY_CATEGORY_SQL = """
SELECT category, CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices
FROM fact GROUP BY category
"""


def revenue_by_mall(fact: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers per mall id, with its label."""
    return fact.groupBy("shopping_mall_id").agg(
        F.first("shopping_mall", ignorenulls=True).alias("shopping_mall"),
        _revenue().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        _distinct_nonnull("user_id").alias("customers"),
    )


REVENUE_BY_MALL_SQL = """
SELECT shopping_mall_id, any_value(shopping_mall) AS shopping_mall,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, count(*) AS lines, count(DISTINCT user_id) AS customers
FROM fact GROUP BY shopping_mall_id
"""


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per payment method id, with its label."""
    return fact.groupBy("payment_method_id").agg(
        F.first("payment_method", ignorenulls=True).alias("payment_method"),
        _revenue().alias("revenue"),
        _distinct_nonnull("invoice_no").alias("invoices"),
    )


REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method_id, any_value(payment_method) AS payment_method,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoice_no) AS invoices
FROM fact GROUP BY payment_method_id
"""


def monthly_revenue_by_mall(fact: DataFrame) -> DataFrame:
    """Revenue and lines per calendar month and mall id."""
    return fact.groupBy(F.trunc("invoice_date", "month").alias("month"), "shopping_mall_id").agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


MONTHLY_REVENUE_BY_MALL_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, shopping_mall_id,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM fact GROUP BY 1, 2
"""


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, lines, invoices and customers per invoice date."""
    return fact.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(
        _revenue().alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        _distinct_nonnull("invoice_no").alias("invoices"),
        _distinct_nonnull("user_id").alias("customers"),
    )


DAILY_REVENUE_SQL = """
SELECT invoice_date, CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT user_id) AS customers
FROM fact WHERE invoice_date IS NOT NULL GROUP BY invoice_date
"""


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, amount and earliest date per non-null invoice number (exact text)."""
    return fact.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        _revenue().alias("amount"),
    )


INVOICE_TOTALS_SQL = """
SELECT invoice_no, min(invoice_date) AS invoice_date, count(*) AS lines, sum(quantity) AS units,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS amount
FROM fact WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""


def customer_spend(fact: DataFrame) -> DataFrame:
    """Invoices, lines, revenue and first and last purchase date per customer."""
    return fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        _distinct_nonnull("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        _revenue().alias("revenue"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


CUSTOMER_SPEND_SQL = """
SELECT user_id, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM fact WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_customers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k (ties by user id)."""
    per_user = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_revenue().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    top = per_user.orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(k)
    # At most k rows remain, so one ordered window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "revenue")


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, user_id, revenue
FROM (SELECT user_id, CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue FROM fact
      WHERE user_id IS NOT NULL GROUP BY user_id) s
WHERE revenue IS NOT NULL
QUALIFY rank <= 10
"""


def top_categories_per_mall(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling category labels by revenue in each mall."""
    pairs = (
        fact.where(F.col("shopping_mall_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("shopping_mall_id", "category")
        .agg(_revenue().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    order = Window.partitionBy("shopping_mall_id").orderBy(F.col("revenue").desc(), F.col("category").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("shopping_mall_id", "rank", "category", "revenue")
    )


TOP_CATEGORIES_PER_MALL_SQL = """
SELECT shopping_mall_id, rank, category, revenue FROM (
  SELECT shopping_mall_id, category, revenue,
         CAST(row_number() OVER (PARTITION BY shopping_mall_id ORDER BY revenue DESC, category) AS INTEGER) AS rank
  FROM (SELECT shopping_mall_id, category, CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue FROM fact
        WHERE shopping_mall_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2) s
  WHERE revenue IS NOT NULL) r
WHERE rank <= 3
"""


def gender_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (gender, category) pair and its share of the gender's revenue."""
    pairs = fact.groupBy("gender", "category").agg(_revenue().alias("revenue"))
    totals = pairs.groupBy("gender").agg(F.sum("revenue").alias("_gender_revenue"))
    joined = pairs.join(totals, pairs["gender"].eqNullSafe(totals["gender"]), "left").drop(totals["gender"])
    share = F.when(
        F.col("_gender_revenue").isNull() | (F.col("_gender_revenue") == 0) | F.col("revenue").isNull(),
        F.lit(None).cast("double"),
    ).otherwise(F.col("revenue").cast("double") / F.col("_gender_revenue").cast("double"))
    return joined.select("gender", "category", "revenue", share.alias("share"))


GENDER_CATEGORY_REVENUE_SQL = """
WITH p AS (SELECT gender, category, CAST(sum({amount}) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY 1, 2),
     g AS (SELECT gender, sum(revenue) AS total FROM p GROUP BY 1)
SELECT p.gender, p.category, p.revenue,
       CASE WHEN g.total IS NULL OR g.total = 0 OR p.revenue IS NULL THEN NULL
            ELSE CAST(p.revenue AS DOUBLE) / CAST(g.total AS DOUBLE) END AS share
FROM p LEFT JOIN g ON p.gender IS NOT DISTINCT FROM g.gender
"""


def payment_mix_by_mall(fact: DataFrame) -> DataFrame:
    """Share of each payment method among the fact lines of each mall."""
    pairs = fact.groupBy("shopping_mall_id", "payment_method_id").agg(F.count(F.lit(1)).alias("lines"))
    mall_lines = F.sum("lines").over(Window.partitionBy("shopping_mall_id"))
    return pairs.select(
        "shopping_mall_id", "payment_method_id", "lines", (F.col("lines") / mall_lines).cast("double").alias("share")
    )


PAYMENT_MIX_BY_MALL_SQL = """
SELECT shopping_mall_id, payment_method_id, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY shopping_mall_id) AS share
FROM fact GROUP BY 1, 2
"""


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many invoices have each line count."""
    per_invoice = fact.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.count(F.lit(1)).alias("lines"))
    return per_invoice.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT lines, count(*) AS invoices
FROM (SELECT invoice_no, count(*) AS lines FROM fact WHERE invoice_no IS NOT NULL GROUP BY 1) s
GROUP BY lines
"""


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers per first-purchase month (cohort) active in each later month offset."""
    active = (
        fact.where(F.col("user_id").isNotNull() & F.col("invoice_date").isNotNull())
        .select("user_id", F.trunc("invoice_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    offset = (F.months_between("month", "cohort")).cast("int")
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort", offset.alias("month_offset"))
        .agg(F.count_distinct("user_id").alias("customers"))
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM fact
           WHERE user_id IS NOT NULL AND invoice_date IS NOT NULL),
     c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS month_offset, count(DISTINCT a.user_id) AS customers
FROM a JOIN c USING (user_id) GROUP BY 1, 2
"""


def customer_rfm_scores(fact: DataFrame, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer.

    Each measure sorts the customers (recency ascending, frequency and
    monetary descending, ties by user id) and cuts them into five groups of
    near-equal size, larger groups first; the first group scores 5. The
    ordering is a distributed global rank (:func:`global_row_number`), not a
    one-task window, so it scales with the number of customers.
    """
    per_user = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("invoice_date").alias("last_date"),
            _distinct_nonnull("invoice_no").alias("frequency"),
            F.coalesce(F.sum(line_amount("price", "quantity")), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        )
        .where(F.col("last_date").isNotNull())
        .select(
            "user_id",
            F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
        .checkpoint(eager=True)
    )

    def score(measure: str, order: F.Column, name: str) -> DataFrame:
        ranked, total = global_row_number(per_user.select("user_id", measure), [order, F.col("user_id").asc()], "_rank")
        return ranked.select("user_id", (6 - ntile_of(F.col("_rank"), total, 5)).cast("int").alias(name))

    return (
        per_user.join(score("recency_days", F.col("recency_days").asc(), "r_score"), "user_id")
        .join(score("frequency", F.col("frequency").desc(), "f_score"), "user_id")
        .join(score("monetary", F.col("monetary").desc(), "m_score"), "user_id")
        .select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH u AS (SELECT user_id, max(invoice_date) AS last_date, count(DISTINCT invoice_no) AS frequency,
                  CAST(coalesce(sum({amount}), 0) AS DECIMAL(38,2)) AS monetary
           FROM fact WHERE user_id IS NOT NULL GROUP BY 1 HAVING max(invoice_date) IS NOT NULL)
SELECT user_id, CAST(DATE '2024-03-15' - last_date AS INTEGER) AS recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY DATE '2024-03-15' - last_date, user_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, user_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, user_id) AS INTEGER) AS m_score
FROM u
"""

GENDER_REVENUE_MART_SQL = """
SELECT gender, CAST(sum({amount}) AS DECIMAL(38,2)) AS total_transactions FROM fact GROUP BY gender
"""

FACT_ROWS_SQL = "SELECT * FROM fact"


def categories_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of categories on the same invoice: how many invoices, their share, and how much above chance that is (lift).

    Each invoice becomes the set of its categories, which gives its pairs at once: the fact is never joined with itself,
    and an invoice adds at most as many pairs as there are pairs of categories.
    """
    shared_dir(fact.sparkSession)  # makes sure a checkpoint folder is set
    sold = fact.where(F.col("invoice_no").isNotNull() & F.col("category_id").isNotNull())
    baskets = sold.groupBy("invoice_no").agg(F.sort_array(F.collect_set("category_id")).alias("held"))
    # A category with itself counts its own invoices, and the pair of nulls counts all of them.
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(F.slice("held", i + 1, F.size("held")), lambda b: pair(a, b))))
    none = F.lit(None).cast("bigint")
    counted = baskets.select(F.inline(F.concat(pairs, F.array(pair(none, none))))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.checkpoint()  # one row per pair of categories
    every = (counted.where("a IS NULL").first() or {"n": 0})["n"]
    alone = counted.where("a = b")
    joined = (
        counted.where("a < b")
        .join(alone.select("a", F.col("n").alias("n_a")), "a")
        .join(alone.select("b", F.col("n").alias("n_b")), "b")
    )
    total = F.lit(float(every))
    support = F.col("n") / total
    lift = support / (F.col("n_a") / total * (F.col("n_b") / total))
    return joined.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("invoices"), support.alias("support"), lift.alias("lift"))


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT invoice_no, category_id FROM fact WHERE invoice_no IS NOT NULL AND category_id IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no)::DOUBLE AS n FROM held),
alone AS (SELECT category_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS invoices, count(*) / total.n AS support,
       count(*) / total.n / (any_value(x.n) / total.n * (any_value(y.n) / total.n)) AS lift
FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.category_id < b.category_id
JOIN alone x ON x.category_id = a.category_id JOIN alone y ON y.category_id = b.category_id, total
GROUP BY 1, 2, total.n
"""


# -- jobs ----------------------------------------------------------------------


def _job(fn):
    def job(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
        return fn(loaded_fact(spark, tables_dir, run_date))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Job: {fn.__doc__.splitlines()[0]} Reads the fact after an initial load."
    return job


revenue_by_category_job = _job(revenue_by_category)
revenue_by_mall_job = _job(revenue_by_mall)
revenue_by_payment_method_job = _job(revenue_by_payment_method)
monthly_revenue_by_mall_job = _job(monthly_revenue_by_mall)
daily_revenue_job = _job(daily_revenue)
invoice_totals_job = _job(invoice_totals)
customer_spend_job = _job(customer_spend)
top_customers_by_revenue_job = _job(top_customers_by_revenue)
top_categories_per_mall_job = _job(top_categories_per_mall)
gender_category_revenue_job = _job(gender_category_revenue)
payment_mix_by_mall_job = _job(payment_mix_by_mall)
basket_size_distribution_job = _job(basket_size_distribution)
categories_bought_together_job = _job(categories_bought_together)
customer_cohort_retention_job = _job(customer_cohort_retention)


def customer_rfm_scores_job(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job: customer scores as of the run date, from the fact after an initial load."""
    return customer_rfm_scores(loaded_fact(spark, tables_dir, run_date), run_date)


