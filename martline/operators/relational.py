"""Relational building blocks: slices, lookups, key patches, anti-joins, sums.

All operators are DataFrame in, DataFrame out, and compose with
``DataFrame.transform``. None of them collects row data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions import is_positive_price, line_amount


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; each task sends only its count."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows;
    a larger table is returned unmarked and joins by shuffle instead."""
    if fits(df, max_rows):
        return F.broadcast(df)
    return df


def history_slice(df: DataFrame, date_col: str, run_date: str) -> DataFrame:
    """Rows strictly before the run date (null dates excluded)."""
    return df.where(F.col(date_col) < F.lit(run_date).cast("date"))


def daily_slice(df: DataFrame, date_col: str, run_date: str) -> DataFrame:
    """Rows on the run date."""
    return df.where(F.col(date_col) == F.lit(run_date).cast("date"))


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is null, NaN, zero or negative."""
    return df.where(is_positive_price(col))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    cols: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left outer lookup of ``cols`` from ``dim`` on ``fact[fk] == dim[pk]``.

    Unmatched rows keep null labels; a key listed k times in ``dim`` yields
    k rows. With ``null_safe`` a null key matches a null key.
    """
    d = dim.select(F.col(pk).alias("_lk"), *cols)
    cond = fact[fk].eqNullSafe(d["_lk"]) if null_safe else fact[fk] == d["_lk"]
    return fact.join(d, cond, "left").drop("_lk")


# Batches with up to this many distinct keys filter the target by broadcasting their keys.
BATCH_KEYS_BROADCAST = 2_000_000


def new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], max_broadcast_keys: int = BATCH_KEYS_BROADCAST
) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``.

    Plain equality: a row with a null key never matches, so it always
    counts as new. Several new rows sharing a key all pass.

    A daily batch is small and the target (the fact) grows without bound,
    so when the batch's distinct keys provably fit ``max_broadcast_keys``
    they are broadcast to filter the target's key column inside each scan
    task (a map-side semi-join); only the target keys that occur in the
    batch then meet the batch in the anti-join. A larger batch anti-joins
    against the whole key column by shuffle.
    """
    not_null = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    t = target.select(*keys).where(not_null)
    # The batch's row count bounds its distinct keys, and a limited count stops early.
    if fits(batch, max_broadcast_keys):
        batch_keys = batch.select(*keys).where(not_null).distinct()
        t = t.join(F.broadcast(batch_keys), list(keys), "left_semi").distinct()
    # Rows without a key go round the join, where they would all meet in one task.
    loose = batch.where(f"NOT ({not_null})")
    return batch.where(not_null).join(t, list(keys), "left_anti").select(batch.columns).unionByName(loose)


def _patch(base: DataFrame, delta: DataFrame, keys: Sequence[str], keep: str, prefer: str) -> DataFrame:
    """Combine base and delta rows per key in one aggregation (no full outer join).

    Both sides are tagged and unioned, then grouped by key: per value column
    the base value and the delta value are picked and combined with
    ``coalesce`` in the preferred order. ``keep`` is ``"base"`` (keys of the
    base only) or ``"all"`` (keys of either side). Keys must be unique
    within each side (see :func:`unique_key_violations`); the aggregation
    is partial per task, so a large base never has to shuffle whole rows
    to meet a small delta.
    """
    value_cols = [c for c in base.columns if c not in keys]
    tagged = base.select(*keys, *value_cols, F.lit(0).alias("_side")).unionByName(
        delta.select(
            *keys,
            *[(F.col(c) if c in delta.columns else F.lit(None).cast(base.schema[c].dataType)).alias(c) for c in value_cols],
            F.lit(1).alias("_side"),
        )
    )
    aggs = [F.max((F.col("_side") == 0).cast("int")).alias("_in_base")]
    for c in value_cols:
        aggs.append(F.first(F.when(F.col("_side") == 0, F.col(c)), ignorenulls=True).alias(f"_b_{c}"))
        aggs.append(F.first(F.when(F.col("_side") == 1, F.col(c)), ignorenulls=True).alias(f"_d_{c}"))
    grouped = tagged.groupBy(*keys).agg(*aggs)
    if keep == "base":
        grouped = grouped.where(F.col("_in_base") == 1)
    out = []
    for c in value_cols:
        b, d = F.col(f"_b_{c}"), F.col(f"_d_{c}")
        out.append((F.coalesce(d, b) if prefer == "delta" else F.coalesce(b, d)).alias(c))
    return grouped.select(*keys, *out)


def update_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite base cells with non-null delta cells for keys already in base; add no rows."""
    return _patch(base, delta, keys, "base", "delta")


def fill_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union keys; base values win and delta only fills base nulls."""
    return _patch(base, delta, keys, "all", "base")


def upsert_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delta values win where non-null, new keys are added, nothing is deleted.

    Equal to :func:`update_by_key` followed by :func:`fill_by_key`, in one
    aggregation. An empty delta leaves the base unchanged.
    """
    return _patch(base, delta, keys, "all", "delta")


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are null or occur more than once."""
    nulls = F.lit(False)
    for k in keys:
        nulls = nulls | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(nulls | (F.col("n") > 1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (nulls compare equal)."""
    return df.dropDuplicates()


def revenue_by(df: DataFrame, keys: Iterable[str | Column], price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Exact revenue (sum of cent-rounded price times quantity) per group, as decimal(38,2)."""
    return df.groupBy(*keys).agg(F.sum(line_amount(price, quantity)).cast("decimal(38,2)").alias("revenue"))


def conform(df: DataFrame, schema: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select ``(source, target, type)`` triples: rename and cast into a target layout."""
    return df.select(*[F.col(src).cast(typ).alias(dst) for src, dst, typ in schema])
