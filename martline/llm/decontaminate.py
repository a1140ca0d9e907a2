"""Find benchmark passages in training documents, and remove what holds them.

Benchmark items become windows of ten consecutive words. The set of their
seeds, hashes of shorter runs of words, is broadcast. Documents are scanned at
every fifth word: a window of ten words always holds a whole six-word run that
starts at such a place, so no window is missed. A seed's window is then compared word
by word. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import written
from martline.operators.relational import bounded_broadcast

WINDOW = 10
#: Benchmark seeds that are sent to every executor; more of them join by shuffle.
MAX_BROADCAST_SEEDS = 500_000
#: The same for the ids of contaminated documents.
MAX_BROADCAST_IDS = 2_000_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters and digits (and anything beyond ASCII), with A-Z in lower case; null gives none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster of the two, and the same for pure ASCII.
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(plain, _NOT_WORD), "")


def _stride(length: int) -> int:
    return (length + 1) // 2


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every window of every item, once for each place in it where a scanned seed can begin.

    An item with fewer than ten words is a single window; one without words has none. Passages of items
    without an id are found too, but stand in no list of items.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
    count = F.size("item_words")
    starts = F.sequence(F.lit(1), F.greatest(count - WINDOW + 1, F.lit(1)))
    windows = words.where(count > 0).select("item_id", F.explode(F.transform(starts, lambda i: F.slice("item_words", i, WINDOW))).alias("window"))
    size = F.size("window")
    stride = F.floor((size + 1) / 2).cast("int")
    spread = windows.select("item_id", "window", (size - stride + 1).alias("seed_words"), F.explode(F.sequence(F.lit(0), stride - 1)).alias("skip"))
    return spread.select("item_id", "window", "skip", F.xxhash64("seed_words", F.slice("window", F.col("skip") + 1, F.col("seed_words"))).alias("seed")).distinct()


def window_lengths(benchmark: DataFrame) -> list[int]:
    """The different window lengths in a benchmark: at most ten numbers."""
    count = F.least(F.size(words_of(F.col("text"))), F.lit(WINDOW))
    return sorted(r[0] for r in benchmark.select(count).distinct().collect() if r[0])


def _scan(length: int) -> Column:
    """The seeds of the column ``words`` for windows of one length, with their places."""
    step = _stride(length)
    run = length - step + 1
    places = F.sequence(F.lit(1), F.size("words") - run + 1, F.lit(step))
    seeds = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(run), F.slice("words", i, run)).alias("seed")))
    return F.when(F.size("words") >= run, seeds).otherwise(F.array().cast("array<struct<at:int,seed:bigint>>"))


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per ``doc_id``: its words, the words inside benchmark windows, and the items found.

    Rows that share a doc_id count as one document: they add their hits, and
    ``n_words`` is that of the longest.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    scans = [_scan(length) for length in window_lengths(benchmark)]
    # One more entry than there are seeds keeps a row for each document without any hit.
    own = F.array(F.struct(F.lit(0).alias("at"), F.lit(None).cast("long").alias("seed")))
    scanned = words.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), F.concat(own, *scans).alias("seeds"))
    # The outer form, as the plain one would first build every array once more to drop empty ones.
    rows = scanned.select("doc_id", "words", "n_words", F.inline_outer("seeds"))
    found = rows.join(bounded_broadcast(benchmark_seeds(benchmark), MAX_BROADCAST_SEEDS), "seed", "left")
    start = F.col("at") - F.col("skip")
    hit = (start >= 1) & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window"))
    span = F.when(hit, F.struct(start.alias("a"), (start + F.size("window")).alias("b")))
    hits = found.where((F.col("at") == 0) | hit).select("doc_id", "n_words", span.alias("span"), F.when(hit, F.col("item_id").cast("string")).alias("item"))
    grouped = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).cast("long").alias("n"),
            F.greatest(x["b"], s["end"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return grouped.select("doc_id", "n_words", covered.alias("n_hit"), "items", "spans")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, to keep test items out of training data."""
    found = overlaps(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without any benchmark window; all columns stay as they are.

    Rows that share a doc_id, or have none, go together.
    """
    found = written(overlaps(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where("n_hit > 0").select("doc_id"), "contaminated")
    found = bounded_broadcast(found, MAX_BROADCAST_IDS)
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti").select(docs.columns)
