"""Quality rules whose thresholds follow the corpus.

Fixed base rules drop texts that are too short or repeat themselves. Beyond
these, each measure of a text (marks, capitals, symbols, repeated lines,
word length) is compared with the usual range among texts of the same
language and source. The ranges come from mergeable quantile sketches: small
groups borrow the merged sketch of their language, and rare languages that of the corpus.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import written
from martline.operators.relational import bounded_broadcast

#: Measures where a high value is bad, with the least distance above the upper quartile that counts as unusual.
MEASURES = {"symbol_share": 0.03, "mark_share": 0.25, "caps_share": 0.30, "dup_line_share": 0.40, "word_length": 4.0}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: Groups with fewer texts than this use the sketches of a wider group.
MIN_GROUP = 200
#: How many times the upper half of the usual range a value may lie beyond it.
FENCE = 4.0

#: More groups than this join by shuffle.
MAX_BROADCAST_GROUPS = 100_000

_SPACE = r"[\x20\x09-\x0D]+"


def _count_of(text: Column, other: str) -> Column:
    """Characters left when everything that matches ``other`` is gone."""
    return F.length(F.regexp_replace(text, other, "")).cast("long")


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hash of each window."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(s, other)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    # One-element arrays bind a value once for the expression that uses it repeatedly.
    return F.transform(F.transform(F.array(ordered), places), covered)[0]


def measured(documents: DataFrame) -> DataFrame:
    """One row per document row with its counts and shares; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    rows = rows.select(
        "doc_id", "lang", "source", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(F.size("words") > WINDOW, windows).alias("windows"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    distinct = F.size(F.array_distinct("windows"))
    rows = rows.select(
        "doc_id", "lang", "source", "n_words", "word_chars",
        _count_of(F.col("text"), r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.when(distinct < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        _count_of(F.col("text"), r"[\p{L}\s]+").alias("n_marks"),
        _count_of(F.col("text"), r"[^A-Z]+").alias("n_caps"),
    )
    share = lambda part, whole: F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("n_caps", "word_chars").alias("caps_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


def upper_limits(rows: DataFrame) -> DataFrame:
    """The highest usual value of each measure for every (lang, source) that occurs."""
    sketches = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    groups = rows.select("lang", "source").distinct()

    def limits(keys: list[str]) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

        def limit(name: str, least: float) -> Column:
            middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
            return upper + F.greatest(F.lit(least), FENCE * (upper - middle))

        return merged.where(F.col("n") >= (MIN_GROUP if keys else 1)).select(
            *[F.col(k).alias(f"k_{k}") for k in keys], F.struct(*[limit(m, v).alias(m) for m, v in MEASURES.items()]).alias(f"by_{len(keys)}")
        )

    matches = lambda keys: reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in keys], F.lit(True))
    out = groups
    for keys in (["lang", "source"], ["lang"]):
        out = out.join(limits(keys), matches(keys), "left").drop(*[f"k_{k}" for k in keys])
    whole = limits([]).first()  # one row: the limits of the corpus, for languages too rare to have their own
    last = F.struct(*[F.lit(whole[0][m] if whole else None).cast("double").alias(m) for m in MEASURES])
    return out.select("lang", "source", F.coalesce("by_2", "by_1", last).alias("limits"))


def judged(rows: DataFrame) -> DataFrame:
    """Add ``kept``: false for texts that fail a base rule or lie beyond a limit of their group."""
    limits = written(upper_limits(rows), "quality-limits")
    limits = bounded_broadcast(limits, MAX_BROADCAST_GROUPS).withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    unusual = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) > F.col(f"limits.{m}"), F.lit(False)) for m in MEASURES])
    both = rows.join(limits, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left")
    return both.withColumn("kept", ~F.col("base_failed") & ~unusual).drop("g_lang", "g_source", "limits")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document, to filter a corpus and to see why a text went."""
    rows = written(measured(spark.read.parquet(f"{tables}/documents.parquet")), "quality-measures")
    return judged(rows).drop("lang", "source")
