"""A quality classifier that learns from overlapping rules instead of labels.

Simple labellers vote good, bad or nothing on every text. Expectation-maximisation
estimates from all votes how often each labeller is right, and with that the
likeliest label of every combination of votes. These posterior labels train a linear
scorer on hashed byte sequences, which judges texts where no labeller speaks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.quality import measured
from martline.llm.shared import written

#: Votes by measure: bad from the second value on, good up to the first, nothing between.
LABELLERS = {
    "symbol_share": (0.005, 0.05),
    "mark_share": (0.06, 0.20),
    "caps_share": (0.06, 0.30),
    "dup_line_share": (0.0, 0.40),
    "repeat_share": (0.0, 0.30),
    "word_length": (7.0, 12.0),
}
BUCKETS = 1 << 16


def votes(rows: DataFrame) -> DataFrame:
    """One column of votes (1 good, 0 bad, null none) for each labeller."""
    share = F.coalesce(F.col("n_repeat_words") / F.when(F.col("n_words") > 0, F.col("n_words")), F.lit(0.0))
    rows = rows.withColumn("repeat_share", share)
    vote = lambda name, good, bad: F.when(F.col(name) >= bad, 0).when(F.col(name) <= good, 1).alias(f"vote_{name}")
    short = F.when(F.col("n_words") < 8, 0).when(F.col("n_words") >= 40, 1).alias("vote_n_words")
    return rows.select("doc_id", *[vote(name, *limits) for name, limits in LABELLERS.items()], short)


def posteriors(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a good text for each combination of votes, and each labeller's rate of good votes by true label.

    ``patterns`` holds 1, 0 or -1 (no vote) and ``counts`` how many texts voted so.
    """
    voted, good = patterns >= 0, patterns == 1
    bad = (patterns == 0).any(1)
    chance = np.where(bad, 0.2, 0.95)  # most rules only speak up against a text
    for _ in range(turns):
        weights = np.stack([counts * (1 - chance), counts * chance])
        rates = (weights @ good + 1) / (weights @ voted + 2)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.log(rates) @ good.T + np.log(1 - rates) @ (voted & ~good).T
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance, rates


@dataclass
class LinearScorer:
    """Weights of hashed sequences of three bytes; a text scores by their mean."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    bias: float = 0.0

    @staticmethod
    def buckets(text: str | None) -> np.ndarray:
        """The bucket of every three bytes, digits taken as one."""
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        data[(data >= 48) & (data <= 57)] = 48
        return ((data[:-2] * 65_599 + data[1:-1] * 257 + data[2:]) * np.uint32(2_654_435_761)) >> np.uint32(16)

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that a text is good; one too short for a sequence scores 0."""
        own = self.buckets(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[own].mean() + self.bias, -30, 30)))) if len(own) else 0.0

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 30.0) -> LinearScorer:
        """Stochastic gradient steps on the logistic loss, with labels from 0 to 1."""
        model = cls()
        rows = [np.unique(cls.buckets(t), return_counts=True) for t in texts]
        share = max(0.02, min(0.98, float(labels.mean()))) if len(labels) else 0.5
        order = np.random.default_rng(7)
        for epoch in range(epochs):
            for i in order.permutation(len(rows)):
                own, counts = rows[i]
                if len(own):
                    value = counts / counts.sum()
                    guess = 1 / (1 + np.exp(-np.clip(model.weights[own] @ value + model.bias, -30, 30)))
                    # Both labels weigh the same in total, however rare one is.
                    step = (labels[i] - guess) * (0.5 / share if labels[i] > 0.5 else 0.5 / (1 - share)) / (1 + epoch)
                    model.weights[own] += rate * step * value
                    model.bias += 0.1 * step
        return model


def learn(documents: DataFrame, sample_docs: int = 6_000) -> tuple[LinearScorer, DataFrame]:
    """A scorer from about ``sample_docs`` texts, and the posterior label of every document row.

    The accuracies of the labellers come from the votes of all documents; only
    the count of each combination of votes, at most 3 to the power of 7, reaches the driver program.
    """
    rows = written(votes(measured(documents)), "votes")
    names = [c for c in rows.columns if c.startswith("vote_")]
    table = rows.groupBy(*names).count().collect()
    patterns = np.array([[-1 if r[n] is None else r[n] for n in names] for r in table]).reshape(-1, len(names))
    chance, _ = posteriors(patterns, np.array([r["count"] for r in table], float))
    known = documents.sparkSession.createDataFrame(
        [(",".join(map(str, p)), float(c)) for p, c in zip(patterns.tolist(), chance, strict=True)], "pattern string, posterior double"
    )
    pattern = F.concat_ws(",", *[F.coalesce(F.col(n), F.lit(-1)).cast("string") for n in names])
    labelled = rows.withColumn("pattern", pattern).join(F.broadcast(known), "pattern").select("doc_id", "posterior")
    total = max(1, rows.count())
    part = F.pmod(F.xxhash64(F.lit("weak"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_docs / total)) + 1
    chosen = labelled.where(part).groupBy("doc_id").agg(F.min("posterior").alias("posterior"))
    # About sample_docs ids, however large the table.
    sample = documents.where(part & (F.length("text") > 2)).join(F.broadcast(chosen), "doc_id").select("text", "posterior").collect()
    return LinearScorer.fit([r.text for r in sample], np.array([r.posterior for r in sample])), labelled


def score_text(text: Column, model: LinearScorer) -> Column:
    """Quality of each whole text from 0 to 1."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document and whether to keep it, learned without any label."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model, _ = learn(documents)
    return documents.select("doc_id", score_text(F.col("text"), model).alias("score")).withColumn("kept", F.col("score") >= 0.5)
