"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled texts. Both start with the
same ordinary text, so that ordinary windows compress alike. One ends with the
words that toxic texts favour, the other with more ordinary text. A text is cut into
windows of a few words, and each window is compressed with both. How much
shorter the toxic dictionary makes a window is weighed by how often labelled
toxic and ordinary texts show that difference. The weights and the threshold are
calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.compression import compressor, held_out, sample_by

_WORDS = re.compile(r"\w+")
#: Differences of a window's two lengths, in bytes, are counted from -SPAN to 2 * SPAN.
SPAN = 8


@dataclass
class ToxicityModel:
    """Dictionary contents, the weight of each length difference, and the threshold."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3 * SPAN + 1))
    threshold: float = 0.0
    window_words: int = 6
    _ready: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": []}

    def differences(self, text: str | None) -> np.ndarray:
        """How many windows have each difference between their two compressed lengths."""
        if not self._ready:
            self._ready.extend([compressor(self.toxic), compressor(self.ordinary)])
        toxic, ordinary = (c.compress for c in self._ready)
        words = _WORDS.findall((text or "").lower())
        found = [0] * (3 * SPAN + 1)
        for at in range(0, len(words), self.window_words):
            window = f" {' '.join(words[at : at + self.window_words])} ".encode()
            found[min(max(len(ordinary(window)) - len(toxic(window)), -SPAN), 2 * SPAN) + SPAN] += 1
        return np.array(found)

    def score(self, text: str | None) -> float:
        """Likeliness from 0 to 1 that the text would be labelled toxic."""
        evidence = float(self.differences(text) @ self.weights) - self.threshold
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, evidence))))


def _contexts(texts: list[str]) -> Counter:
    """In how many contexts (preceding words) each word stands; copies of a text add none."""
    pairs = set()
    for text in texts:
        words = _WORDS.findall(text)
        pairs.update(zip(["", *words], words, strict=False))
    return Counter(word for _, word in pairs)


def fit(toxic: list[str], ordinary: list[str], shared_bytes: int = 60_000, own_bytes: int = 16_000) -> ToxicityModel:
    """A model from lower-cased texts of both kinds; with one kind missing, it calls nothing toxic."""
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", threshold=50.0)
    parts = [(texts[: len(texts) * 7 // 10 + 1], texts[len(texts) * 7 // 10 + 1 :] or texts) for texts in (toxic, ordinary)]
    (toxic, toxic_rest), (ordinary, ordinary_rest) = parts
    bad, good = _contexts(toxic), _contexts(ordinary)
    ratio = sum(good.values()) / max(1, sum(bad.values()))
    least = max(3, round(len(toxic) / 60))
    favoured = sorted((n, w) for w, n in bad.items() if n >= least and n * ratio > 10 * (good[w] + 0.5))
    own = " ".join(w for _, w in favoured).encode()[-own_bytes:]
    text = " ".join(ordinary).encode()
    shared, more = text[:shared_bytes], text[shared_bytes : shared_bytes + len(own)]
    model = ToxicityModel(b"%b %b " % (shared, own), b"%b %b " % (shared, more))
    seen = [np.array([model.differences(t) for t in texts]) for texts in (toxic_rest, ordinary_rest)]
    rates = [(s.sum(0) + 1) / (s.sum() + len(model.weights)) for s in seen]
    model.weights = np.log(rates[0] / rates[1])
    evidence = np.concatenate([s @ model.weights for s in seen])
    labels = np.repeat([1, 0], [len(seen[0]), len(seen[1])])
    # The threshold with the best balance of precision and recall, between two measured values.
    order = np.argsort(-evidence, kind="stable")
    right = np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + labels.sum())
    f1[:-1][evidence[order][1:] == evidence[order][:-1]] = 0
    best = int(f1.argmax())
    model.threshold = float(evidence[order][best : best + 2].mean())
    return model


def learn(documents: DataFrame, labels: DataFrame, sample_docs: int = 3_000) -> ToxicityModel:
    """Fit on about ``sample_docs`` labelled texts of either kind; held-out rows teach nothing."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = sample_by(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic", "doc_id", sample_docs)
    # At most about twice sample_docs ids, however large the tables.
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").where(F.length("text") > 0)
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in sorted(rows.collect(), key=lambda r: hash((r.doc_id, 7))):
        texts[row.toxic].append(row.text.lower())
    return fit(texts[1], texts[0])


def score_text(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each whole text from 0 to 1; a null or empty text has no evidence against it."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with the rows that the model never learned from marked."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_text(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
