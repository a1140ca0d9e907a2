"""Language identification by compression.

Each language has a zstandard dictionary holding raw text in that language.
A text is cut into windows, each window is compressed once with every
dictionary, and the language with the smallest total wins. Where the runner-up
comes too close, the verdict is kept but marked as not accepted.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.compression import compressor, held_out, sample_by
from martline.llm.shared import bounded_batches

UNDETERMINED = "und"
VERDICT = "struct<lang: string, score: double, accepted: boolean>"


_WORDS = re.compile(r"[^\W\d_]+")


def _letters(text: str) -> str:
    """The text's words in lower case; marks, digits and layout say little about a language."""
    return " ".join(_WORDS.findall(text.lower()))


@dataclass
class LanguageModel:
    """Raw dictionary text by language, and how to apply it."""

    contents: dict[str, bytes]
    window: int = 1_000  #: characters compressed at a time
    min_gap: int = 1  #: bytes by which the best language must win
    min_margin: float = 0.002  #: the same as a share of the compressed length
    _ready: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": {}}

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, certainty from 0 to 1, and whether the margin is wide enough."""
        if not self._ready:
            self._ready.update({lang: compressor(c, min_match=4) for lang, c in sorted(self.contents.items())})
        text = _letters(text or "")
        if not self._ready or not any(map(str.isalpha, text)):  # numerals such as Ⅷ are no letters
            return UNDETERMINED, 0.0, False
        windows = [text[i : i + self.window].encode() for i in range(0, len(text), self.window)]
        sizes = sorted((sum(len(c.compress(w)) for w in windows), lang) for lang, c in self._ready.items())
        best, lang = sizes[0]
        gap = sizes[1][0] - best if len(sizes) > 1 else best
        return lang, 1 - math.exp(-gap / 4), gap >= max(self.min_gap, self.min_margin * best)


def learn(documents: DataFrame, sample_docs: int = 400, content_bytes: int = 60_000, slices: int = 3) -> LanguageModel:
    """Build a dictionary for each value of ``lang`` from a bounded sample.

    About ``sample_docs`` texts a language each give ``slices`` passages, spread from their beginning to their end, until the
    dictionary holds ``content_bytes``. A language with fewer texts gives longer passages. Rows without a
    language or text, and held-out rows, teach nothing. Repeated passages count once; of equally
    good languages, the first by name wins.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id")))
    sample = sample_by(known, "lang", "doc_id", sample_docs)
    sizes = {r[0]: 1 + content_bytes * 2 // (slices * min(r[1], sample_docs)) for r in known.groupBy("lang").count().collect()}
    size = F.create_map(*[F.lit(v) for pair in sizes.items() for v in pair])[F.col("lang")] if sizes else F.lit(1)
    room = F.greatest(F.length("text") - F.col("size"), F.lit(0))
    parts = F.array(*[F.substr("text", (1 + F.floor(room * k / max(1, slices - 1))).cast("int"), F.col("size")) for k in range(slices)])
    texts: dict[str, list[str]] = {}
    # A text no longer than one passage gives it only once.
    for row in sample.withColumn("size", size).select("lang", F.array_distinct(parts).alias("parts")).orderBy(F.xxhash64("doc_id")).toLocalIterator():
        texts.setdefault(row.lang, []).extend(map(_letters, row.parts))
    return LanguageModel({lang: "\n".join(dict.fromkeys(parts)).encode()[:content_bytes] for lang, parts in texts.items()})


def classify_text(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang, score, accepted) for each whole text.

    A null text or one without a letter is ``und`` with score 0, and not accepted.
    """

    def classify(texts: pa.Array) -> pa.Array:
        found = [model.classify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "accepted"],
        )

    return F.arrow_udf(classify, VERDICT).asNondeterministic()(text)


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, with the rows that the model never learned from marked."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    verdict = documents.select("doc_id", classify_text(F.col("text"), learn(documents)).alias("verdict"))
    return verdict.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        F.col("verdict.score").alias("score"),
        F.col("verdict.accepted").alias("accepted"),
    )


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose language is identified; ``lang`` takes the verdict, other columns stay."""
    bounded_batches(spark)
    verdict = docs.select(F.struct(*docs.columns).alias("row"), classify_text(F.col("text"), learn(docs)).alias("verdict"))
    columns = [F.col("verdict.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return verdict.where("verdict.accepted").select(columns)
