"""Prepare a corpus for training: identify languages, drop copies and test items, redact, tokenise.

Each stage takes (spark, docs, tables) and returns a table. ``run`` writes every result
as Parquet below ``spark.checkpoint.dir`` before the next stage reads it.
All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.llm.decontaminate import drop_contaminated
from martline.llm.language import keep_identified
from martline.llm.neardup import keep_one_of_each
from martline.llm.personal import redact
from martline.llm.shared import written
from martline.llm.tokenize import tokenized

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_overlap", drop_contaminated),
    ("personal_data", redact),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"corpus-{name}")
    return docs
