"""The corpus pipeline stage by stage, on rows made up for the test: nulls, copies, empty tables and clashing columns."""

from __future__ import annotations

import corpus_pipeline
import pyarrow as pa
import pytest

from martline.llm import personal

from .test_text_jobs import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _verdict string, _id long, _other string"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    tables = str(tmp_path)
    item, copied = prose(900, 12), prose(800, 200)
    texts = {i: prose(i, 200) for i in range(30)} | {40: copied, 41: copied, 42: copied + " more", 50: f"{prose(50, 99)} {item} {prose(51, 99)}", 60: None, 61: "", 62: "123"}
    texts[70] = f"{prose(70, 99)} me@x.org"
    rows = [(i, t, "en", "web", len(t or ""), "mine", i, "mine") for i, t in texts.items()]
    rows += [(None, prose(71, 200), None, None, 1, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), SCHEMA)
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["language"]) == set(texts) - {60, 61, 62} | {None}
    assert set(kept["near_duplicates"]) == set(kept["language"]) - {41, 42}
    assert set(kept["benchmark_overlap"]) == set(kept["personal_data"]) == set(kept["near_duplicates"]) - {50}
    last = kept["personal_data"]
    assert last[70].text == f"{prose(70, 99)} [EMAIL]" and last[3].text == prose(3, 200)
    assert last[3]._verdict == last[3]._other == "mine" and last[3]._id == 3
    tokens = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in tokens.collect()} == set(last)


def test_stages_accept_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES if name != "benchmark_overlap"])
def test_long_texts_go_to_python_in_small_batches(spark, tmp_path, stage):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    dict(corpus_pipeline.STAGES)[stage](spark, spark.createDataFrame([], SCHEMA), str(tmp_path))
    texts = spark.range(0, 4_000, numPartitions=1).selectExpr("repeat('word ', 1000) AS text")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    got = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 20_000_000 and max(got) < 2_000_000


def test_redaction_reaches_copies_and_rows_without_an_id(spark):
    text = f"{prose(1, 20)} me@x.org"  # an invented address
    rows = [(i, t, None, None, 0, None, None, None) for i, t in [(None, text), (1, text), (1, text), (2, None), (3, prose(2, 20)), (None, "")]]
    got = sorted((r.doc_id or 0, r.text or "") for r in personal.redact(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    masked = f"{prose(1, 20)} [EMAIL]"
    assert got == sorted([(0, masked), (1, masked), (1, masked), (2, ""), (3, prose(2, 20)), (0, "")])
