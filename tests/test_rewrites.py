"""Compaction, label restatement, catch-up and mart history on small loads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martline.plans import masters, retail
from martline.plans.warehouse import FACT_SCHEMA, new_load_id

from .conftest import rows_of

DAY = dt.date(2024, 3, 1)
NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def row(invoice, category_id=1, category="Books", quantity=1):
    return (invoice, DAY, 1, "A B", 1, "Male", category_id, category, quantity, 2.5, 1, "Cash", 1, "North")


def committed(spark, warehouse, rows, seconds=0):
    at = NOW + dt.timedelta(seconds=seconds)
    load_id = new_load_id(at)
    count = warehouse.append_fact(spark.createDataFrame(rows, FACT_SCHEMA).repartition(3), load_id)
    warehouse.commit(load_id, at, "2024-03-01", "daily", count)
    return load_id


def test_compaction_keeps_every_row_in_fewer_files(spark):
    warehouse = retail.new_warehouse(spark, "test-compaction")
    assert warehouse.compact() is None
    rows = [row("I-1"), row("I-1"), row(None), row(None), row("I-2", None, None)]
    for turn in range(3):
        committed(spark, warehouse, [*rows, row(f"J-{turn}")], turn)
    before, files = rows_of(warehouse.fact().collect()), warehouse.folder_sizes("fact").agg(F.sum("files")).first()[0]
    # A compaction that stops while it writes, or before it is logged, changes nothing.
    with pytest.raises(Exception, match="stopped"):
        warehouse.rewrite("fact", FACT_SCHEMA, lambda df: df.withColumn("price", F.raise_error(F.lit("stopped")).cast("double")))
    warehouse.write_version(warehouse.fact(), "fact", "Runfinished")
    assert rows_of(warehouse.fact().collect()) == before
    assert warehouse.compact() is not None
    assert rows_of(warehouse.fact().collect()) == before and warehouse.run_log().count() == 3
    assert warehouse.folder_sizes("fact").agg(F.sum("files")).first()[0] == 1 < files
    assert warehouse.compact() is None
    committed(spark, warehouse, [row("K-1")], 9)
    assert warehouse.compact() is not None
    assert rows_of(warehouse.fact().collect()) == before + rows_of([row("K-1")])


def test_compaction_deals_many_rows_to_several_files(spark):
    warehouse = retail.new_warehouse(spark, "test-compaction-rows")
    for turn in range(4):
        committed(spark, warehouse, [row(f"I-{turn}-{i}") for i in range(30)], turn)
    before = rows_of(warehouse.fact().collect())
    done = warehouse.compact(file_rows=40)
    rows = [r["count"] for r in warehouse.read_version("fact", done, FACT_SCHEMA).groupBy(F.input_file_name()).count().collect()]
    assert len(rows) == 3 and max(rows) < 60 and rows_of(warehouse.fact().collect()) == before
    # Full files stay as they are when more rows come.
    assert warehouse.compact(file_rows=40) is None
    committed(spark, warehouse, [row("K-1"), row("K-2"), row("K-3")], 9)
    assert warehouse.compact(file_rows=40) is not None
    assert done in {r.load_id for r in warehouse.current_folders("fact").collect()}


def test_restated_labels_leave_no_drift(spark):
    warehouse = retail.new_warehouse(spark, "test-restatement")
    same = committed(spark, warehouse, [row("I-0", 5, "Toys")])
    committed(spark, warehouse, [row("I-1"), row("I-1"), row("I-2", 2, "Food & Beverage"), row("I-3", 9, "Unknown"), row("I-4", None, "Kept"), row("I-5", 3, "Old")], 1)
    labels = [("master_category", 1, "Novels"), ("master_category", 2, "Food & Beverage"), ("master_category", 3, None), ("master_payment_method", 1, "cash ")]
    patched = spark.createDataFrame(labels, "sheet string, id bigint, label string")
    assert masters.restate_labels(warehouse, patched, retail.CATEGORY_RELABEL) is not None
    got = sorted((r.invoice_no, r.category, r.payment_method) for r in warehouse.fact().collect())
    names = ["Toys", "Novels", "Novels", "Food and Beverage", "Unknown", "Kept", None]
    assert got == list(zip(["I-0", "I-1", "I-1", "I-2", "I-3", "I-4", "I-5"], names, ["cash "] * 7, strict=True))
    assert masters.label_drift(warehouse.fact(), patched, retail.CATEGORY_RELABEL).count() == 0
    assert masters.restate_labels(warehouse, patched, retail.CATEGORY_RELABEL) is None
    # A load without outdated labels stays where it is.
    again = patched.where("sheet = 'master_category'").union(spark.createDataFrame([("master_category", 9, "Known")], patched.schema))
    extra = committed(spark, warehouse, [row("I-6", 5, "Toys")], 2)
    masters.restate_labels(warehouse, again, retail.CATEGORY_RELABEL)
    folders = {r.load_id for r in warehouse.current_folders("fact").collect()}
    assert extra in folders and same not in folders


def test_a_second_catch_up_appends_no_known_invoice(spark, sf0001):
    warehouse = retail.new_warehouse(spark, "test-catch-up")
    retail.run_load(spark, sf0001, warehouse, "2024-03-15", "initial", received_before="2024-03-15")
    first = retail.run_load(spark, sf0001, warehouse, "2024-03-20", "catch_up")
    late = warehouse.appended_by(first.load_id).where("invoice_date < DATE'2024-03-15'")
    assert first.rows_inserted > 0 and late.count() > 0
    second = retail.run_load(spark, sf0001, warehouse, "2024-03-20", "catch_up")
    assert warehouse.appended_by(second.load_id).where("invoice_no IS NOT NULL").count() == 0


def test_unseen_lines_follow_the_loads_before(spark):
    at = lambda day, hour=1: dt.datetime(2024, 3, day, hour)
    lines = spark.createDataFrame([(dt.date(2024, 3, d), at(r)) for d, r in ((1, 1), (1, 6), (5, 5), (6, 6), (6, 8), (7, 7))], "invoice_date date, received_at timestamp_ntz")
    seen = [(NOW, dt.date(2024, 3, 5), "initial"), (NOW + dt.timedelta(1), dt.date(2024, 3, 6), "daily")]
    log = spark.createDataFrame(seen, "run_ts timestamp, run_date date, mode string")
    days = lambda df: sorted((r[0].day, r[1].day) for r in df.collect())
    assert days(retail.unseen_lines(lines, log)) == [(1, 6), (5, 5), (6, 8), (7, 7)]
    assert days(retail.unseen_lines(lines, log.limit(0))) == days(lines)


def test_history_numbers_on_from_the_stored_versions(spark, tmp_path):
    path = str(tmp_path / "history")
    masters.create_history(spark, path)
    for label in ("a", "b", "b", "c", None):
        table = masters.append_history(path, spark.createDataFrame([("s", 1, label)], "sheet string, id bigint, label string"))
    assert sorted(tuple(r)[2:] for r in table.collect()) == [(1, "a", False), (2, "b", False), (3, "c", False), (4, None, True)]
