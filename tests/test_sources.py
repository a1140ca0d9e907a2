"""Readers: user pages, worksheet rows, gender XML, archives and workbooks."""

import io
import os
import tarfile
import zipfile

import pytest
from martline.sources.masters import gender_records, missing_master_inputs, sheet_records
from martline.sources.user_api import fetch_pages, page_errors, page_records, user_dimension, user_id_conflicts

PAGES = "fetch_id long, url string, fetched_at timestamp_ntz, status int, body string"


def pages(spark):
    # Made-up API pages for the test: a good page, a 503, a cut-off body and its retry.
    import datetime as dt

    t = dt.datetime(2024, 4, 1, 2, 0, 0)
    good = '{"users": [{"id": 1, "firstName": " Ana", "lastName": "Lee"}, {"id": 2, "firstName": null}], "total": 2}'
    retry = '{"users": [{"id": 3, "firstName": "Zoë", "lastName": "Noé"}, {"id": 1, "firstName": " Ana", "lastName": "Li"}]}'
    rows = [
        (1, "u?skip=0", t, 200, good),
        (2, "u?skip=50", t + dt.timedelta(seconds=1), 503, "<html>503</html>"),
        (3, "u?skip=50", t + dt.timedelta(seconds=2), 200, retry[:30]),
        (4, "u?skip=50", t + dt.timedelta(seconds=3), 200, retry),
        (5, "u?skip=99", t + dt.timedelta(seconds=4), 200, '{"total": 0}'),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_page_records_keep_text_exactly(spark):
    recs = sorted((r["fetch_id"], r["pos"], r["id"], r["first_name"], r["last_name"]) for r in page_records(pages(spark)).collect())
    assert recs == [(1, 0, 1, " Ana", "Lee"), (1, 1, 2, None, None), (4, 0, 3, "Zoë", "Noé"), (4, 1, 1, " Ana", "Li")]


def test_page_errors_reason_and_recovery(spark):
    errs = {r["fetch_id"]: (r["reason"], r["recovered"]) for r in page_errors(pages(spark)).collect()}
    assert errs == {2: ("status", True), 3: ("body", True), 5: ("body", False)}


def test_user_dimension_takes_latest_fetch(spark):
    dim = {r["id"]: (r["full_name"], r["records"], r["fetch_id"]) for r in user_dimension(pages(spark)).collect()}
    assert dim == {1: (" Ana Li", 2, 4), 2: (None, 1, 1), 3: ("Zoë Noé", 1, 4)}
    conflicts = [(r["id"], r["records"], r["variants"]) for r in user_id_conflicts(pages(spark)).collect()]
    assert conflicts == [(1, 2, 2)]


def test_sheet_records_skip_title_and_header(spark):
    rows = [
        ("landing/base/masters.xlsx", "master_category", 1, ["Title"]),
        ("landing/base/masters.xlsx", "master_category", 2, ["id", "category"]),
        ("landing/base/masters.xlsx", "master_category", 3, [" 1 ", "Apparel "]),
        ("landing/base/masters.xlsx", "master_category", 4, ["2", " "]),
        ("landing/base/masters.xlsx", "master_category", 5, [None, None]),
        ("landing/base/masters.xlsx", "master_category", 6, ["3"]),
        ("landing/daily/masters.xlsx", "master_payment_method", 1, ["Title"]),
        ("landing/daily/masters.xlsx", "master_payment_method", 2, ["id", "payment_method"]),
    ]
    df = spark.createDataFrame(rows, "workbook string, sheet string, row_no long, cells array<string>")
    got = sorted(tuple(r) for r in sheet_records(df).collect())
    assert got == [
        ("base", "master_category", 1, "Apparel ", "category"),
        ("base", "master_category", 2, None, "category"),
        ("base", "master_category", 3, None, "category"),
    ]


GENDERS = """<?xml version="1.0"?>
<!-- made-up gender master for the test -->
<genders>
  <gender id="1"><name> Male </name></gender>
  <gender id="2">
    <name>Female</name>
  </gender>
  <gender id="4"><name/></gender>
  <gender id="6"/>
  <retired><gender id="5"><name>Old</name></gender></retired>
</genders>
"""


def test_gender_records_direct_children_only(spark):
    df = spark.createDataFrame([("g.xml", GENDERS)], "path string, content string")
    assert sorted(tuple(r) for r in gender_records(df).collect()) == [(1, " Male "), (2, "Female"), (4, None), (6, None)]


def test_gender_records_reject_bad_id(spark):
    bad = GENDERS.replace('id="2"', 'id="two"')
    df = spark.createDataFrame([("g.xml", bad)], "path string, content string")
    with pytest.raises(Exception) as err:
        gender_records(df).collect()
    assert "gender id" in str(err.value)


def test_missing_master_inputs(spark):
    sheets = spark.createDataFrame(
        [("landing/base/masters.xlsx", "master_category", 1, ["t"])], "workbook string, sheet string, row_no long, cells array<string>"
    )
    docs = spark.createDataFrame([], "path string, content string")
    missing = sorted((r["path"], r["sheet"] or "") for r in missing_master_inputs(spark, sheets, docs).collect())
    assert len(missing) == 6
    assert ("landing/base/genders.xml", "") in missing
    assert ("landing/base/masters.xlsx", "master_category") not in missing


def test_fetch_pages_reports_errors_per_url(spark, tmp_path):
    page = tmp_path / "p1.json"
    page.write_text('{"users": []}')
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{tmp_path}/missing.json",)], "url string")
    got = {r["url"]: (r["body"], r["error"] is None) for r in fetch_pages(urls, partitions=2).collect()}
    assert got[f"file://{page}"] == ('{"users": []}', True)
    assert got[f"file://{tmp_path}/missing.json"][1] is False


def test_scan_lines_numbers_across_many_splits(spark, tmp_path):
    from martline.sources.lines import scan_lines

    folder = tmp_path / "txt"
    folder.mkdir()
    # Made-up member files: one large (many splits), one with CR endings and an empty line.
    (folder / "big.txt").write_text("".join(f"line {i}\n" for i in range(1, 20001)))
    (folder / "crlf.tsv").write_bytes(b"a\r\nb\rc\n\nd")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_lines(spark, str(folder), root=str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r["line_no"], r["line"]) for r in rows if r["source"] == "txt/big.txt")
    assert big == [(i, f"line {i}") for i in range(1, 20001)]
    crlf = sorted((r["line_no"], r["line"]) for r in rows if r["source"] == "txt/crlf.tsv")
    assert crlf == [(1, "a\r"), (2, "b\rc"), (3, ""), (4, "d")]


def test_missing_files(spark, tmp_path):
    from martline.sources.lines import missing_files

    (tmp_path / "a.csv").write_text("x\n")
    (tmp_path / "empty.tsv").write_text("")
    expected = spark.createDataFrame([("a.csv",), ("empty.tsv",), ("gone.txt",)], "path string")
    assert sorted(r["path"] for r in missing_files(spark, expected, str(tmp_path)).collect()) == ["empty.tsv", "gone.txt"]


def test_page_and_gender_files(spark, tmp_path):
    from martline.sources.masters import gender_files
    from martline.sources.user_api import page_files

    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    # Made-up saved API responses for the test.
    (pages_dir / "p1.json").write_text('{"users": [{"id": 9, "firstName": "Iñes", "lastName": "Dal"}]}')
    (pages_dir / "p2.json").write_text('{"users": [{"id": 9, "firstN')
    recs = [(r["id"], r["first_name"]) for r in page_records(page_files(spark, str(pages_dir))).collect()]
    assert recs == [(9, "Iñes")]
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()
    (xml_dir / "genders.xml").write_text(GENDERS)
    assert sorted(tuple(r) for r in gender_files(spark, str(xml_dir)).collect())[0] == (1, " Male ")


def test_sheet_dimension_selects_one_sheet(spark):
    from martline.sources.masters import sheet_dimension

    records = spark.createDataFrame(
        [("base", "master_category", 1, "Books", "category"), ("daily", "master_category", 1, "Novels", "category"),
         ("base", "master_shopping_mall", 1, "Plaza", "shopping_mall")],
        "workbook string, sheet string, id long, label string, label_column string",
    )
    dim = sheet_dimension(records, "base", "master_category")
    assert dim.columns == ["id", "category"] and [tuple(r) for r in dim.collect()] == [(1, "Books")]


def test_user_dimension_tie_breaks(spark):
    import datetime as dt

    t = dt.datetime(2024, 4, 1, 2, 0, 0)
    # Made-up pages: fetches 7 and 8 share a time; fetch 8 lists user 5 twice.
    rows = [
        (7, "u?a", t, 200, '{"users": [{"id": 5, "firstName": "A", "lastName": "One"}]}'),
        (8, "u?b", t, 200, '{"users": [{"id": 5, "firstName": "B", "lastName": "Two"}, {"id": 5, "firstName": "C", "lastName": null}]}'),
        (6, "u?c", t - dt.timedelta(seconds=1), 200, '{"users": [{"id": 5, "firstName": "Z", "lastName": "Old"}]}'),
    ]
    dim = user_dimension(spark.createDataFrame(rows, PAGES)).collect()
    assert [(r["id"], r["first_name"], r["last_name"], r["full_name"], r["records"], r["fetch_id"]) for r in dim] == [
        (5, "C", None, None, 4, 8)
    ]
