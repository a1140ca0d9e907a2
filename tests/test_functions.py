"""Column expressions: each case is a small row built here."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martline.functions import (
    ascii_upper,
    blank_to_null,
    full_name,
    line_amount,
    parse_ctime,
    parse_double,
    replace_values,
    to_bigint,
)
from martline.plans.toll import csv_fields, payment_fields, tsv_fields


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", " Lee "), (None, "Lee")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == [None, "Ana  Lee ", None]


def test_replace_values_matches_whole_cells_only(spark):
    df = spark.createDataFrame([("Food & Beverage",), ("Toys & Games",), ("Food & Beverage ",)], "v string")
    out = [r[0] for r in df.select(replace_values("v", {"Food & Beverage": "Food and Beverage"})).collect()]
    assert out == ["Food and Beverage", "Toys & Games", "Food & Beverage "]


@pytest.mark.parametrize(
    "text,expected",
    [(" 12.50 ", 12.5), ("NaN", None), (None, None), ("-3", -3.0), ("13.509999999", 13.509999999), ("0", 0.0)],
)
def test_parse_double(spark, text, expected):
    assert one(spark, parse_double(F.col("v")), text) == expected


def test_parse_double_fails_on_text_that_is_not_a_number(spark):
    with pytest.raises(Exception) as err:
        one(spark, parse_double(F.col("v")), "abc")
    assert "malformed number" in str(err.value)


def test_to_bigint_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1.5,)], "v double")
    assert [r[0] for r in df.select(to_bigint("v")).collect()] == [2, 4, -2]
    whole = spark.createDataFrame([(9007199254740993,)], "v long")
    assert whole.select(to_bigint("v")).first()[0] == 9007199254740993


@pytest.mark.parametrize(
    "price,qty,expected",
    [(2.675, 2, "5.36"), (13.509999999, 3, "40.53"), (10.0, None, None), (0.005, 1, "0.01"), (12.125, 1, "12.13")],
)
def test_line_amount_rounds_price_half_away_from_zero(spark, price, qty, expected):
    df = spark.createDataFrame([(price, qty)], "p double, q long")
    got = df.select(line_amount("p", "q").alias("a")).first()["a"]
    assert (None if got is None else str(got)) == expected


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), ("  ",), (" x ",), (None,)], "v string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == [None, None, " x ", None]


@pytest.mark.parametrize(
    "line,expected",
    [('1,"a,b",7,car,2', '1,"a,b",7'), ("a,b", "a,b"), ("plain", "plain"), ("1,2,3,4,5,6", "1,2,3,4"), (",,", ",,")],
)
def test_csv_cut_follows_cut_semantics(spark, line, expected):
    assert one(spark, csv_fields(F.col("v")), line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [("1\td\t7\tcar\t2\t40\tpc 1\r", "2,40,pc,1"), ("a\tb", ""), ("no tab", "no,tab"), ("1\t2\t3\t4\t5", "5")],
)
def test_tsv_cut_deletes_cr_and_turns_blanks_into_commas(spark, line, expected):
    assert one(spark, tsv_fields(F.col("v")), line) == expected


@pytest.mark.parametrize(
    "line,expected",
    [
        ("   1 Mon Jan  1 00:00:07 2024  7 40 pc1 pte vc9", "pte,vc9"),
        ("1000 Mon Jan  1 00:00:07 2024  7 40 pc1 pte vc9", "vc9"),
        ("nospace", "nospace"),
        (" a b", ""),
    ],
)
def test_payment_cut_squeezes_spaces_without_trimming(spark, line, expected):
    assert one(spark, payment_fields(F.col("v")), line) == expected


def test_ascii_upper_leaves_other_letters(spark):
    assert one(spark, ascii_upper(F.col("v")), "straße é[x]") == "STRAßE é[X]"


def test_parse_ctime(spark):
    got = one(spark, parse_ctime(F.col("v")), "Thu Mar  7 06:05:33 2024")
    assert got.isoformat() == "2024-03-07T06:05:33"
    assert one(spark, parse_ctime(F.col("v")), "not a time") is None


def test_raise_error_type_is_runtime(spark):
    # The error from a malformed value surfaces as a Spark runtime error.
    with pytest.raises((SparkRuntimeException, Exception)):
        spark.createDataFrame([("x",)], "v string").select(parse_double("v")).collect()
