"""Toll consolidation and analyses."""

import datetime as dt

from martline.plans import toll
from martline.sources.landed import toll_lines

from .conftest import assert_same

LINES = "archive string, member string, line_no long, line string"


def test_zip_runs_to_the_longest_member_with_empty_parts(spark):
    rows = [
        ("a.tgz", "vehicle-data.csv", 1, "a,b"),
        ("a.tgz", "vehicle-data.csv", 2, "c,d"),
        ("a.tgz", "vehicle-data.csv", 3, "e,f"),
        ("a.tgz", "tollplaza-data.tsv", 1, "1\t2\t3\t4\t5\t6\t7\r"),
        ("a.tgz", "payment-data.txt", 1, " 1 2 3 4 5 6 7 8 9 x y"),
        ("a.tgz", "payment-data.txt", 2, " 1 2 3 4 5 6 7 8 9 p q"),
    ]
    out = sorted((r["line_no"], r["line"]) for r in toll.consolidate(spark.createDataFrame(rows, LINES)).collect())
    assert out == [(1, "A,B,5,6,7,X,Y"), (2, "C,D,,P,Q"), (3, "E,F,,")]


def test_consolidation_and_fields_match_sql(spark, sf001):
    lines = toll_lines(spark, sf001)
    assert_same(toll.consolidate(lines), toll.CONSOLIDATION_SQL, sf001)
    assert_same(toll.member_fields(lines, toll.TSV_MEMBER, toll.tsv_fields), toll.PLAZA_TSV_FIELDS_SQL, sf001)
    assert_same(toll.member_line_counts(lines), toll.MEMBER_LINE_COUNTS_SQL, sf001)
    assert_same(toll.missing_members(lines), toll.MISSING_MEMBERS_SQL, sf001)
    assert_same(toll.misaligned_lines(lines), toll.MISALIGNED_LINES_SQL, sf001)
    assert_same(toll.duplicate_passes(lines), toll.DUPLICATE_PASSES_SQL, sf001)


def test_typed_passes_parse_quotes_and_missing_members(spark):
    rows = [
        ("toll/c/tolls-20240307.tgz", "vehicle-data.csv", 1, '7,Thu Mar  7 06:05:33 2024,123,"car, rental",4,vc1'),
        ("toll/c/tolls-20240307.tgz", "tollplaza-data.tsv", 1, "7\tx\t123\tcar\t4\t4010\tpc 7\r"),
        ("toll/c/tolls-20240307.tgz", "payment-data.txt", 1, "   7 Thu Mar  7 06:05:33 2024 123 4010 pc7 ptc vc1"),
        ("toll/c/tolls-20240307.tgz", "vehicle-data.csv", 2, "8,Wed Mar  6 20:00:00 2024,x,truck,two,vc2"),
    ]
    got = {r["line_no"]: r for r in toll.passes_typed(spark.createDataFrame(rows, LINES)).collect()}
    first, second = got[1], got[2]
    assert (first["row_id"], first["vehicle_no"], first["vehicle_type"], first["axles"]) == (7, 123, "car, rental", 4)
    assert (first["plaza_id"], first["plaza_code"], first["payment_code"]) == (4010, "pc 7", "ptc")
    assert first["pass_ts"] == dt.datetime(2024, 3, 7, 6, 5, 33)
    assert (second["vehicle_no"], second["axles"], second["plaza_id"], second["payment_code"]) == (None, None, None, None)
    late = toll.late_passes(toll.passes_typed(spark.createDataFrame(rows, LINES))).collect()
    assert [(r["line_no"], r["hours_early"], r["archive_date"]) for r in late] == [(2, 4, dt.date(2024, 3, 7))]


def test_frequent_vehicles_rank_ties_by_number(spark):
    passes = spark.createDataFrame([(v,) for v in [5, 5, 3, 3, 9, None, None, None]], "vehicle_no long")
    out = [tuple(r) for r in toll.frequent_vehicles(passes, k=2).collect()]
    assert out == [(1, 3, 2), (2, 5, 2)]


def test_ordered_text_files_per_group(spark, tmp_path):
    import glob
    import os

    from martline.sinks.text import write_ordered_lines

    big = spark.range(1, 1_000_006).selectExpr("'a' AS g", "id AS n", "concat('A', id) AS line")
    small = spark.createDataFrame([("b", n, f"B{n}") for n in range(1, 4)], "g string, n long, line string")
    out = str(tmp_path / "out")
    write_ordered_lines(big.union(small).repartition(5), out, "g", "n", "line", partitions=8)

    def read(group):
        files = sorted(glob.glob(os.path.join(out, f"g={group}", "part-*")))
        return files, [line for f in files for line in open(f).read().splitlines()]

    files_a, lines_a = read("a")
    files_b, lines_b = read("b")
    assert lines_a == [f"A{n}" for n in range(1, 1_000_006)] and len(files_a) == 1
    assert lines_b == ["B1", "B2", "B3"] and len(files_b) == 1


def lines_of(spark, archive, **members):
    names = {"csv": toll.CSV_MEMBER, "tsv": toll.TSV_MEMBER, "payment": toll.PAYMENT_MEMBER}
    rows = [(archive, names[kind], i, line) for kind, lines in members.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "archive string, member string, line_no bigint, line string")


def test_passes_match_by_id_whatever_the_order_of_lines(spark):
    """Invented lines: the members are shuffled, one repeats an id, and each lacks one."""
    lines = lines_of(
        spark,
        "a",
        csv=['2,Thu Mar  7 06:10:00 2024,7,"car, rental",2,vc2', "1,Thu Mar  7 06:00:00 2024,7,süd car,2,vc1", "1,x,0,other,2,vc9", ",no id"],
        tsv=["3\tt\t8\tbus\t4\t30\tpc 3\r", "1\tt\t7\tcar\t2\t10\tpc1\r", "2\tt\t7\tcar\t2\t20\t\r"],
        payment=["  3 Thu Mar 7 06:00:00 2024 8 30 pc 3 ptc vc3", "1 Thu Mar 7 06:00:00 2024 7 10 pc1 ptp vc1", "   "],
    )
    got = sorted(tuple(r)[1:] for r in toll.consolidate_by_id(lines).collect())
    assert got == [
        ("1", "THU MAR  7 06:00:00 2024", "7", "SüD CAR", "2", "10", "PC1", "PTP", "VC1"),
        ("2", "THU MAR  7 06:10:00 2024", "7", "CAR, RENTAL", "2", "20", None, None, None),
        ("3", None, None, None, "4", "30", "PC 3", "PTC", "VC3"),
    ]


def test_trips_between_plazas(spark):
    """Invented passes: vehicle 7 drives 10 -> 20 -> 20 -> 10 -> 20, vehicle 8 drives 10 -> 20 in another archive."""
    drive = [("06:00:00", 10), ("06:10:00", 20), ("06:10:30", 20), ("07:00:00", 10), ("07:20:00", 20)]
    csv = [f"{i},Thu Mar  7 {at} 2024,7,car" for i, (at, _) in enumerate(drive)]
    first = lines_of(spark, "a", csv=csv, tsv=[f"{i}\tt\t7\tcar\t2\t{plaza}\tpc" for i, (_, plaza) in enumerate(drive)])
    second = lines_of(
        spark,
        "b",
        csv=["1,Thu Mar  7 06:00:00 2024,8,car", "2,Thu Mar  7 09:00:00 2024,8,car", "3,never,8,car"],
        tsv=["1\tt\t8\tcar\t2\t10\tpc", "2\tt\t8\tcar\t2\t20\tpc", "3\tt\t8\tcar\t2\t10\tpc"],
    )
    got = {tuple(r) for r in toll.plaza_flows(toll.consolidate_by_id(first.union(second))).collect()}
    assert got == {(10, 20, 3, 2, 20.0), (20, 20, 1, 1, 0.5), (20, 10, 1, 1, 49.5)}


def test_text_files_are_numbered_across_splits(spark, tmp_path):
    """Invented members, read in splits of 4 kB."""
    archive = tmp_path / "in" / "toll" / "tolls 1+1.tgz"
    archive.mkdir(parents=True)
    csv = [f"{i},t,{i},ü\r" for i in range(3_000)]
    (archive / toll.CSV_MEMBER).write_bytes("".join(line + "\n" for line in csv).encode())
    (archive / toll.PAYMENT_MEMBER).write_bytes(b"whole\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "4096")
        got = sorted(tuple(r) for r in toll.consolidate_text_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [("toll/tolls 1+1.tgz", i + 1, f"{i},T,{i},ü\r,,{'WHOLE' if i == 0 else ''}") for i in range(3_000)]
    assert got == want
