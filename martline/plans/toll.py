"""Toll-record consolidation and analyses.

Each daily toll archive holds three line-aligned members: line n of each
describes the same vehicle pass. The consolidation cuts fields out of each
member, zips the three by line number and upper-cases the result.

Members come in as numbered lines ``(archive, member, line_no, line)``
(see :mod:`martline.sources.archive` for reading ``.tgz`` files into that
shape). Zipping is one aggregation keyed by ``(archive, line_no)`` that
picks each member's line with a conditional ``max``: one shuffle, at most
three rows per key, and re-delivered copies of a line collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions import (
    archive_date,
    ascii_upper,
    blanks_to_delimiter,
    delete_chars,
    field,
    parse_ctime,
    select_fields,
    squeeze_spaces,
)
from martline.operators.positional import zip_by_position
from martline.session import fresh_dir
from martline.sinks.text import write_ordered_lines
from martline.sources.landed import toll_lines
from martline.sources.lines import scan_lines

# The three members of every toll archive.
CSV_MEMBER = "vehicle-data.csv"
TSV_MEMBER = "tollplaza-data.tsv"
PAYMENT_MEMBER = "payment-data.txt"
MEMBERS = (CSV_MEMBER, TSV_MEMBER, PAYMENT_MEMBER)


def csv_fields(line: F.Column) -> F.Column:
    """Fields 1-4 of a vehicle line, split on every comma (quotes not special)."""
    return select_fields(line, ",", 1, 4)


def tsv_fields(line: F.Column) -> F.Column:
    """Fields 5-7 of a plaza line split on tabs; CR deleted; each space or tab becomes a comma."""
    return blanks_to_delimiter(delete_chars(select_fields(line, "\t", 5, 7), "\r"), ",", " \t")


def payment_fields(line: F.Column) -> F.Column:
    """Fields 11-12 of a payment line after squeezing runs of spaces (no trim), comma-joined."""
    return F.translate(select_fields(squeeze_spaces(line), " ", 11, 12), " ", ",")


def member_fields(lines: DataFrame, member: str, cut) -> DataFrame:
    """``(archive, line_no, fields)`` for every line of one member."""
    return lines.where(F.col("member") == member).select("archive", "line_no", cut(F.col("line")).alias("fields"))


def by_position(lines: DataFrame) -> DataFrame:
    """One row per (archive, line_no) holding the raw line of each member (null if absent)."""

    def pick(member: str) -> F.Column:
        return F.max(F.when(F.col("member") == member, F.col("line")))

    return lines.groupBy("archive", "line_no").agg(
        pick(CSV_MEMBER).alias("csv_line"), pick(TSV_MEMBER).alias("tsv_line"), pick(PAYMENT_MEMBER).alias("payment_line")
    )


def consolidate(lines: DataFrame) -> DataFrame:
    """Zip the cut members line by line: ``upper(C + ',' + T + ',' + P)``.

    A missing member or line contributes an empty part, like ``paste``; the
    rows run from line 1 to the longest member's last line.
    """
    parts = [
        member_fields(lines, CSV_MEMBER, csv_fields),
        member_fields(lines, TSV_MEMBER, tsv_fields),
        member_fields(lines, PAYMENT_MEMBER, payment_fields),
    ]
    zipped = zip_by_position(parts, keys=["archive"], text_col="fields", sep=",")
    return zipped.select("archive", "line_no", ascii_upper(F.col("line")).alias("line"))


def export_records(records: DataFrame, out: str) -> DataFrame:
    """Write consolidated records as one ordered text file per archive under ``out``, then read those files.

    What is returned, ``(archive, line_no, line)``, comes from the files, numbered by position. So it is
    what their readers get, and the records are computed once.
    """
    write_ordered_lines(records, out, "archive", "line_no", "line")
    return scan_lines(records.sparkSession, out, folders=["archive"])


def consolidate_archives(spark: SparkSession, archives: str, out: str) -> DataFrame:
    """The toll pipeline from files: read every ``.tgz`` under ``archives`` without
    unpacking it, consolidate, and write one ordered text file per archive under ``out``.

    Returns the consolidated records ``(archive, line_no, line)``.
    """
    from martline.sources.archive import scan_archives

    return export_records(consolidate(scan_archives(spark, archives, root=archives, members=MEMBERS)), out)


def consolidate_text_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The toll pipeline from unpacked archives: ``folder`` holds one folder per archive with its members as text files.

    A line's number is its position in its file, however large the file is and however many tasks read it.
    An archive is named by its folder's path below ``folder``. Writes and returns what
    :func:`consolidate_archives` does.
    """
    lines = scan_lines(spark, folder, root=folder)
    member = F.substring_index("source", "/", -1)
    archive = F.left("source", F.length("source") - F.length(member) - 1)
    named = lines.select(archive.alias("archive"), member.alias("member"), "line_no", "line")
    return export_records(consolidate(named.where(F.col("member").isin(*MEMBERS))), out)


def consolidate_by_id(lines: DataFrame) -> DataFrame:
    """One row per archive and pass id, with the fields each member has for that pass.

    Members are matched by the id at the start of their lines, not by position, so a doubled, missing or shifted line
    cannot mix two passes. Where a member repeats an id, its first line counts; lines without an id are left out. A
    member without the id, and an empty field, give nulls.
    """
    member, line = F.col("member"), F.col("line")
    row_id = (
        F.when(member == CSV_MEMBER, F.substring_index(line, ",", 1))
        .when(member == TSV_MEMBER, F.substring_index(line, "\t", 1))
        .when(member == PAYMENT_MEMBER, F.substring_index(F.trim(line), " ", 1))
    )
    keyed = lines.select("archive", row_id.alias("row_id"), "member", "line_no", "line").where(F.col("row_id") != "")

    def first_line(name: str) -> F.Column:
        return F.min_by(F.when(member == name, line), F.when(member == name, F.col("line_no")))

    passes = keyed.groupBy("archive", "row_id").agg(
        first_line(CSV_MEMBER).alias("csv"), first_line(TSV_MEMBER).alias("tsv"), first_line(PAYMENT_MEMBER).alias("payment")
    )
    csv = F.from_csv("csv", "row_id STRING, pass_time STRING, vehicle_no STRING, vehicle_type STRING, rest STRING", {"quote": '"', "escape": '"'})
    tsv = F.translate("tsv", "\r", "")
    tokens = F.split(F.trim("payment"), " +")
    fields = {
        "pass_time": csv["pass_time"],
        "vehicle_no": csv["vehicle_no"],
        "vehicle_type": csv["vehicle_type"],
        "axles": field(tsv, "\t", 5),
        "plaza_id": field(tsv, "\t", 6),
        "plaza_code": field(tsv, "\t", 7),
        "payment_code": F.try_element_at(tokens, F.lit(-2)),
        "vehicle_code": F.try_element_at(tokens, F.lit(-1)),
    }
    return passes.select("archive", "row_id", *[F.nullif(ascii_upper(c), F.lit("")).alias(n) for n, c in fields.items()])


def plaza_flows(passes: DataFrame) -> DataFrame:
    """Trips from one plaza to the next: how many, by how many vehicles, and their median time in minutes.

    ``passes`` are those of :func:`consolidate_by_id`. A vehicle's passes within one archive, in order of
    time, make the trips. Passes without a readable id, vehicle, plaza or time are left out.
    """
    typed = passes.select(
        "archive",
        F.col("row_id").try_cast("bigint").alias("row_id"),
        F.col("vehicle_no").try_cast("bigint").alias("vehicle_no"),
        F.col("plaza_id").try_cast("bigint").alias("from_plaza_id"),
        parse_ctime("pass_time").cast("timestamp_ntz").alias("at"),
    ).dropna()
    drive = Window.partitionBy("archive", "vehicle_no").orderBy("at", "row_id")
    trips = typed.select(
        "vehicle_no",
        "from_plaza_id",
        F.lead("from_plaza_id").over(drive).alias("to_plaza_id"),
        F.timestamp_diff("SECOND", F.col("at"), F.lead("at").over(drive)).alias("seconds"),
    ).where(F.col("to_plaza_id").isNotNull())
    # The exact median keeps a count per different number of seconds, not per trip.
    return trips.groupBy("from_plaza_id", "to_plaza_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("vehicle_no").alias("vehicles"), (F.median("seconds") / 60).alias("median_minutes")
    )


def passes_typed(lines: DataFrame) -> DataFrame:
    """One typed pass per vehicle-CSV line, with plaza and payment fields from the same line number."""
    zipped = by_position(lines).where(F.col("csv_line").isNotNull())
    csv = F.from_csv(
        F.col("csv_line"),
        "row_id STRING, ts STRING, vehicle_no STRING, vehicle_type STRING, axles STRING, vehicle_code STRING",
        {"quote": '"', "mode": "PERMISSIVE"},
    )
    tsv = F.translate(F.col("tsv_line"), "\r", "")
    payment_tokens = F.split(F.trim(F.col("payment_line")), " +")
    return zipped.select(
        "archive",
        "line_no",
        csv.getField("row_id").try_cast("bigint").alias("row_id"),
        parse_ctime(csv.getField("ts")).alias("pass_ts"),
        csv.getField("vehicle_no").try_cast("bigint").alias("vehicle_no"),
        csv.getField("vehicle_type").alias("vehicle_type"),
        csv.getField("axles").try_cast("int").alias("axles"),
        csv.getField("vehicle_code").alias("vehicle_code"),
        field(tsv, "\t", 6).try_cast("bigint").alias("plaza_id"),
        field(tsv, "\t", 7).alias("plaza_code"),
        F.when(F.size(payment_tokens) >= 2, F.element_at(payment_tokens, -2)).alias("payment_code"),
    )


def member_line_counts(lines: DataFrame) -> DataFrame:
    """Line counts of the three members per archive and whether they agree."""

    def count(member: str) -> F.Column:
        return F.count_distinct(F.when(F.col("member") == member, F.col("line_no")))

    counts = lines.groupBy("archive").agg(
        count(CSV_MEMBER).alias("csv_lines"), count(TSV_MEMBER).alias("tsv_lines"), count(PAYMENT_MEMBER).alias("payment_lines")
    )
    return counts.withColumn(
        "aligned", (F.col("csv_lines") == F.col("tsv_lines")) & (F.col("tsv_lines") == F.col("payment_lines"))
    )


def missing_members(lines: DataFrame) -> DataFrame:
    """(archive, member) for each expected member absent from a known archive."""
    archives = lines.select("archive").distinct()
    expected = archives.select("archive", F.explode(F.array(*[F.lit(m) for m in MEMBERS])).alias("member"))
    present = lines.select("archive", "member").distinct()
    return expected.join(present, ["archive", "member"], "left_anti")


def misaligned_lines(lines: DataFrame) -> DataFrame:
    """Line numbers where the members' row ids disagree, so zipping mixes passes."""
    zipped = by_position(lines)
    csv_id = F.substring_index(F.col("csv_line"), ",", 1)
    tsv_id = F.substring_index(F.col("tsv_line"), "\t", 1)
    pay_id = F.substring_index(F.trim(F.col("payment_line")), " ", 1)
    ids = zipped.select(
        "archive", "line_no", csv_id.alias("csv_row_id"), tsv_id.alias("tsv_row_id"), pay_id.alias("payment_row_id")
    )
    present = F.filter(F.array("csv_row_id", "tsv_row_id", "payment_row_id"), lambda x: x.isNotNull())
    return ids.where((F.size(present) >= 2) & (F.size(F.array_distinct(present)) > 1))


def duplicate_passes(lines: DataFrame) -> DataFrame:
    """Row ids on two or more vehicle-CSV lines of one archive."""
    csv = lines.where(F.col("member") == CSV_MEMBER).select(
        "archive", "line_no", F.substring_index(F.col("line"), ",", 1).alias("row_id")
    ).distinct()
    return (
        csv.groupBy("archive", "row_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
        .where(F.col("lines") >= 2)
    )


def traffic_by_plaza_hour(passes: DataFrame) -> DataFrame:
    """Passes and distinct vehicles per plaza and hour."""
    return (
        passes.where(F.col("plaza_id").isNotNull() & F.col("pass_ts").isNotNull())
        .groupBy("plaza_id", F.date_trunc("hour", "pass_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("passes"), F.count_distinct("vehicle_no").alias("vehicles"))
    )


def vehicle_type_mix(passes: DataFrame) -> DataFrame:
    """Share of each vehicle type among a plaza's passes."""
    pairs = passes.where(F.col("plaza_id").isNotNull()).groupBy("plaza_id", "vehicle_type").agg(
        F.count(F.lit(1)).alias("passes")
    )
    plaza_total = F.sum("passes").over(Window.partitionBy("plaza_id"))
    return pairs.select("plaza_id", "vehicle_type", "passes", (F.col("passes") / plaza_total).cast("double").alias("share"))


def payment_mix_by_plaza(passes: DataFrame) -> DataFrame:
    """Passes per payment code at each plaza."""
    return passes.where(F.col("plaza_id").isNotNull()).groupBy("plaza_id", "payment_code").agg(
        F.count(F.lit(1)).alias("passes")
    )


def frequent_vehicles(passes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with the most passes, ranked (ties by vehicle number)."""
    per_vehicle = passes.where(F.col("vehicle_no").isNotNull()).groupBy("vehicle_no").agg(
        F.count(F.lit(1)).alias("passes")
    )
    top = per_vehicle.orderBy(F.col("passes").desc(), F.col("vehicle_no").asc()).limit(k)
    # At most k rows remain, so one ordered window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.col("passes").desc(), F.col("vehicle_no").asc()))
    return top.select(rank.cast("int").alias("rank"), "vehicle_no", "passes")


def late_passes(passes: DataFrame) -> DataFrame:
    """Passes dated before their archive's day, with whole hours early."""
    day = archive_date(F.col("archive"))
    # Wall-clock arithmetic (no zone), so a daylight-saving change cannot shift the hours.
    wall = F.col("pass_ts").cast("timestamp_ntz")
    midnight = day.cast("timestamp_ntz")
    return passes.where(F.to_date("pass_ts") < day).select(
        "archive",
        "line_no",
        "row_id",
        "pass_ts",
        day.alias("archive_date"),
        F.timestamp_diff("HOUR", wall, midnight).cast("int").alias("hours_early"),
    )


# -- jobs ----------------------------------------------------------------------


def toll_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: consolidate every archive and write one ordered text file per archive."""
    return export_records(consolidate(toll_lines(spark, tables_dir)), fresh_dir(spark, "toll-consolidated"))


def toll_keyed_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: consolidate every archive by pass id."""
    return consolidate_by_id(toll_lines(spark, tables_dir))


def toll_plaza_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: trips between toll plazas with their median time."""
    return plaza_flows(consolidate_by_id(toll_lines(spark, tables_dir)))


def vehicle_csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: fields 1-4 of every vehicle CSV line."""
    return member_fields(toll_lines(spark, tables_dir), CSV_MEMBER, csv_fields)


def plaza_tsv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: fields 5-7 of every plaza TSV line, CR removed, blanks turned into commas."""
    return member_fields(toll_lines(spark, tables_dir), TSV_MEMBER, tsv_fields)


def payment_aligned_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: tokens 11 and 12 of every space-aligned payment line."""
    return member_fields(toll_lines(spark, tables_dir), PAYMENT_MEMBER, payment_fields)


def toll_passes_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: one typed vehicle-pass record per vehicle CSV line."""
    return passes_typed(toll_lines(spark, tables_dir))


def toll_member_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: member line counts per archive."""
    return member_line_counts(toll_lines(spark, tables_dir))


def missing_toll_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: expected members absent from each archive."""
    return missing_members(toll_lines(spark, tables_dir))


def toll_misaligned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: line numbers where the members describe different passes."""
    return misaligned_lines(toll_lines(spark, tables_dir))


def toll_duplicate_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: pass ids on more than one vehicle CSV line of an archive."""
    return duplicate_passes(toll_lines(spark, tables_dir))


def toll_traffic_by_plaza_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: passes and distinct vehicles per plaza and hour."""
    return traffic_by_plaza_hour(passes_typed(toll_lines(spark, tables_dir)))


def toll_vehicle_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: vehicle type shares per plaza."""
    return vehicle_type_mix(passes_typed(toll_lines(spark, tables_dir)))


def toll_payment_mix_by_plaza(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: passes per payment code at each plaza."""
    return payment_mix_by_plaza(passes_typed(toll_lines(spark, tables_dir)))


def toll_frequent_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the twenty vehicles with the most passes."""
    return frequent_vehicles(passes_typed(toll_lines(spark, tables_dir)))


def toll_late_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: passes recorded in an archive dated after the pass."""
    return late_passes(passes_typed(toll_lines(spark, tables_dir)))


# -- the same results in SQL (DuckDB), for the tests, over ``toll_lines`` ------------------------------------


def _cut_sql(expr: str, sep: str, first: int, last: int) -> str:
    return (
        f"CASE WHEN strpos({expr}, {sep}) = 0 THEN {expr} "
        f"ELSE array_to_string(string_split({expr}, {sep})[{first}:{last}], {sep}) END"
    )


CSV_CUT_SQL = _cut_sql("line", "','", 1, 4)
TSV_CUT_SQL = "translate(replace(" + _cut_sql("line", "chr(9)", 5, 7) + ", chr(13), ''), ' ' || chr(9), ',,')"
PAYMENT_CUT_SQL = "replace(" + _cut_sql("regexp_replace(line, ' +', ' ', 'g')", "' '", 11, 12) + ", ' ', ',')"


def _member_fields_sql(member: str, cut: str) -> str:
    return f"SELECT archive, line_no, {cut} AS fields FROM toll_lines WHERE member = '{member}'"


VEHICLE_CSV_FIELDS_SQL = _member_fields_sql(CSV_MEMBER, CSV_CUT_SQL)
PLAZA_TSV_FIELDS_SQL = _member_fields_sql(TSV_MEMBER, TSV_CUT_SQL)
PAYMENT_ALIGNED_FIELDS_SQL = _member_fields_sql(PAYMENT_MEMBER, PAYMENT_CUT_SQL)

CONSOLIDATION_SQL = f"""
WITH c AS ({VEHICLE_CSV_FIELDS_SQL}), t AS ({PLAZA_TSV_FIELDS_SQL}), p AS ({PAYMENT_ALIGNED_FIELDS_SQL}),
     k AS (SELECT DISTINCT archive, line_no FROM toll_lines)
SELECT k.archive, k.line_no,
       translate(coalesce(c.fields, '') || ',' || coalesce(t.fields, '') || ',' || coalesce(p.fields, ''),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line
FROM k LEFT JOIN c USING (archive, line_no) LEFT JOIN t USING (archive, line_no) LEFT JOIN p USING (archive, line_no)
"""

KEYED_CONSOLIDATION_SQL = f"""
WITH keyed AS (
  SELECT archive, member, line_no, line,
         CASE member WHEN '{CSV_MEMBER}' THEN split_part(line, ',', 1) WHEN '{TSV_MEMBER}' THEN split_part(line, chr(9), 1)
                     ELSE split_part(trim(line, ' '), ' ', 1) END AS row_id
  FROM toll_lines WHERE member IN ('{CSV_MEMBER}', '{TSV_MEMBER}', '{PAYMENT_MEMBER}')),
p AS (
  SELECT archive, row_id,
         arg_min(line, line_no) FILTER (member = '{CSV_MEMBER}') AS c,
         arg_min(line, line_no) FILTER (member = '{TSV_MEMBER}') AS t,
         arg_min(line, line_no) FILTER (member = '{PAYMENT_MEMBER}') AS p
  FROM keyed WHERE row_id <> '' GROUP BY ALL),
f AS (
  SELECT archive, row_id,
         list_transform(regexp_extract_all(c, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS cf,
         string_split(replace(t, chr(13), ''), chr(9)) AS tf, regexp_split_to_array(trim(p, ' '), ' +') AS pf
  FROM p)
SELECT archive, row_id, {", ".join(f"translate(nullif({value}, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS {name}" for name, value in {
    "pass_time": "cf[2]", "vehicle_no": "cf[3]", "vehicle_type": "cf[4]",
    "axles": "tf[5]", "plaza_id": "tf[6]", "plaza_code": "tf[7]", "payment_code": "pf[-2]", "vehicle_code": "pf[-1]",
}.items())}
FROM f
"""

PLAZA_FLOWS_SQL = f"""
WITH passes AS (
  SELECT archive, TRY_CAST(row_id AS BIGINT) AS row_id, TRY_CAST(vehicle_no AS BIGINT) AS vehicle_no,
         TRY_CAST(plaza_id AS BIGINT) AS plaza_id,
         try_strptime(regexp_replace(regexp_replace(trim(pass_time), '^[A-Z]+ +', ''), ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') AS t
  FROM ({KEYED_CONSOLIDATION_SQL})),
trips AS (
  SELECT vehicle_no, plaza_id AS a, lead(plaza_id) OVER w AS b, epoch(lead(t) OVER w - t) / 60 AS minutes
  FROM passes WHERE row_id IS NOT NULL AND vehicle_no IS NOT NULL AND plaza_id IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY archive, vehicle_no ORDER BY t, row_id))
SELECT a AS from_plaza_id, b AS to_plaza_id, count(*) AS trips, count(DISTINCT vehicle_no) AS vehicles,
       median(minutes) AS median_minutes
FROM trips WHERE b IS NOT NULL GROUP BY 1, 2
"""

MEMBER_LINE_COUNTS_SQL = f"""
SELECT archive,
       count(DISTINCT line_no) FILTER (WHERE member = '{CSV_MEMBER}') AS csv_lines,
       count(DISTINCT line_no) FILTER (WHERE member = '{TSV_MEMBER}') AS tsv_lines,
       count(DISTINCT line_no) FILTER (WHERE member = '{PAYMENT_MEMBER}') AS payment_lines,
       csv_lines = tsv_lines AND tsv_lines = payment_lines AS aligned
FROM toll_lines GROUP BY archive
"""

MISSING_MEMBERS_SQL = f"""
SELECT a.archive, m.member
FROM (SELECT DISTINCT archive FROM toll_lines) a
CROSS JOIN (VALUES ('{CSV_MEMBER}'), ('{TSV_MEMBER}'), ('{PAYMENT_MEMBER}')) m(member)
WHERE NOT EXISTS (SELECT 1 FROM toll_lines t WHERE t.archive = a.archive AND t.member = m.member)
"""

MISALIGNED_LINES_SQL = f"""
WITH k AS (
  SELECT archive, line_no,
         max(CASE WHEN member = '{CSV_MEMBER}' THEN split_part(line, ',', 1) END) AS csv_row_id,
         max(CASE WHEN member = '{TSV_MEMBER}' THEN split_part(line, chr(9), 1) END) AS tsv_row_id,
         max(CASE WHEN member = '{PAYMENT_MEMBER}' THEN split_part(trim(line), ' ', 1) END) AS payment_row_id
  FROM toll_lines GROUP BY 1, 2)
SELECT * FROM k
WHERE len(list_filter([csv_row_id, tsv_row_id, payment_row_id], lambda x: x IS NOT NULL)) >= 2
  AND len(list_distinct(list_filter([csv_row_id, tsv_row_id, payment_row_id], lambda x: x IS NOT NULL))) > 1
"""

DUPLICATE_PASSES_SQL = f"""
SELECT archive, split_part(line, ',', 1) AS row_id, count(*) AS lines, min(line_no) AS first_line_no
FROM toll_lines WHERE member = '{CSV_MEMBER}' GROUP BY 1, 2 HAVING count(*) >= 2
"""

PASSES_TYPED_SQL = f"""
SELECT archive, line_no,
       TRY_CAST(cf[1] AS BIGINT) AS row_id,
       try_strptime(regexp_replace(regexp_replace(trim(cf[2]), '^[A-Za-z]+ +', ''), ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') AS pass_ts,
       TRY_CAST(cf[3] AS BIGINT) AS vehicle_no, cf[4] AS vehicle_type, TRY_CAST(cf[5] AS INTEGER) AS axles,
       cf[6] AS vehicle_code, TRY_CAST(tf[6] AS BIGINT) AS plaza_id, tf[7] AS plaza_code,
       CASE WHEN len(pf) >= 2 THEN pf[len(pf) - 1] END AS payment_code
FROM (
  SELECT *,
         list_transform(regexp_extract_all(c, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS cf,
         string_split(t, chr(9)) AS tf,
         string_split(regexp_replace(trim(p), ' +', ' ', 'g'), ' ') AS pf
  FROM (
    SELECT archive, line_no,
           max(CASE WHEN member = '{CSV_MEMBER}' THEN line END) AS c,
           max(CASE WHEN member = '{TSV_MEMBER}' THEN replace(line, chr(13), '') END) AS t,
           max(CASE WHEN member = '{PAYMENT_MEMBER}' THEN line END) AS p
    FROM toll_lines GROUP BY 1, 2) z
  WHERE c IS NOT NULL) f
"""


def over_passes(final: str) -> str:
    """``final`` (reading ``passes``) over the typed passes."""
    return f"WITH passes AS ({PASSES_TYPED_SQL})\n{final}"


TRAFFIC_BY_PLAZA_HOUR_SQL = over_passes(
    "SELECT plaza_id, date_trunc('hour', pass_ts) AS hour, count(*) AS passes, count(DISTINCT vehicle_no) AS vehicles "
    "FROM passes WHERE plaza_id IS NOT NULL AND pass_ts IS NOT NULL GROUP BY 1, 2"
)
VEHICLE_TYPE_MIX_SQL = over_passes(
    "SELECT plaza_id, vehicle_type, count(*) AS passes, "
    "count(*) / sum(count(*)) OVER (PARTITION BY plaza_id) AS share FROM passes WHERE plaza_id IS NOT NULL GROUP BY 1, 2"
)
PAYMENT_MIX_BY_PLAZA_SQL = over_passes(
    "SELECT plaza_id, payment_code, count(*) AS passes FROM passes WHERE plaza_id IS NOT NULL GROUP BY 1, 2"
)
FREQUENT_VEHICLES_SQL = over_passes(
    "SELECT CAST(row_number() OVER (ORDER BY passes DESC, vehicle_no) AS INTEGER) AS rank, vehicle_no, passes "
    "FROM (SELECT vehicle_no, count(*) AS passes FROM passes WHERE vehicle_no IS NOT NULL GROUP BY 1) v "
    "QUALIFY rank <= 20"
)
LATE_PASSES_SQL = over_passes(
    "SELECT archive, line_no, row_id, pass_ts, d AS archive_date, "
    "CAST(floor(epoch(CAST(d AS TIMESTAMP) - pass_ts) / 3600) AS INTEGER) AS hours_early "
    "FROM (SELECT *, CAST(strptime(regexp_extract(archive, '(\\d{8})\\.tgz$', 1), '%Y%m%d') AS DATE) AS d FROM passes) "
    "WHERE CAST(pass_ts AS DATE) < d"
)
