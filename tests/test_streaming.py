"""Streaming jobs over small landing folders built here, including a restart."""

import datetime as dt

import pytest

from martline.plans.retail import  new_warehouse
from martline.sources.landed import TRANSACTION_SCHEMA, TOLL_LINES_SCHEMA
from martline.streaming import toll as toll_streams


def tx_rows():
    """Lines in received order, as they land."""
    d = dt.date(2024, 3, 1)
    t = dt.datetime(2024, 3, 1, 10)
    return [
        ("I-1", d, 100002, 1, 1, 1, "5.00", 1, 1, t),
        ("I-1", d, 100002, 1, 1, 1, "5.00", 1, 1, t),  # re-sent copy, same time
        (None, d, 100003, 2, 2, 1, "7.5", 2, 2, t),
        ("I-2", None, 100004, 1, 3, 1, "1", 1, 1, t),
        ("I-3", d, 100005, 1, 3, 1, "0", 1, 1, t),
        (None, d, 100003, 2, 2, 1, "7.5", 2, 2, t + dt.timedelta(days=1)),  # same line again later
        ("I-1", d, 100002, 1, 1, 2, "5.00", 1, 1, t + dt.timedelta(days=3)),  # late re-send of the invoice
    ]


def land(spark, path, rows):
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run_two_phases(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    rows = tx_rows()
    for phase in (rows[:4], rows[4:]):
        land(spark, landing, phase)
        stream = spark.readStream.schema(TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, str(tmp_path / "checkpoint")).awaitTermination()


def test_archive_stream_consolidates_members_arriving_apart(spark, tmp_path):
    landing, archive = str(tmp_path / "landing"), "t/a-20240301.tgz"
    rows = [
        (archive, "vehicle-data.csv", 1, "1,x,2,car"),
        (archive, "tollplaza-data.tsv", 1, "1\tx\t2\tcar\t2\t40\tpc1\r"),
        (archive, "payment-data.txt", 1, " 1 a b c d e 2 40 pc1 pte vc1"),
        ("t/b.tgz", "vehicle-data.csv", 1, "9"),
        (archive, "vehicle-data.csv", 2, "2"),
    ]
    lines_path, text = str(tmp_path / "lines"), str(tmp_path / "text")
    sizes = []
    for i, row in enumerate(rows):
        spark.createDataFrame([row], TOLL_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}{i // 3}")
        stream = spark.readStream.schema(TOLL_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}{i // 3}")
        # The last two lines come with a new checkpoint, whose batches count from 0 again.
        toll_streams.start_archive_stream(stream, lines_path, text, str(tmp_path / f"cp{i // 3}")).awaitTermination()
        files = {r["archive"]: r["path"] for r in toll_streams.current_text_files(spark, text).collect()}
        sizes.append(spark.read.text(files[archive]).count())
    assert sizes == [1, 1, 1, 1, 2] and set(files) == {archive, "t/b.tgz"}
    out = sorted(tuple(r) for r in toll_streams.current_consolidation(spark, text).collect())
    assert out == [(archive, 1, "1,X,2,CAR,2,40,PC1,PTE,VC1"), (archive, 2, "2,,"), ("t/b.tgz", 1, "9,,")]


def line(invoice, day, price="2.00", received=None):
    return (invoice, day, 100002, 1, 1, 1, price, 1, 1, received or dt.datetime.combine(day, dt.time(12)))


def replay(spark, tmp_path, batches, start, checkpoint="cp"):
    """Land each batch as a file of its own and run the stream after each."""
    landing = str(tmp_path / "landing")
    for rows in batches:
        land(spark, landing, rows)
        stream = spark.readStream.schema(TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, str(tmp_path / checkpoint)).awaitTermination()
