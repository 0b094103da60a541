"""Bulk-load reports, batch-wise reading of the stream, session gaps and repeatable samples."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.plans.pl_lines import csv_bulk_load
from quayside.session import fresh_database, work_dir
from quayside.streaming import jobs


def feed(spark, rows, files=1):
    folder = work_dir(spark, "feed")
    df = spark.createDataFrame(rows, jobs.ENVELOPE_DDL)
    df.repartition(files).write.parquet(folder)
    return folder


def message(i, key="k", minutes=0):
    return (f"m{i}", key, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes), {"a": "b"}, b"x")


def test_load_report_has_running_totals(spark):
    lines = [("b.csv", 1, 1, "j,1,1.5,2"), ("b.csv", 2, 2, "j,2,1,2"), ("a.csv", 3, 1, "j,x,1,2"), ("a.csv", 4, 2, "j,3,1,2"),
             ("c.csv", 5, 1, ""), ("d.csv", 6, 1, '"j,1",4,,')]
    table = f"{fresh_database(spark, 'report')}.pl"
    report = csv_bulk_load(spark.createDataFrame(lines, "file_name string, line_id long, line_no int, line string"), table)
    assert sorted(map(tuple, report.collect()), key=lambda r: r[1]) == [
        ("b.csv", 1, "loaded", 2, 2), ("a.csv", 2, "rejected", 0, 2), ("c.csv", 3, "loaded", 0, 2), ("d.csv", 4, "loaded", 1, 3)]
    assert spark.table(table).count() == 3


def test_each_run_takes_one_batch(spark):
    source = feed(spark, [message(i) for i in range(10)], files=3)
    sink, checkpoint = work_dir(spark, "taken"), work_dir(spark, "taken-progress")
    runs = []
    while (run := jobs.take_batch(spark, source, sink, checkpoint, time_limit=1, files_per_batch=1)) is not None:
        runs.append(run)
    assert runs == [1, 2, 3]
    assert sorted(r.message_id for r in spark.read.parquet(sink).collect()) == sorted(f"m{i}" for i in range(10))


def test_gap_of_exactly_thirty_minutes_starts_a_session(spark):
    source = feed(spark, [message(1), message(2, minutes=29), message(3, minutes=59), message(4, key="")])
    sink = work_dir(spark, "sessions")
    jobs.sessions(spark, source, sink, work_dir(spark, "sessions-progress"))
    found = sorted((r.session_start.minute, r.session_end.hour, r.session_end.minute, r.n_messages)
                   for r in spark.read.parquet(sink).collect())
    assert found == [(0, 0, 59, 2), (59, 1, 29, 1)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(900, 901), (7, 7)], "a long, b long")), "a", "b")
    labels = dict(map(tuple, found.collect()))
    assert labels == {i: 1 for i in range(1, 401)} | {900: 900, 901: 900}
