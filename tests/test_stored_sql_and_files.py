"""Stored SQL steps, stored functions, text files and pass-through streams, compared row by row with what they should give."""

import datetime
import json

from pyspark.sql import functions as F

from quayside.functions import draws
from quayside.operators.replicate import prepend_columns
from quayside.plans.pl_lines import csv_bulk_load
from quayside.plans.quotes import DEFAULT_SEED, export_json_lines, register_draw_functions
from quayside.plans.transactions import records_as_json
from quayside.session import fresh_database, work_dir
from quayside.sinks.tables import query_append
from quayside.streaming import jobs

SOURCE = "CREATE TABLE IF NOT EXISTS pl_files (jobid STRING, scenarioid BIGINT, migration_pl DOUBLE, default_pl DOUBLE) USING csv LOCATION"
TARGET = "CREATE TABLE IF NOT EXISTS totals (jobid STRING, total DOUBLE)"
STORE = {
    "sql/totals.sql": "SELECT jobid, sum(default_pl) FROM pl_files GROUP BY jobid",
    "sql/doubled.sql": "SELECT total * 2 AS twice FROM totals",
    "sql/wrong.sql": "SELECT nothing FROM totals",
    "ddl/source.ddl": SOURCE, "ddl/target.ddl": TARGET,
}


def _spark_step(sql):
    return {"execstep": sql, "sqlloc": f"sql/{sql}.sql", "dataloc": "pl", "schemaloc": "ddl/source.ddl",
            "targetschema": "ddl/target.ddl", "targettable": "totals"}


def test_query_is_appended_again_each_time(spark):
    table = f"{fresh_database(spark, 'append_test')}.t"
    for _ in range(2):
        query_append(spark, "SELECT 1 AS a, 'x' AS b", table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "x")] * 2


def test_stored_functions_draw_like_the_column_functions(spark):
    database = fresh_database(spark, "draws_test")
    register_draw_functions(spark, database)
    low, high = draws.DATE_LOW, draws.DATE_HIGH
    rows = spark.range(200).select(
        F.expr(f"{database}.rand_date(DATE'{low}', DATE'{high}', string(id))").alias("day"),
        F.expr(f"{database}.rand_range(5, 9, string(id))").alias("number"),
        draws.rand_date(low, high, DEFAULT_SEED, F.col("id")).alias("same_day"),
        draws.rand_range(5, 9, DEFAULT_SEED, F.col("id")).alias("same_number")).collect()
    assert all((r.day, r.number) == (r.same_day, r.same_number) for r in rows)
    assert {r.number for r in rows} == {5, 6, 7, 8, 9}
    first, last = (datetime.date.fromisoformat(str(x)) for x in (low, high))
    assert {r.day for r in rows} == {first + datetime.timedelta(d) for d in range((last - first).days + 1)}


def test_prepended_columns_come_first(spark):
    df = prepend_columns(spark.createDataFrame([(1, "x")], "a int, `b.c` string"), [F.lit(7).alias("new"), (F.col("a") + 1).alias("next")])
    assert df.columns == ["new", "next", "a", "b.c"] and tuple(df.first()) == (7, 2, 1, "x")


def test_exported_json_lines_hold_every_value(spark):
    rows = [(1, 'a "b"\n', None, datetime.datetime(2024, 3, 1, 5), ["x", None]), (2, "", 1.5, None, [])]
    folder = work_dir(spark, "export-test")
    export_json_lines(spark.createDataFrame(rows, "id long, t string, v double, at timestamp, l array<string>"), folder)
    found = sorted((json.loads(r.value) for r in spark.read.text(folder).collect()), key=lambda r: r["id"])
    assert found == [{"id": 1, "t": 'a "b"\n', "v": None, "at": "2024-03-01T05:00:00.000000Z", "l": ["x", None]},
                     {"id": 2, "t": "", "v": 1.5, "at": None, "l": []}]


def test_clashing_header_names_stop_no_file(spark):
    files = [(1, "a,a,a0\n1,2,3"), (2, "a,a,b\n1,2,3"), (3, "a,b\n1,2")]
    found = records_as_json(spark.createDataFrame(files, "file_id long, body string")).orderBy("file_id").collect()
    assert [json.loads(r.line) for r in found] == [
        {"0:a": "1", "1:a": "2", "2:a0": "3"}, {"a0": "1", "a1": "2", "b": "3"}, {"a": "1", "b": "2"}]


def test_load_numbers_go_on_and_each_load_reports_its_own_files(spark):
    table = f"{fresh_database(spark, 'loads_test')}.pl"
    kind = "file_name string, line_id long, line_no int, line string"
    first = csv_bulk_load(spark.createDataFrame([("a", 1, 1, "j,1,1,2"), ("b", 2, 1, "j,2,1,2")], kind), table).collect()
    second = csv_bulk_load(spark.createDataFrame([("c", 1, 1, "j,3,1,2")], kind), table).collect()
    assert sorted(r.load_no for r in first) == [1, 2]
    assert [tuple(r) for r in second] == [("c", 3, "loaded", 1, 3)]


def test_streams_pass_messages_on_unchanged(spark):
    rows = [(f"m{i}", "k", datetime.datetime(2024, 3, 1, 0, 0, i), {"a": "b"}, bytes([i])) for i in range(9)]
    root = work_dir(spark, "pass-test")
    spark.createDataFrame(rows, jobs.ENVELOPE_DDL).repartition(3).write.parquet(f"{root}/feed")
    jobs.passthrough(spark, f"{root}/feed", f"{root}/same", f"{root}/c1", files_per_batch=1)
    assert sorted((r.message_id, r.ordering_key, r.publish_time, r.attributes, bytes(r.data))
                  for r in spark.read.parquet(f"{root}/same").collect()) == rows
    jobs.log_sink(spark, f"{root}/feed", f"{root}/log", f"{root}/c2", files_per_batch=1)
    assert sorted(r.line for r in jobs.read_log_lines(spark, f"{root}/log").collect()) == [
        f'm{i}\t2024-03-01T00:00:0{i}.000000Z\t{{"a":"b"}}\tdata=0{i}' for i in range(9)]
