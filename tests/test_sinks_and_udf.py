"""Table sinks (append by name, staged overwrite) and user-function lifecycle hooks."""

import glob
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from quayside.operators.udf import LifecycleFunction, flat_map_rows, map_rows, run_with_lifecycle
from quayside.session import fresh_database
from quayside.sinks.tables import TableRefused, append_by_name, append_counted, overwrite_staged

# The hook recorder below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PL = "jobid STRING, scenarioid BIGINT, migration_pl DOUBLE, default_pl DOUBLE"


def test_append_by_name_creates_and_duplicates(spark):
    table = f"{fresh_database(spark, 't')}.pl"
    rows = spark.createDataFrame([("a", 1, 1.0, float("nan")), (None, None, None, None)], PL)
    assert append_counted(rows, table) == (2, 2)
    append_by_name(rows.select("default_pl", "jobid", "scenarioid", "migration_pl"), table)
    assert spark.table(table).count() == 4
    assert spark.table(table).where(F.isnan("default_pl")).count() == 2
    with pytest.raises(TableRefused):
        append_by_name(rows.withColumnRenamed("jobid", "job"), table)


def test_failed_append_adds_nothing(spark):
    table = f"{fresh_database(spark, 't')}.pl"
    append_by_name(spark.createDataFrame([("a", 1, 1.0, 1.0)], PL), table)
    failing = spark.range(100).select(F.lit("x").alias("jobid"), F.col("id").alias("scenarioid"),
                                      F.lit(1.0).alias("migration_pl"),
                                      F.when(F.col("id") == 77, F.raise_error("boom")).otherwise(1.0)
                                      .cast("double").alias("default_pl"))
    with pytest.raises(Exception):
        append_by_name(failing, table)
    assert spark.table(table).count() == 1


def test_staged_overwrite_keeps_old_rows_on_failure(spark):
    database = fresh_database(spark, "t")
    table = f"{database}.pl"
    overwrite_staged(spark.createDataFrame([("old", 1, 1.0, 1.0)], PL), table)
    failing = spark.range(10).select(F.lit("new").alias("jobid"), F.col("id").alias("scenarioid"),
                                     F.lit(1.0).alias("migration_pl"),
                                     F.when(F.col("id") == 5, F.raise_error("boom")).otherwise(1.0)
                                     .cast("double").alias("default_pl"))
    with pytest.raises(Exception):
        overwrite_staged(failing, table)
    assert [r.jobid for r in spark.table(table).collect()] == ["old"]
    overwrite_staged(spark.createDataFrame([("new", 2, 2.0, 2.0)], PL), table)
    append_by_name(spark.createDataFrame([("more", 3, 3.0, 3.0)], PL), table)
    assert sorted(r.jobid for r in spark.table(table).collect()) == ["more", "new"]
    with pytest.raises(TableRefused):
        overwrite_staged(spark.createDataFrame([("x", 1)], "jobid STRING, other INT"), table)
    with pytest.raises(TableRefused):
        overwrite_staged(spark.table(table), table, source_table=table)


class Recorder(LifecycleFunction):
    """Writes each hook call to a per-task file so the test can read the order back."""

    folder = None

    def setup(self):
        self.path = os.path.join(self.folder, uuid.uuid4().hex)
        self._log("setup")

    def _log(self, event):
        with open(self.path, "a") as handle:
            handle.write(event + "\n")

    def start_bundle(self):
        self._log("start")

    def process(self, element):
        if element["id"] == -1:
            raise ValueError("bad element")
        return element

    def finish_bundle(self):
        self._log("finish")

    def teardown(self):
        self._log("teardown")


def _check_order(events, failed=False):
    assert events[0] == "setup" and events[-1] == "teardown"
    body = events[1:-1]
    if failed:
        assert body[-1] == "start"
        body = body[:-1]
    assert body == ["start", "finish"] * (len(body) // 2)


def test_lifecycle_order_on_success_and_failure(spark, tmp_path):
    folder = str(tmp_path / "hooks")
    os.makedirs(folder)
    make = type("R", (Recorder,), {"folder": folder})
    df = spark.range(0, 50, numPartitions=3).select(F.col("id"))
    empty = spark.range(0, 0, numPartitions=1)
    assert run_with_lifecycle(df.union(empty), make).count() == 50
    for path in glob.glob(os.path.join(folder, "*")):
        _check_order(open(path).read().split())
    failing_folder = str(tmp_path / "hooks-fail")
    os.makedirs(failing_folder)
    make_failing = type("R2", (Recorder,), {"folder": failing_folder})
    bad = spark.createDataFrame([(1,), (-1,)], "id BIGINT").coalesce(1)
    with pytest.raises(Exception):
        run_with_lifecycle(bad, make_failing).collect()
    logs = [open(p).read().split() for p in glob.glob(os.path.join(failing_folder, "*"))]
    assert logs and all(log[-1] == "teardown" for log in logs)


def test_map_and_flat_map_rows(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, None), (3, [])], "id BIGINT, tags ARRAY<STRING>")
    doubled = map_rows(df, lambda r: {"id": r["id"] * 2}, "id BIGINT").collect()
    assert sorted(r.id for r in doubled) == [2, 4, 6]
    flat = flat_map_rows(df, lambda r: None if r["tags"] is None else [{"id": r["id"], "tag": t} for t in r["tags"]],
                         "id BIGINT, tag STRING").collect()
    assert sorted((r.id, r.tag) for r in flat) == [(1, "a"), (1, "b")]
