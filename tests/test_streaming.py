"""Stream jobs: restarts neither lose nor repeat deliveries; redeliveries dropped once."""

import os
import time

from pyspark.sql import functions as F

from quayside.streaming import jobs

ENVELOPE = jobs.ENVELOPE_DDL


def _write_batch(spark, folder, rows, stamp):
    part = os.path.join(folder, f"arrival-{stamp}")
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(part + ".tmp")
    for name in os.listdir(part + ".tmp"):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"{stamp:04d}.parquet")
            os.rename(os.path.join(part + ".tmp", name), target)
            os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def _message(i, data=b'{"quote_id": 1, "event": "e"}'):
    return (f"m{i}", "k" if i % 2 else "", None, {"event_type": "e"}, data)


def test_ingest_restart_keeps_every_delivery_once(spark, tmp_path):
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    # Made-up deliveries, including a redelivery, an empty and a non-UTF-8 payload.
    _write_batch(spark, source, [_message(1), _message(1), _message(2, b""), _message(3, b"\xff")], 1)
    jobs.ingest(spark, source, sink, ck, files_per_batch=1)
    _write_batch(spark, source, [_message(4), _message(5)], 2)
    jobs.ingest(spark, source, sink, ck, files_per_batch=1)
    jobs.ingest(spark, source, sink, ck, files_per_batch=1)
    out = spark.read.parquet(sink)
    assert out.count() == 6
    assert sorted(r.message_id for r in out.collect()) == ["m1", "m1", "m2", "m3", "m4", "m5"]
    assert out.where(F.col("message_id") == "m3").first().data == b"\xff"


def test_dedup_remembers_ids_across_restarts(spark, tmp_path):
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    _write_batch(spark, source, [_message(1), _message(2), _message(1)], 1)
    jobs.dedup(spark, source, sink, ck, files_per_batch=1)
    _write_batch(spark, source, [_message(2), _message(3)], 2)
    jobs.dedup(spark, source, sink, ck, files_per_batch=1)
    assert sorted(r.message_id for r in spark.read.parquet(sink).collect()) == ["m1", "m2", "m3"]


def test_quote_status_is_idempotent_latest(spark, tmp_path):
    source, table, ck = str(tmp_path / "in"), str(tmp_path / "status"), str(tmp_path / "ck")
    os.makedirs(source)

    def event(i, quote, name, when):
        body = f'{{"quote_id": {quote}, "event": "{name}"' + (f', "event_time": "{when}"' if when else "") + "}"
        return (f"m{i}", "", None, {}, body.encode())
    _write_batch(spark, source, [event(1, 7, "a", "2024-03-01T00:00:00Z"), event(2, 7, "b", None),
                                 event(3, 8, "c", None)], 1)
    _write_batch(spark, source, [event(4, 7, "d", "2024-03-01T01:00:00Z"), event(5, 8, "e", None)], 2)
    jobs.quote_status(spark, source, table, ck, files_per_batch=1)
    got = {r.quote_id: (r.event, r.message_id) for r in jobs.latest_version(spark, table).collect()}
    assert got == {7: ("d", "m4"), 8: ("e", "m5")}


def test_late_events_against_a_loop(spark, tmp_path):
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    # Made-up events by minute; m3 is redelivered later, when it would be late.
    minutes = [0, 30, 19, 20, 60, 49, None, 50, 5]
    rows = []
    for i, minute in enumerate(minutes):
        when = "" if minute is None else f', "event_time": "2024-03-01T{minute // 60:02d}:{minute % 60:02d}:00Z"'
        rows.append((f"m{i}", "", None, {}, f'{{"quote_id": 1, "event": "e"{when}}}'.encode()))
    _write_batch(spark, source, rows[:4], 1)
    _write_batch(spark, source, [*rows[4:], rows[3]], 2)
    jobs.late_events(spark, source, sink, ck)
    got = {r.message_id: r.lag_seconds for r in spark.read.parquet(f"{sink}/batch=*").collect()}
    assert got == {"m2": 660, "m5": 660, "m8": 3300}


def test_late_events_do_not_depend_on_the_files_of_a_batch(spark, tmp_path):
    """Spark reads the largest file of a batch first; the later file is the larger one here, with made-up events."""
    source = str(tmp_path / "in")
    os.makedirs(source)

    def event(i, minute):
        return (f"m{i}", "", None, {}, f'{{"quote_id": 1, "event": "e", "event_time": "2024-03-01T00:{minute:02d}:00Z"}}'.encode())

    _write_batch(spark, source, [event(0, 10)], 1)
    _write_batch(spark, source, [event(i, 10 + i) for i in range(1, 49)], 2)
    found = []
    for n in (1, 2):
        out = str(tmp_path / f"out{n}")
        jobs.late_events(spark, source, out, str(tmp_path / f"ck{n}"), files_per_batch=n)
        found.append(spark.read.parquet(f"{out}/batch=*").count())
    assert found == [0, 0]


def test_landed_deliveries_give_the_same_lags_after_a_restart(spark, tmp_path):
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up receipts as (id, received, key, published) in seconds; they are read out of order, some received together.
    rows = [(1, 0, "a", 10), (2, 0, "a", 8), (3, 5, "a", 9), (4, 5, "", 1), (5, 6, "a", 20), (6, 7, "a", 20)]
    for part in (rows[3:], rows[:3]):
        (spark.createDataFrame(part, "delivery_id BIGINT, r LONG, ordering_key STRING, p LONG")
         .select("delivery_id", F.timestamp_seconds("r").alias("received_at"), "ordering_key",
                 F.timestamp_seconds("p").alias("publish_time")).write.mode("append").parquet(source))
        jobs.land_deliveries(spark, source, sink, ck)
    got = {r.ordering_key: tuple(r)[1:] for r in jobs.ordering_key_lag(spark.read.parquet(sink)).collect()}
    assert got == {"a": (5, 2, 1.5, 2.0), "": (1, 0, None, None)}


def test_quotes_are_not_sent_whole_to_every_task(spark, tmp_path, capsys):
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(source)
    _write_batch(spark, source, [_message(1), _message(2, b'{"quote_id": 2, "event": "e"}'), _message(1)], 1)
    table = str(tmp_path / "quotes")
    spark.createDataFrame([(1, "b", "p"), (1, "c", "q")], "quote_id long, broker string, product string").write.parquet(table)
    jobs.enrich_with_quotes(spark, source, spark.read.parquet(table), sink, ck).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    rows = spark.read.parquet(sink).select("message_id", "broker", "product").collect()
    assert {tuple(r) for r in rows} == {("m1", "b", "p"), ("m1", "c", "q"), ("m2", None, None)} and len(rows) == 3
