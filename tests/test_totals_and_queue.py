import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.plans.quote_totals import activity_cube, best_prices, daily_summaries, span_totals
from quayside.session import fresh_database, work_dir
from quayside.sinks import sync
from quayside.sinks.sync import sync_table
from quayside.sinks.tables import append_by_name
from quayside.streaming import queue

DAY = datetime.date(2024, 3, 1)


def test_spans_are_answered_from_daily_summaries(spark):
    draw = random.Random(1)
    rows = [(draw.choice([0, 1, 2, 9, 30]), draw.choice([None, *map(str, range(400))]),
             draw.choice([None, float("nan"), *[draw.random()] * 8])) for _ in range(5000)]
    rows += [(60, None, None)]
    quotes = (spark.createDataFrame(rows, "n int, phone_hash string, annual_premium double")
              .withColumn("quoted_at", F.expr("timestamp'2024-03-01 13:00:00' + make_dt_interval(n)")))
    found = span_totals(daily_summaries(quotes)).collect()
    assert len(found) == 6 * 3
    for row in found:
        last = (row.last_day - DAY).days
        span = [r for r in rows if last - row.n_days < r[0] <= last]
        customers = len({r[1] for r in span} - {None})
        premiums = sorted(r[2] for r in span if r[2] is not None and r[2] == r[2])
        assert row.n_quotes == len(span) and abs(row.est_customers - customers) <= 0.05 * customers
        for share, value in ((0.5, row.median_premium), (0.9, row.p90_premium)):
            if not premiums:
                assert value is None
                continue
            ranks = [i + 1 for i, p in enumerate(premiums) if p == value]
            assert min(abs(r - share * len(premiums)) for r in ranks) <= 0.01 * len(premiums) + 1


def test_cube_counts_each_quote_once_in_every_total(spark):
    draw = random.Random(2)
    rows = [(draw.choice([DAY, None]), draw.choice(["car", "home", None]), draw.choice(["web", None]), draw.randrange(90) * 10 ** 9)
            for _ in range(700)]
    expected = defaultdict(list)
    for row in rows:
        for gid in range(8):
            expected[(*(None if gid & 4 >> i else row[i] for i in range(3)), gid)].append(row[3])
    found = activity_cube(spark.createDataFrame(rows, "day date, product string, channel string, quote_id long")).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {k: (len(v), len(set(v))) for k, v in expected.items()}


def test_sold_quotes_stand_beside_the_best_offer(spark):
    # customer 1 holds quotes 1 to 4 through a phone and a vehicle; made-up hashes
    rows = [(1, " A  b", "car", 90.0, "p1", None, True), (2, "a B", "car", 70.0, "p1", "v1", False), (3, None, "car", 80.0, None, "v1", None),
            (4, "c", "home", 10.0, "p1", None, True), (5, "c", "car", 5.0, "p9", None, True), (6, "d", "car", 0.0, "p1", None, True),
            (7, "d", "car", float("nan"), "p1", None, True)]
    quotes = spark.createDataFrame(rows, "quote_id long, broker string, product string, annual_premium double, phone_hash string, "
                                         "reg string, converted boolean").withColumn("vehicle", F.struct(F.col("reg").alias("reg_hash")))
    found = sorted(map(tuple, best_prices(quotes).collect()))
    assert found == [(1, 1, 3, 1, 70.0, 20.0), (4, 1, 1, 1, 10.0, 0.0), (5, 5, 1, 1, 5.0, 0.0)]


def _table(spark, rows):
    table = f"{fresh_database(spark, 'sync_test')}.t"
    append_by_name(spark.createDataFrame(rows, "k string, v double"), table)
    return table


NAN = float("nan")


def test_sync_reports_the_changed_rows_and_nothing_the_second_time(spark):
    table = _table(spark, [("a", 1.0)] * 3 + [("b", None), (None, NAN), ("z", -0.0), ("old", 2.0)])
    source = spark.createDataFrame([("a", 1.0), ("b", None), ("b", None), (None, NAN), ("z", 0.0), ("new", 3.0)], "k string, v double")
    changes = Counter({(r.k, r.v): r.copies_added for r in sync_table(source, table).collect()})
    assert changes == {("a", 1.0): -2, ("b", None): 1, ("old", 2.0): -1, ("new", 3.0): 1}
    assert Counter(map(repr, spark.table(table).collect())) == Counter(map(repr, source.collect()))
    assert sync_table(source, table).collect() == []


def test_failed_sync_leaves_the_table(spark, monkeypatch):
    table = _table(spark, [("a", 1.0)])

    def fail(*_):
        raise OSError("disk is full")

    monkeypatch.setattr(sync, "overwrite_staged", fail)
    with pytest.raises(OSError):
        sync_table(spark.createDataFrame([("b", 2.0)], "k string, v double"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", 1.0)]


def test_queue_neither_loses_nor_repeats_rows_when_stopped_before_acknowledging(spark, monkeypatch):
    root = work_dir(spark, "queue-test")
    rows = [(n, n % 7) for n in range(100)]
    queue.number_log(spark.createDataFrame(rows, "id long, at long"), ["at", "id"], f"{root}/log")
    assert queue.take(spark, f"{root}/log", f"{root}/c", 30) == 30

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(queue, "acknowledge", stop)
        with pytest.raises(KeyboardInterrupt):
            queue.take(spark, f"{root}/log", f"{root}/c", 50)
    assert queue.consumed(spark, f"{root}/c").count() == 30
    while queue.take(spark, f"{root}/log", f"{root}/c", 40):      # another size after the stop
        pass
    found = queue.consumed(spark, f"{root}/c").orderBy("position").collect()
    assert [(r.position, r.id) for r in found] == [(i + 1, n) for i, (n, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))]
