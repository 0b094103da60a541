import random

import numpy as np
import pytest

from quayside.operators.ordered import as_of_join, greatest_between, lower_in_both, overlaps, trailing_sums


@pytest.fixture(params=[1, 7])
def ranges(spark, request):
    """Run with all rows in one range and in several."""
    keys = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("strictly", [False, True])
def test_as_of_join_equals_a_loop(spark, ranges, strictly):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    left = [(i, rng.choice(keys), rng.choice([None, *range(40)])) for i in range(300)]
    right = [(rng.choice(keys), rng.choice([None, *range(0, 40, 3)]), i) for i in range(60)]
    found = as_of_join(spark.createDataFrame(left, "id long, k string, t long"),
                       spark.createDataFrame(right, "k string, since long, v long"),
                       ["k"], "t", "since", "r", ties=["v"], strictly=strictly).collect()

    def latest(k, t):
        fits = [(s, v) for key, s, v in right if key == k and None not in (k, t, s) and (s < t if strictly else s <= t)]
        return max(fits, default=None)

    assert len(found) == 300
    assert {r.id: r.r and (r.r.since, r.r.v) for r in found} == {i: latest(k, t) for i, k, t in left}


def test_trailing_sums_equal_a_loop(spark, ranges):
    rng = random.Random(2)
    rows = [(rng.randrange(3000) * 60, rng.randrange(100)) for _ in range(400)] + [(600, 1)] * 50
    df = spark.createDataFrame(rows, "s long, v long").selectExpr("timestamp_seconds(s) AS at", "v")
    found = trailing_sums(df, "at", "1 hour", {"total": "v"}).selectExpr("unix_seconds(at) AS s", "total").collect()
    assert len(found) == len({s for s, _ in rows})
    assert all(r.total == sum(v for s, v in rows if r.s - 3600 <= s <= r.s) for r in found)


def test_rows_lower_in_both_columns_equal_a_loop(spark, ranges):
    rng = random.Random(3)
    rows = [(i, rng.choice("xxy"), rng.randrange(-3, 9), rng.randrange(12) / 2) for i in range(250)]
    found = lower_in_both(spark.createDataFrame(rows, "id long, g string, a int, b double"), "id", ["g"], "a", "b", "n").collect()
    assert {r.id: r.n for r in found} == {
        i: sum(g == h and c < a and d < b for _, h, c, d in rows) for i, g, a, b in rows}
    same = spark.createDataFrame([(1, "x", 5, 1.0), (2, "x", 5, 2.0)], "id long, g string, a int, b double")
    assert [r.n for r in lower_in_both(same, "id", ["g"], "a", "b", "n").collect()] == [0, 0]
    assert lower_in_both(same.where("false"), "id", ["g"], "a", "b", "n").collect() == []


def test_overlaps_equal_a_loop(spark, ranges):
    rng = random.Random(4)
    rows = [(i, s, s + rng.choice([1, 2, 5, 90])) for i in range(200) for s in [rng.randrange(120)]]
    found = overlaps(spark.createDataFrame(rows, "id long, s long, e long"), "id", "s", "e").collect()
    running = {t: sum(s <= t < e for _, s, e in rows) for t in range(220)}
    assert {r.id: (r.n_overlapping, r.peak) for r in found} == {
        i: (sum(s < f and t < e for j, t, f in rows if j != i), max(running[t] for t in range(s, e))) for i, s, e in rows}


def test_greatest_between_equals_slices():
    values = np.random.default_rng(5).integers(0, 50, 37)
    start, stop = np.array([(a, b) for a in range(37) for b in range(a + 1, 38)]).T
    assert greatest_between(values, start, stop).tolist() == [values[a:b].max() for a, b in zip(start, stop)]
