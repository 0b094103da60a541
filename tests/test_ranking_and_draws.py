"""Skew-safe ranking against brute force; repeatable exact draws."""

import math
import random

from pyspark.sql import functions as F

from quayside.functions import draws
from quayside.operators.components import link_components
from quayside.operators.ranking import earlier_maximum, kth_smallest_per_group, top_k_per_group


def _groups(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else f"g{i % 7}"  # one group holds two thirds of the rows
        v = rng.choice([rng.gauss(0, 100), float(rng.randint(-3, 3)), -math.inf]) if i % 50 == 0 else rng.gauss(0, 100)
        rows.append((g, i, v))
    rows.append(("tiny", 1, 5.0))
    return rows


def test_kth_smallest_matches_sorting(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, v DOUBLE")
    got = {r.g: r for r in kth_smallest_per_group(df, ["g"], "v", 0.01).collect()}
    by_group = {}
    for g, _, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        values.sort()
        k = math.ceil(len(values) / 100)
        assert got[g].n == len(values) and got[g].k == k
        assert got[g].kth == values[k - 1]
        below = [v for v in values if v < values[k - 1]]
        assert got[g].below == len(below)
        if below:
            assert got[g].below_sum == sum(below) or math.isclose(got[g].below_sum, sum(below), rel_tol=1e-9)


def test_earlier_maximum_matches_a_loop(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["hot", "hot", "a", None]), i, rng.choice([None, rng.randint(0, 10 ** 6)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, i BIGINT, v BIGINT").repartition(5)
    for groups in (["g"], []):
        seen, expected = {}, {}
        for g, i, v in rows:
            key = g if groups else 0
            expected[i] = seen.get(key)
            seen[key] = v if seen.get(key) is None else max(seen[key], v if v is not None else seen[key])
        got = earlier_maximum(df, groups, ["i"], "v", "before")
        assert got.columns == ["g", "i", "v", "before"]
        assert {r.i: r.before for r in got.collect()} == expected
    assert earlier_maximum(df.limit(0), ["g"], ["i"], "v", "before").collect() == []


def test_top_k_matches_sorting(spark):
    rows = _groups(5)
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, v DOUBLE")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3, salts=16).collect()
    got = {(r.g, r["rank"]): r.id for r in got}
    by_group = {}
    for g, i, v in rows:
        by_group.setdefault(g, []).append((-v, i))
    for g, items in by_group.items():
        for rank, (_, i) in enumerate(sorted(items)[:3], 1):
            assert got[(g, rank)] == i


def test_draws_bounds_repeatable_and_spread(spark):
    base = spark.range(0, 20000).withColumnRenamed("id", "key")
    def drawn(df):
        return df.select("key", draws.rand_range(draws.ID_LOW, draws.ID_HIGH, 11, F.col("key")).alias("n"),
                         draws.rand_date(draws.DATE_LOW, draws.DATE_HIGH, 11, F.col("key")).alias("d"))
    one = {r.key: (r.n, r.d) for r in drawn(base).collect()}
    two = {r.key: (r.n, r.d) for r in drawn(base.repartition(7, "key")).collect()}
    assert one == two
    other = {r.key: r.n for r in base.select("key", draws.rand_range(1, 10**9, 12, F.col("key")).alias("n")).collect()}
    assert sum(1 for k in one if other[k] == one[k][0]) < 5
    ids = [n for n, _ in one.values()]
    assert min(ids) >= draws.ID_LOW and max(ids) <= draws.ID_HIGH
    width = (draws.ID_HIGH - draws.ID_LOW + 1) / 10
    tenths = [0] * 10
    for n in ids:
        tenths[min(9, int((n - draws.ID_LOW) // width))] += 1
    assert all(abs(c - 2000) < 300 for c in tenths)
    assert all(abs(sum(1 for n in ids if n % 10 == d) - 2000) < 300 for d in range(10))
    days = {}
    for _, d in one.values():
        days[d] = days.get(d, 0) + 1
    assert len(days) == 7 and all(abs(c - 20000 / 7) < 300 for c in days.values())
    text = spark.createDataFrame([(999999999999999999,)], "n BIGINT").select(draws.id_to_string(F.col("n"))).first()[0]
    assert text == "999999999999999999"


def test_link_components_matches_union_find(spark):
    rng = random.Random(9)
    rows = [(i, f"p{rng.randint(0, 40)}" if rng.random() < 0.6 else None,
             f"r{rng.randint(0, 40)}" if rng.random() < 0.5 else None) for i in range(300)]
    rows += [(1000, "p0", None), (1001, None, None)]
    df = spark.createDataFrame(rows, "id BIGINT, phone STRING, reg STRING")
    got = {r.id: (r.group_id, r.group_size) for r in link_components(df, "id", ["phone", "reg"]).collect()}
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for i, p, r in rows:
        for key in (("p", p), ("r", r)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(i), find(owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = i
    members = {}
    for i, _, _ in rows:
        members.setdefault(find(i), []).append(i)
    for root, ids in members.items():
        for i in ids:
            assert got[i] == (min(ids), len(ids))
