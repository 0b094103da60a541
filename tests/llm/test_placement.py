import zlib
from collections import defaultdict

import pytest

from quayside.llm.mixing import mix_sources, mixed_documents
from quayside.llm.prefix_sums import with_sum_before
from quayside.llm.sharding import shard_documents, sharded_documents


def test_running_sums_over_many_ranges(spark):
    rows = spark.range(500).selectExpr("id % 3 AS g", "xxhash64(id) AS k", "id AS v")
    found = with_sum_before(rows, rows, "g", "k", "v", [], "earlier", ranges=7).collect()
    for group in range(3):
        total = 0
        for r in sorted((r for r in found if r.g == group), key=lambda r: ((r.k % (1 << 64) >> 33) * 7 >> 31, r.k)):
            assert r.earlier == total
            total += r.v


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), s) for s, n in (("a", 60), ("b", 6), (None, 90)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    total = sum(size.values())
    assert target["b"] == 3 * size["b"]
    assert sum(target.values()) == pytest.approx(total)
    assert target[None] == pytest.approx(3 * target["a"])
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.where("false")).count() == 0


def test_shards_have_equal_bytes(spark):
    rows = [(i, "same text " * 20 if i < 400 else f"é{i} " * (i % 50)) for i in range(1200)] + [(None, None), (5000, "x"), (5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS shard")
    found = shard_documents(docs, shards=8).collect()
    assert len(found) == len(rows)
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(8))
    sizes = [sum(r.size for r in x) for x in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    texts = dict(rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in found)
    assert sharded_documents(docs, 8).columns == ["doc_id", "text", "shard", "slot"]
    assert shard_documents(docs.where("false")).count() == 0
