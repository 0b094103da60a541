import hashlib
import random
from collections import defaultdict

from quayside.llm.conversation_trie import prefix_trie

KIND = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    """All nodes of the trie of ``{conv_id: [(role, text)]}``."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(path)).encode()).hexdigest())
                  for path, ids in members.items())


def test_trie_equals_a_brute_force_version_however_it_is_sharded(spark):
    rng = random.Random(4)
    # made-up turns; a third of the conversations are equal
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "ok", "ünd"])) for _ in range(rng.randrange(7))]
             for i in range(-20, 200)}
    talks |= {i: [("user", "hi"), ("assistant", "hello"), ("user", "bye")] for i in range(200, 320)}
    rows = [(i, t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, KIND)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    for shard_turns in (7, 20_000):
        found = prefix_trie(turns.repartition(3), ids, shard_turns=shard_turns).collect()
        assert sorted(map(tuple, found)) == brute_force(talks)


def test_nulls_are_empty_and_come_first(spark):
    rows = [(5, 1, "user", None, ""), (5, None, None, "a", ""), (6, 0, "", "a", ""), (6, 1, "user", "", ""), (None, 0, "user", "x", "")]
    found = prefix_trie(spark.createDataFrame(rows, KIND)).collect()
    assert sorted(map(tuple, found)) == brute_force({5: [("", "a"), ("user", "")], 6: [("", "a"), ("user", "")]})


def test_repeated_rows_are_turns_and_no_rows_no_nodes(spark):
    found = prefix_trie(spark.createDataFrame([(1, 0, "user", "a", "")] * 3, KIND)).collect()
    assert sorted(map(tuple, found)) == brute_force({1: [("user", "a")] * 3})
    assert prefix_trie(spark.createDataFrame([], KIND)).collect() == []
