import random

import pytest

from quayside.llm import similar_sets
from quayside.llm.similar_sets import one_of_each_class, similar_documents

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, length=5):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows))


def near_copies(seed, groups, copies):
    """Made-up texts: groups of copies with a few words changed, around a passage that all share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    rows = []
    for _ in range(groups):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 10007, " ".join(changed) + (" " + passage if rng.random() < 0.5 else "")))
    return rows


@pytest.mark.parametrize("seed, groups, copies", [(1, 20, 6), (2, 2, 80)])
def test_classes_match_brute_force(spark, seed, groups, copies):
    rows = near_copies(seed, groups, copies)
    rows += [(20001, None), (20002, ""), (20003, " \t\n"), (20004, "One two"), (20005, "one TWO"), (20006, "x" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_shingles", "'x' AS set_id")
    found = sorted(tuple(r)[:4] for r in similar_documents(docs).collect())
    assert found == brute_force(rows)


def test_common_phrases_do_not_join_unrelated_texts(spark, monkeypatch):
    """Texts that only have phrases in common are not compared, even if each partition sees a phrase once."""
    rng = random.Random(5)
    phrases = [" ".join(f"p{i}x{k}" for k in range(9)) for i in range(20)]     # made-up phrases and words
    rows = [(i, " ".join([f"w{i}x{k}" for k in range(120)] + rng.sample(phrases, 8))) for i in range(200)]
    rows.append((999, rows[7][1] + " end"))
    compared = []
    marked = similar_sets._marked
    monkeypatch.setattr(similar_sets, "_marked", lambda texts, wanted: compared.extend(wanted.collect()) or marked(texts, wanted))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(64)).collect()
    assert sorted(r.doc_id for r in found if r.n_links) == [7, 999]
    assert sorted(r.doc_id for r in compared) == [7, 999]


def test_texts_of_large_families_are_not_copied_for_unrelated_ones(spark, monkeypatch):
    """Phrases that many texts share make one family of them; each text is still needed in one place only."""
    rng = random.Random(8)
    phrases = [" ".join(f"p{i}x{k}" for k in range(45)) for i in range(16)]     # made-up phrases and words
    rows = [(i, " ".join(rng.sample(phrases, 3))) for i in range(400)]
    rows += [(1000 + i, f"{text} end{i}") for i, text in rows[:40]]
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 50)
    compared = []
    marked = similar_sets._marked
    monkeypatch.setattr(similar_sets, "_marked", lambda texts, wanted: compared.extend(wanted.collect()) or marked(texts, wanted))
    found = sorted(tuple(r)[:4] for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == brute_force(rows)
    assert len(compared) <= len(rows)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "a b c d e f"), (None, "u v w x y z")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.n_links) for r in found) == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_class(spark):
    rows = [(5, "a b c d e f", "x"), (3, "A b c d e f", "y"), (9, "other words entirely stand here now", "z"), (7, None, "n")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert kept.columns == ["doc_id", "text", "source"]
