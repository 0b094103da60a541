import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quayside.llm.decontamination import find_contamination, remove_contamination
from quayside.llm.line_runs import drop_repeated_runs
from quayside.llm.quality import keep_good_documents, rate_documents
from quayside.llm.spans import chunks, mix

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_hashes_depend_on_the_bytes_only():
    chunk = next(iter(chunks(pa.array(["abc abd", "xabc"]))))
    found = chunk.hashes(np.array([0, 4, 8]), np.array([3, 7, 11]))
    assert found[0] == found[2] != found[1]
    assert len(set(mix(found).tolist())) == 2


def test_quality_counts_and_learnt_limits(spark):
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 97} is" for k in range(30)), "en", "a") for i in range(250)]
    odd = [(900, " ".join(f"w{k}###$$$" for k in range(40)), "en", "a"), (901, None, None, None), (902, "", "en", None),
           (903, "same line of eight or more words again here\n" * 9, "en", "a"), (904, "few words", "en", "a")]
    docs = spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string")
    rated = {r.doc_id: r for r in rate_documents(docs).collect()}
    for doc_id, text, _, _ in good[:20] + odd:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        r = rated[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
    assert all(rated[i].kept for i in range(250) if not rated[i].base_failed)
    assert not any(rated[i].kept for i in range(900, 905))
    assert rated[900].broken_limits and not rated[900].base_failed
    kept = keep_good_documents(docs.withColumnRenamed("source", "kept").selectExpr("*", "kept AS source"))
    assert kept.columns == ["doc_id", "text", "lang", "kept", "source"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rated.items() if r.kept}


def test_contamination_by_windows_and_short_items(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([("7", item), ("10", "short one"), ("11", None), ("12", "...")], "item_id string, text string")
    rows = [(1, f"before, {item.upper()}! after that comes text"), (2, "beta gamma delta"), (3, "a SHORT-one, twice: short one"),
            (4, None), (5, ""), (6, item), (7, " ".join(item.split()[1:]) + " words to keep it long enough here and here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) AS n_chars", "0 AS carried")
    found = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items()} == {
        1: (16, 11, 1), 2: (3, 0, 0), 3: (6, 4, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (11, 11, 1), 7: (19, 10, 1)}
    clean = {r.doc_id: r for r in remove_contamination(docs, items, max_coverage=0.7).collect()}
    assert set(clean) == {1, 2, 3, 4, 5, 7}
    assert clean[1].text == "before, \n! after that comes text" and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text == "beta gamma delta"


def test_later_copies_of_line_runs_go(spark):
    run = "one two three four\n\nfive six seven\neight nine ten eleven twelve"
    rows = [(3, f"x\n{run}\ny"), (1, f"start\n{run}"), (2, "five six seven"), (4, None), (5, ""), (6, f"{run}\nz\n{run}"),
            (6, f"{run}\nz\n{run}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text, r.n_removed) for r in drop_repeated_runs(docs, min_words=12).collect() if r.doc_id != 4)
    assert found == [(1, f"start\n{run}", 0), (2, "five six seven", 0), (3, "x\n\ny", 3), (5, "", 0), (6, "\nz\n", 6),
                     (6, "\nz\n", 6)]
    assert drop_repeated_runs(docs.where("false")).count() == 0


def test_benchmark_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "seven short words that stand in texts"), ("b", "another item of few words")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "Seven short words that stand in texts, another item of few words")], "doc_id long, text string")
    row = find_contamination(docs, items).first()
    assert (row.n_hit, row.n_items) == (12, 2)


def _without_later_copies(texts, min_words):
    """Compare every run of lines with every other one."""
    lines = {i: [(n, line) for n, line in enumerate((text or "").split("\n")) if WORD.search(line)] for i, text in texts}
    first, gone = {}, set()
    for i in sorted(lines):
        for start in range(len(lines[i])):
            words = 0
            for end in range(start + 1, len(lines[i]) + 1):
                words += len(WORD.findall(lines[i][end - 1][1]))
                if words < min_words:
                    continue
                doc, at = first.setdefault(tuple(line for _, line in lines[i][start:end]), (i, start))
                if (doc, at) != (i, start) and (doc != i or start >= at + end - start):
                    gone |= {(i, n) for n, _ in lines[i][start:end]}
    return {i: text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone)
            for i, text in texts}


def test_line_runs_equal_a_comparison_of_all_runs(spark):
    draw = random.Random(3)
    pool = ["a", "b b", "c c c", "d", "", " ", "e e e e e e e e e", "f\r"]
    texts = [(i, "\n".join(draw.choices(pool, k=draw.randint(0, 14)))) for i in range(120)]
    texts += [(200, "\n".join(["same words"] * 10)), (201, None), (202, "a\na\na\na\na\na\na"), (203, "\n\n")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS run", "1 AS lines", "2 AS first")
    for min_words in (5, 10):
        found = {r.doc_id: r.text for r in drop_repeated_runs(docs, min_words).collect()}
        assert found == _without_later_copies(texts, min_words)
    alone = docs.where("doc_id = 200")
    assert drop_repeated_runs(alone, 10).first().text == "\n".join(["same words"] * 5)
