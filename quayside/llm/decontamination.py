"""Find and remove passages of benchmark items in documents.

All items of a pack go into one generalised suffix automaton over words. Documents
are streamed through it: after each word the automaton knows the longest run of
words ending there that also stands in an item. A run of ``WINDOW`` words is
a hit, as is a whole item that is shorter than that. Word pairs that stand in no
item reset the automaton, so only the runs between them are walked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.spans import LOWER, Chunk, chunks, windows
from quayside.session import ship_package
from quayside.sources.tables import read_table

WINDOW = 10
PACK_WORDS = 200_000
MAX_COVERAGE = 0.5

_SPACE = 32
# letters and digits stay, A-Z in lower case; bytes of non-ASCII characters stay; the rest separates words
WORD_BYTES = np.where(np.array([b >= 128 or chr(b).isalnum() for b in range(256)]), LOWER, np.uint8(_SPACE))


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = chunk.ranges(chunk.data != _SPACE)
    return starts, ends, chunk.hashes(starts, ends)


class Automaton:
    """Suffix automaton of several word sequences; states are numbered, 0 is the start."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # items by state: those with the run of `window` words that the state stands for, and short ones as a whole
        self.windowed: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = size = 0
            for word in words:
                state, size = self.step(state, size, word)
                if size >= window:
                    self.windowed.setdefault(self.at_window(state), set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))
        self.words = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.pairs = np.unique(np.concatenate(
            [windows(np.array(words, np.uint64), 2) for _, words in items] or [np.zeros(0, np.uint64)]))
        self.shortest = min([min(len(words), window) for _, words in items if words], default=window)

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state that ``parent`` reaches with ``word``, made to stand for no longer runs than that."""
        target = self.follow[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.follow[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.follow[parent].get(word) == target:
            self.follow[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.follow[last]:
            return self._split(last, word)
        new, parent = self._state(self.length[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.follow[parent]:
            self.follow[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, word)
        return new

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """State and length of the longest known run after one more word."""
        while word not in self.follow[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            size = self.length[state]
        return self.follow[state][word], size + 1

    def at_window(self, state: int) -> int:
        """The state for the last ``window`` words of a longer run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit ranges of word positions, and the items they come from."""
        hits, names = [], set()
        state = size = 0
        for i, word in enumerate(words):
            state, size = self.step(state, size, word)
            if size >= self.window:
                hits.append((i + 1 - self.window, i + 1))
                names |= self.windowed[self.at_window(state)]
            if self.short:
                above = state
                while above > 0:
                    for length, name in self.short.get(above, ()):
                        if length <= size:
                            hits.append((i + 1 - length, i + 1))
                            names.add(name)
                    above = self.link[above]
        return hits, names


def _known(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def scan_chunk(chunk: Chunk, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Starts and ends of all words, which of them are hit, and the items found in each text."""
    starts, ends, words = _words(chunk)
    owner = chunk.owner(starts)
    hit, names = np.zeros(len(words), bool), [set() for _ in range(len(chunk))]
    known = _known(automaton.words, words)
    if known.any():
        # a run goes on where the pair of words stands in an item and both are in the same text
        tied = np.r_[False, _known(automaton.pairs, windows(words, 2)) & (owner[1:] == owner[:-1])]
        first = np.flatnonzero(~tied)
        last = np.r_[first[1:], len(words)]
        for low, high in zip(*(x[(last - first >= automaton.shortest) & known[first]] for x in (first, last))):
            ranges, found = automaton.scan(words[low:high].tolist())
            for a, b in ranges:
                hit[low + a: low + b] = True
            names[owner[low]] |= found
    return starts, ends, hit, names


def _packs(items: DataFrame) -> list:
    """Broadcast automata over at most about PACK_WORDS words each, together all items."""
    spark = items.sparkSession
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    # a word and what separates it take two bytes at least
    most = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 2
    packs = most // (3 * PACK_WORDS) + 1
    out = []
    for k in range(packs):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(packs)) == k).toArrow()
        found = []
        for chunk in chunks(part["text"], WORD_BYTES):
            starts, _, words = _words(chunk)
            at = np.searchsorted(starts, chunk.bounds)
            found += [(part["item_id"][chunk.first + i].as_py(), words[at[i]: at[i + 1]].tolist())
                      for i in range(len(chunk))]
        out.append(spark.sparkContext.broadcast(Automaton(found)))
    return out


def _report(packs: list) -> Callable:
    """``(carried, text)`` to the counts and items of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, n_items, digest = [], [], [], []
            for chunk in chunks(batch.column(1), WORD_BYTES):
                hit, names = False, [set() for _ in range(len(chunk))]
                for pack in packs:
                    starts, _, found, more = scan_chunk(chunk, pack.value)
                    hit = hit | found
                    names = [x | y for x, y in zip(names, more)]
                n_words.append(chunk.counts(starts))
                n_hit.append(chunk.counts(starts[hit]))
                n_items += map(len, names)
                digest += [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in names]
            columns = [np.concatenate(x or [np.zeros(0, np.int64)]) for x in (n_words, n_hit)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in columns), pa.array(n_items, pa.int64()),
                 pa.array(digest, pa.string())], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])
    return run


def _clean(packs: list, max_coverage: float) -> Callable:
    """Cut hit passages out of the texts; a mostly hit text becomes null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            changed = [False] * len(texts)
            for chunk in chunks(batch.column(1), WORD_BYTES):
                hit = False
                for pack in packs:
                    starts, ends, found, _ = scan_chunk(chunk, pack.value)
                    hit = hit | found
                total, bad = chunk.counts(starts), chunk.counts(starts[hit])
                at = np.r_[0, np.cumsum(total)]
                for i in np.flatnonzero(bad):
                    row = chunk.first + int(i)
                    changed[row] = True
                    if bad[i] > max_coverage * total[i]:
                        texts[row] = None
                        continue
                    raw, base = texts[row].encode(), chunk.bounds[i]
                    mine = hit[at[i]: at[i + 1]]
                    edge = np.diff(np.r_[0, mine.astype(np.int8), 0])
                    kept, done = [], 0
                    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
                        kept.append(raw[done: starts[at[i] + a] - base])
                        done = ends[at[i] + b - 1] - base
                    texts[row] = b"\n".join([*kept, raw[done:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(changed)],
                                             ["carried", "text", "changed"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A
    word is hit if it stands in a run of ``WINDOW`` words, or in a whole shorter
    item, that also stands in ``items`` (``item_id``, ``text``). The digest is of the ids of the items found,
    sorted as strings and joined by commas; a null id counts as an empty one. Null and empty texts have no words; null
    and empty items match nothing. Repeated rows are reported one by one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(_report(_packs(items)),
                            f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string")
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_contamination(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without the passages of ``items``, all columns kept.

    Hit passages are cut out of ``text`` (``n_chars``, if there, follows). A document that
    is hit in more than ``max_coverage`` of its words is dropped whole.
    """
    ship_package(docs.sparkSession)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in rest]).alias("carried"), "text")
    cleaned = (rows.mapInArrow(_clean(_packs(items), max_coverage),
                               f"carried {rows.schema['carried'].dataType.simpleString()}, text string, changed boolean")
               .where("text IS NOT NULL OR NOT changed"))
    columns = {c: F.col(f"carried.`{c}`") for c in rest} | {"text": F.col("text")}
    if "n_chars" in rest:
        columns["n_chars"] = F.when(F.col("changed"), F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(columns["n_chars"])
    return cleaned.select(*[columns[c].alias(c) for c in docs.columns])


def decontamination_query(spark, tables_dir):
    """Benchmark passages in every document."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
