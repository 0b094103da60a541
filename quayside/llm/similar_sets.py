"""Exact Jaccard self-join of documents on their word shingles.

Two documents link when ``100 * |A & B| >= threshold * |A | B|`` over their sets
of distinct shingles. The result has one row per document with its class (all
documents that links reach) and its number of links, never the pairs.

1. Equal sets are joined by a 64-bit fingerprint and handled once from there on.
2. Every set is put into the index lists of its rarest shingles: two linked
   sets share one of the first ``n - ceil(t * n) + 1``. A table of counts by hash, of
   fixed size, sets that order, so neither passages that many documents share nor
   phrases that unrelated ones have in common open long lists.
3. A list is ordered by set size and cut into blocks where no link can reach
   across: at gaps in size, and behind entries whose position in their set is too
   late for a larger partner. Pairs that meet in a block and may link by their parity
   maps fall into one family, as do the sets of a long block without
   looking at pairs; links never leave a family. An entry meets a bounded number of
   neighbours, so a list costs its length, and a range partitioning may cut it anywhere.
   A family too large for one task is first split by the parity maps of all its sets, as
   long lists also hold unrelated texts.
4. Within a family all overlaps of a set are derived from those of a similar
   set that is already done: only shingles in which the two differ are looked up.
   A large family is split into blocks of bounded size, and each pair of blocks is
   a task of its own.

Intermediate tables are written to the shared folder, so lost executors only
repeat their own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.spans import mix, shingle_sets, smaller
from quayside.operators.components import connected_components
from quayside.session import ship_package, stored
from quayside.sources.tables import read_table

SLOTS = 1 << 22             # counters of shingles, 16 MB in all
PIECE = 1 << 12             # counters that are added up together
BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 8_192
BYTES_PER_SHINGLE = 8       # a text of more bytes than this for each of its shingles counts by its bytes
MARK_BITS = 22
NEAR = 32      # neighbours that an index list entry is paired with one by one


def _count(length: int) -> Callable:
    """How many texts of a partition have a shingle in each slot, as pieces of ``PIECE`` slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in smaller(batches):
            for _, found in shingle_sets(batch.column(0), length):
                np.add.at(counts, _slots(found), np.uint32(1))
        pieces = counts.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pieces[i].tobytes() for i in used], pa.binary())],
                                         ["piece", "counts"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each piece."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[piece] = total.get(piece, 0) + np.frombuffer(counts, np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                     ["piece", "counts"])


def _slots(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(SLOTS - 1)).astype(np.int64)


def _frequencies(texts: DataFrame, length: int) -> np.ndarray:
    """In how many texts the shingles of each slot occur.

    A shingle falls into one of SLOTS slots by its hash, so the table has a fixed size. A common shingle stands
    out from its slot's other ones at any number of texts. The counts only set the order of shingles.
    """
    summed = (texts.mapInArrow(_count(length), "piece long, counts binary").repartition("piece")
              .mapInArrow(_add_up, "piece long, counts binary").toArrow())
    counts = np.zeros((SLOTS // PIECE, PIECE), np.uint32)
    for piece, found in zip(summed["piece"].to_pylist(), summed["counts"].to_pylist()):
        counts[piece] = np.frombuffer(found, np.uint32)
    return counts.ravel()


def _fingerprint(found: np.ndarray) -> int:
    """A 64-bit hash of a set of shingles."""
    bits = np.bitwise_xor.reduce(mix(found + np.uint64(len(found))))
    return int(mix(np.array([bits]) + found.sum()).view(np.int64)[0])


def _parity(found: np.ndarray) -> np.ndarray:
    """A bit for about every shingle: whether an odd number of shingles fell on it.

    Each bit in which two such maps differ stands for a shingle that only one of the sets has.
    """
    words = 1 << max(0, int(len(found) - 1) >> 6).bit_length()
    odd = np.bincount((mix(found) & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(x) for x in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _signatures(frequencies, length: int, threshold: int) -> Callable:
    """Per document its set size, fingerprint and the index shingles in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in smaller(batches):
            sizes, prints, heads, bits = [], [], [], []
            length_of = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            for _, found in shingle_sets(batch.column(1), length):
                n = len(found)
                sizes.append(n)
                prints.append(_fingerprint(found) if n else None)
                bits.append(_parity(found) if n else np.zeros(0, np.int64))
                wanted = n - -(-threshold * n // 100) + 1 if n else 0
                if wanted < n:
                    found = found[np.argsort(counts[_slots(found)], kind="stable")]
                heads.append(found[:wanted].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 _lists_of(heads), _lists_of(bits), length_of], ["doc_id", "n", "set_id", "head", "bits", "bytes"])
    return run


class _Lists:
    """Finds candidate pairs in index lists that arrive ordered by (shingle, n), a batch at a time.

    In a list of up to NEAR + 1 entries every pair is tried. In a longer one, and in one that may
    go on in another partition, each entry is chained to the nearest earlier one that can
    have a larger partner; two sets that link are then joined by a chain.
    """

    def __init__(self, threshold: int):
        self.t = threshold
        self.rows = np.zeros((4, 0), np.int64)      # shingle, n, position, set_id
        self.done = 0                               # so many of the rows have met all earlier ones
        self.first: np.ndarray | None = None
        self.last_early = np.full(4, -1, np.int64)
        self.pairs, self.chains = [], []

    def add(self, rows: np.ndarray) -> None:
        if self.first is None and rows.shape[1]:
            self.first = rows[:, 0]
        self.rows = np.concatenate([self.rows, rows], axis=1)
        self._meet(max(self.done, self.rows.shape[1] - NEAR), None)
        keep = max(0, self.done - NEAR)
        self.rows, self.done = self.rows[:, keep:], self.done - keep

    def finish(self) -> None:
        if self.first is not None:
            self._meet(self.rows.shape[1], self.rows[0, -1])

    def _meet(self, stop: int, last_shingle: int | None) -> None:
        t, (shingle, n, position, set_id) = self.t, self.rows
        if stop == self.done:
            return
        # a window of NEAR + 1 equal shingles around an entry makes its list a long one
        full = np.zeros(len(n) + 1, np.int64)
        full[1: len(n) - NEAR + 1] = shingle[:-NEAR] == shingle[NEAR:] if len(n) > NEAR else 0
        full = np.cumsum(full)
        at = np.arange(self.done, stop)
        long = (full[np.minimum(at + 1, len(n))] > full[np.maximum(at - NEAR, 0)]) | (shingle[at] == self.first[0])
        if last_shingle is not None:
            long |= shingle[at] == last_shingle
        for k in range(1, NEAR + 1):
            right = at[~long & (at >= k)]
            right = right[shingle[right] == shingle[right - k]]
            if not len(right):
                break
            left = right - k
            # both sets have too few shingles from here on for a link?
            rest = np.minimum(n[left] - position[left], n[right] - position[right])
            ok = ((100 + t) * rest >= t * (n[left] + n[right])) & (set_id[left] != set_id[right])
            self.pairs.append(np.sort(np.stack([set_id[left[ok]], set_id[right[ok]]]), axis=0))
        # as the smaller of two sets an entry needs n - position >= 2 t n / (100 + t)
        early = (100 + t) * (n[at] - position[at]) >= 2 * t * n[at]
        early |= (at == 0) & (self.last_early[3] == -1)
        every = np.concatenate([self.last_early[:, None], self.rows[:, at]], axis=1)
        nearest = np.maximum.accumulate(np.where(np.r_[True, early], np.arange(len(at) + 1), 0))
        before = every[:, nearest[:-1]]
        ok = long & (before[0] == shingle[at]) & (100 * before[1] >= t * n[at]) & (before[3] != set_id[at])
        self.chains.append(np.stack([before[3, ok], set_id[at][ok]]))
        self.last_early = every[:, nearest[-1]]
        self.done = stop
        if len(self.pairs) > 500:
            self.pairs, self.chains = [_distinct(self.pairs)], [_distinct(self.chains)]


def _distinct(pairs: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1), axis=1)


def _list_links(threshold: int) -> Callable:
    """Candidate pairs (kind 0), chained sets (1), and the two ends of each partition (2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = _Lists(threshold)
        for batch in batches:
            lists.add(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        lists.finish()
        out = [np.stack([a, b, np.zeros_like(a), np.zeros_like(a), np.full_like(a, kind)])
               for kind, (a, b) in enumerate((_distinct(lists.pairs), _distinct(lists.chains)))]
        if lists.first is not None:
            out += [np.array([[end[3]], [side], [end[0]], [end[1]], [2]])
                    for side, end in enumerate((lists.first, lists.last_early))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)],
                                         ["a", "b", "shingle", "n", "kind"])
    return run


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Give the classes of all members the smallest of their labels."""
    found = np.unique(labels[members])
    if len(found) > 1:
        labels[np.isin(labels, found)] = found[0]


def family_links(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray,
                 threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes and numbers of linked documents among the sets of one family.

    ``left`` and ``right`` flag the sets of the two blocks to compare (both true
    everywhere for a family of one block). The overlaps of a set with all others
    come from those of the set done before it, corrected by the shingles
    in which the two differ, whenever that is less work than starting anew.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(m), sizes)
    shared = np.bincount(tokens, minlength=len(values)) > 1
    keep = shared[tokens]
    tokens, owners = tokens[keep], owners[keep]
    bounds = np.searchsorted(owners, np.arange(m + 1))
    by_token = np.argsort(tokens, kind="stable")
    lists = owners[by_token]
    starts = np.searchsorted(tokens[by_token], np.arange(len(values) + 1))

    def looked_up(wanted: np.ndarray) -> np.ndarray:
        counts = starts[wanted + 1] - starts[wanted]
        if not counts.sum():
            return np.zeros(m, np.int64)
        at = np.repeat(starts[wanted] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.bincount(lists[at], minlength=m)

    labels, degree = np.arange(m), np.zeros(m, np.int64)
    todo = left.copy()
    current, overlap, own = -1, None, None
    for _ in range(int(left.sum())):
        if overlap is not None:
            likeness = np.where(todo, overlap * 2 - sizes, np.iinfo(np.int64).min)
            following = int(np.argmax(likeness))
        if overlap is None or not todo[following]:
            following = int(np.argmax(todo))
        tokens_now = tokens[bounds[following]: bounds[following + 1]]
        if overlap is not None and 2 * overlap[following] > len(own):
            gone = np.setdiff1d(own, tokens_now, assume_unique=True)
            new = np.setdiff1d(tokens_now, own, assume_unique=True)
            overlap = overlap - looked_up(gone) + looked_up(new)
        else:
            overlap = looked_up(tokens_now)
        current, own = following, tokens_now
        todo[current] = False
        linked = right & (100 * overlap >= threshold * (sizes[current] + sizes - overlap))
        linked[current] = False
        degree[current] += copies[linked].sum()
        if not left[linked].all():
            others = linked & ~left
            degree[others] += copies[current]
        if linked.any():
            linked[current] = True
            _merge(labels, np.flatnonzero(linked))
    return labels, degree


def _solve(length: int, threshold: int) -> Callable:
    """Links within the families of one task (or between two blocks of a large family)."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = dict(shingle_sets(pa.array(rows["text"], pa.string()), length))
        # an id that several texts share brings texts of other sets along
        rows = rows.drop(columns="text").assign(at=np.arange(len(rows)))
        rows = rows[[_fingerprint(found[i]) == s for i, s in zip(rows["at"], rows["set_id"])]]
        out = []
        for _, part in rows.drop_duplicates(["set_id", "x", "y"]).groupby(["family", "x", "y"], sort=False):
            sets = [found[i] for i in part["at"]]
            x, y, side = part["x"].iloc[0], part["y"].iloc[0], part["side"].to_numpy()
            labels, degree = family_links(sets, part["copies"].to_numpy(), side == x, side == y, threshold)
            ids = part["set_id"].to_numpy()
            out.append(pd.DataFrame({"set_id": ids, "root": ids[labels], "links": degree}))
        return pd.concat(out) if out else pd.DataFrame({"set_id": [], "root": [], "links": []}).astype("int64")
    return run


def _may_link(threshold: int):
    """Whether the parity maps of two sets leave room for a link; a map of double size is folded first."""
    words = F.least(F.size("bits_a"), F.size("bits_b"))

    def folded(bits: str):
        return F.when(F.size(bits) > words, F.zip_with(F.slice(bits, 1, words), F.slice(bits, words + 1, words),
                                                       lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))

    differ = F.aggregate(F.zip_with(folded("bits_a"), folded("bits_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    return (100 + threshold) * differ <= (100 - threshold) * (F.col("n_a") + F.col("n_b"))


def map_classes(sizes: np.ndarray, maps: list[np.ndarray], threshold: int) -> np.ndarray:
    """Classes of sets whose parity maps leave room for a link; the sets come in the order of their sizes."""
    labels = np.arange(len(maps))
    words = np.array([len(bits) for bits in maps])
    for width in np.unique(words):
        own, double = np.flatnonzero(words == width), np.flatnonzero(words == 2 * width)
        table = np.stack([maps[i] for i in own] + [maps[i][:width] ^ maps[i][width:] for i in double]).view(np.uint64)
        n = sizes[own[0]: own[0] + len(table)]
        ends = np.searchsorted(threshold * n, 100 * n[:len(own)], side="right")
        for i, end in enumerate(ends):
            differ = np.bitwise_count(table[i + 1: end] ^ table[i]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero((100 + threshold) * differ <= (100 - threshold) * (n[i] + n[i + 1: end]))
            if len(near):
                _merge(labels, own[0] + np.r_[i, i + 1 + near])
    return labels


def _split(threshold: int) -> Callable:
    """Classes of the sets in two blocks of a large family, by their parity maps."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        ids = rows["set_id"].to_numpy()
        return pd.DataFrame({"set_id": ids, "root": ids[map_classes(rows["n"].to_numpy(), rows["bits"].tolist(), threshold)]})
    return run


def _tiles(families: DataFrame, load: str) -> DataFrame:
    """Each set once for every block of its family: block k of a large family meets every block, in tiles (x, y) with x <= y."""
    sizes = (families.groupBy("family").agg(F.sum(load).alias("total"), F.count("*").alias("members"))
             .select("family", F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES),
                                          F.ceil(F.col("members") / BLOCK_SETS)).alias("blocks")))
    return (families.join(sizes, "family")
            .withColumn("side", F.expr("pmod(xxhash64(set_id), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumns({"x": F.least("side", "other"), "y": F.greatest("side", "other")}))


def _without_strangers(families: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Split the families that are too large for one task, so that their texts are not copied for unrelated ones.

    Only parity maps are compared here, which take a bit for each shingle.
    """
    large = (families.groupBy("family").agg(F.sum("load").alias("total"), F.count("*").alias("members"))
             .where((F.col("total") > BLOCK_SHINGLES) | (F.col("members") > BLOCK_SETS)).select("family"))
    if large.isEmpty():
        return families
    maps = (families.join(large, "family").select("family", "set_id")
            .join(sets.select("set_id", "n", "bits", F.size("bits").alias("words")), "set_id"))
    near = (_tiles(maps, "words").select("family", "x", "y", "set_id", "n", "bits")
            .groupBy("family", "x", "y").applyInPandas(_split(threshold), "set_id long, root long"))
    split = connected_components(near, "set_id", "root").withColumnsRenamed({"id": "set_id", "component": "family"})
    return stored(families.join(large, "family", "left_anti")
                  .unionByName(split.join(families.drop("family"), "set_id")), "split-families")


def _families(signatures: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``(id, component)``: sets that meet in a block of an index list, transitively."""
    spark = signatures.sparkSession
    entries = (signatures.where("n > 0").dropDuplicates(["set_id"])
               .select("n", "set_id", F.posexplode("head").alias("position", "shingle"))
               .select("shingle", F.col("n").cast("long"), F.col("position").cast("long"), "set_id")
               .repartitionByRange("shingle", "n", "set_id").sortWithinPartitions("shingle", "n", "set_id"))
    links = stored(entries.mapInArrow(_list_links(threshold), "a long, b long, shingle long, n long, kind long"),
                   "list-links")
    # two entries per partition: does a list go on from one partition to a later one?
    ends = sorted((r.shingle, r.n, r.b, r.a) for r in links.where("kind = 2").collect())
    across = [(p[3], q[3]) for p, q in zip(ends, ends[1:]) if p[0] == q[0] and p[3] != q[3]]
    maps = sets.select("set_id", "n", "bits")
    pairs = (links.where("kind = 0").select("a", "b").distinct()
             .join(maps.toDF("a", "n_a", "bits_a"), "a").join(maps.toDF("b", "n_b", "bits_b"), "b"))
    joined = pairs.where(_may_link(threshold)).select("a", "b").unionByName(links.where("kind = 1").select("a", "b"))
    if across:
        joined = joined.unionByName(spark.createDataFrame(across, "a long, b long"))
    return connected_components(joined, "a", "b")


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most texts whose ids are not wanted, before they are shuffled to an exact join.

    Ids are hashed to 2 ** MARK_BITS marks, so the broadcast table has a fixed size.
    """
    mark = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MARK_BITS)
    word, bit = F.shiftright(mark, 6), mark.bitwiseAND(F.lit(63)).cast("int")
    marks = (wanted.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
             .groupBy("word").agg(F.bit_or("mark").alias("marks")))
    return (texts.withColumn("word", word).join(F.broadcast(marks), "word")
            .where(F.getbit("marks", bit) == 1).select(*texts.columns))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      length: int = 5, threshold: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    Words are runs of non-space characters, A-Z in lower case. A text of fewer
    than ``length`` words is one shingle; a text that is null, empty or blank has
    none and links with nothing, so it is its own class. ``component_id`` is the
    smallest id of the class (null only if all its ids are null); ``n_links``
    counts the other rows to which a row links directly. Repeated rows are
    documents of their own that link with each other. ``threshold`` is a
    percentage of at least 50. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequencies = spark.sparkContext.broadcast(_frequencies(texts.select("text"), length))
    signatures = stored(texts.mapInArrow(_signatures(frequencies, length, threshold),
                                         "doc_id long, n long, set_id long, head array<long>, bits array<long>, bytes long"),
                        "signatures")
    sets = (signatures.where("n > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n").alias("n"),
                 F.first("bits").alias("bits"),
                 F.greatest(F.first("n"), F.floor(F.max("bytes") / BYTES_PER_SHINGLE)).alias("load")))

    families = stored(_families(signatures, sets, threshold).withColumnsRenamed({"id": "set_id", "component": "family"})
                      .join(sets.drop("bits"), "set_id"), "families")
    families = _without_strangers(families, sets, threshold)
    load = families.agg(F.coalesce(F.sum("load"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, 4 * load // BLOCK_SHINGLES + 1)
    tiles = _tiles(families, "load")
    divided = tiles.where("blocks > 1").limit(1).count() > 0
    tiles = tiles.select("set_id", "first_id", "copies", "family", "side", "x", "y",
                         F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                         .otherwise(F.xxhash64("family", "x", "y")).alias("task"))
    texts = _marked(texts, tiles.select(F.col("first_id").alias("doc_id")))
    solved = stored(tiles.join(texts, tiles["first_id"].eqNullSafe(texts["doc_id"])).drop("doc_id", "first_id")
                    .groupBy("task").applyInPandas(_solve(length, threshold), "set_id long, root long, links long"),
                    "links")
    # the classes of an undivided family are complete; those of a divided one meet across its blocks
    classes = (connected_components(solved, "set_id", "root").withColumnRenamed("id", "set_id") if divided
               else solved.select("set_id", F.col("root").alias("component")))
    links = solved.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = (sets.drop("bits").join(classes, "set_id", "left").join(links, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id"))
                .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = labelled.join(smallest, "component").select("set_id", "component_id", "links")
    return (signatures.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each class stays.

    Of equal texts under one id, one stays. Rows without an id cannot be told
    apart by it, so they all stay.
    """
    first = (similar_documents(docs).where(F.col("doc_id") == F.col("component_id"))
             .groupBy("doc_id").agg((F.count("*") > 1).alias("_repeated")))
    known = docs.join(first, "doc_id").select(*docs.columns, "_repeated")
    return (known.where("NOT _repeated")
            .unionByName(known.where("_repeated").dropDuplicates(["doc_id", "text"])).drop("_repeated")
            .unionByName(docs.where("doc_id IS NULL")))


def similar_documents_query(spark, tables_dir):
    """Near-duplicate classes of all documents: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
