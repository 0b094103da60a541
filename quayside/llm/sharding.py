"""Cut a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id, so the
shards are random samples and equal texts stay side by side. The cuts are found without sorting:
each round counts the exact bytes between evenly spaced probe keys around
every cut that is still open, which narrows its interval 4096-fold. A round
moves one number per probe. When all cuts are within tolerance the documents
are exchanged once, straight to their shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.prefix_sums import ranges_for, with_sum_before
from quayside.session import stored
from quayside.sources.tables import read_table

SHARDS = 40
TOLERANCE = 0.001    # of a shard's bytes
PROBE_BITS = 12      # a round divides an open interval into 2 ** PROBE_BITS cells
ROW_BYTES = 16       # counted for every document besides its text

_LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Interval:
    """Keys that share their upper bits: of the text hash, or of the id hash within one text."""
    text_key: int | None = None
    prefix: int = 0
    shift: int = 64

    def start(self) -> tuple[int, int]:
        low = self.prefix << self.shift if self.shift < 64 else _LOWEST
        return (low, _LOWEST) if self.text_key is None else (self.text_key, low)

    def end(self) -> tuple[int, int]:
        if self.text_key is None:
            return (self.prefix + 1) << self.shift, _LOWEST
        high = (self.prefix + 1) << self.shift
        return (self.text_key, high) if self.shift < 64 and high < -_LOWEST else (self.text_key + 1, _LOWEST)

    def cell(self, prefix: int, shift: int) -> Interval:
        return Interval(prefix) if self.text_key is None and shift == 0 else Interval(self.text_key, prefix, shift)

    def holds(self) -> Column:
        key = F.col("text_key" if self.text_key is None else "id_key")
        inside = F.lit(True) if self.shift == 64 else F.shiftright(key, self.shift) == self.prefix
        return inside if self.text_key is None else inside & (F.col("text_key") == self.text_key)


def _count_cells(keyed: DataFrame, intervals: set[Interval]) -> dict[Interval, list[tuple[int, int, int]]]:
    """Exact bytes in every filled cell of the intervals, as ``(prefix, shift, bytes)`` in key order."""
    found: dict[Interval, list[tuple[int, int, int]]] = {x: [] for x in intervals}
    for within_text, shift in sorted({(x.text_key is not None, x.shift) for x in intervals}):
        alike = [x for x in intervals if (x.text_key is not None, x.shift) == (within_text, shift)]
        finer = max(shift - PROBE_BITS, 0)
        text = F.col("text_key") if within_text else F.lit(None).cast("long")
        cells = (keyed.where(reduce(or_, (x.holds() for x in alike)))
                 .groupBy(text.alias("text"), F.shiftright("id_key" if within_text else "text_key", finer).alias("cell"))
                 .agg(F.sum("size").alias("size")))
        for row in cells.collect():       # at most 2 ** PROBE_BITS rows for each open cut
            outer = row.cell >> (shift - finer) if shift < 64 else 0
            found[Interval(row.text, outer, shift)].append((row.cell, finer, row.size))
    return {x: sorted(cells) for x, cells in found.items()}


def find_cuts(keyed: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Keys ``(text_key, id_key)`` at which shards 1, 2, ... begin.

    A cut that lies within the copies of one text is moved to their edge if
    that is within tolerance, else the copies are divided by their ids.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cuts: dict[int, tuple[int, int]] = {}
    todo = {k: (Interval(), 0, total) for k in range(1, shards)}   # the open cuts: interval, bytes below it, bytes in it
    while todo:
        for k, (interval, below, inside) in list(todo.items()):
            to_start, to_end = total * k / shards - below, below + inside - total * k / shards
            if min(to_start, to_end) <= tolerance * total / shards or interval.text_key is not None and not interval.shift:
                cuts[k] = interval.start() if to_start <= to_end else interval.end()
                del todo[k]
        cells = _count_cells(keyed, {x[0] for x in todo.values()})
        for k, (interval, below, _) in todo.items():
            for prefix, shift, size in cells[interval]:
                if below + size >= total * k / shards:
                    todo[k] = (interval.cell(prefix, shift), below, size)
                    break
                below += size
    return [cuts[k] for k in sorted(cuts)]


def shard_of(cuts: list[tuple[int, int]]) -> Column:
    """Number of cuts at or before a row's key."""
    text_key, id_key = F.col("text_key"), F.col("id_key")

    def reached(text_cut: int, id_cut: int) -> Column:
        if text_cut >= -_LOWEST:
            return F.lit(0)
        after = (text_key > text_cut) | ((text_key == text_cut) & (id_key >= id_cut))
        return F.when(after, 1).otherwise(0)

    return sum((reached(*cut) for cut in cuts), F.lit(0)).cast("int")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES,
        "text_key": F.xxhash64("text"), "id_key": F.xxhash64(F.lit(3), "doc_id")})


def _placed(rows: DataFrame, keyed: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``; ``keyed`` holds the keys of the same rows."""
    shard = shard_of(find_cuts(keyed, shards))
    one = {"shard": shard, "slot_key": F.xxhash64("id_key", "text_key"), "one": F.lit(1)}
    return (with_sum_before(rows.withColumns(one), keyed.withColumns(one), "shard", "slot_key", "one", ["doc_id"],
                            "slot", ranges_for(keyed.count())))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 16; a null text has no bytes and the
    checksum of none. The law is ``bytes``: shard sizes differ by no more than the
    tolerance, or by the size of a document where one is larger. ``slot`` numbers the
    documents of a shard from 0 without gaps. ``grown_shard`` is null, as another
    shard would move every cut. Repeated rows get a slot each. Without
    rows there are no shards.
    """
    narrow = _keyed(docs.select("doc_id", "text")).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    keyed = stored(narrow.drop("text"), "shard-keys")
    return _placed(keyed, keyed, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with all their columns and ``shard`` and ``slot`` behind them."""
    keyed = stored(_keyed(docs.select("doc_id", "text")).drop("text"), "shard-keys")
    rows = _keyed(docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("carried")))
    own = [F.col(f"carried.`{c}`").alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return _placed(rows.drop("text"), keyed, shards).select(*own, "shard", F.col("slot").cast("long"))


def sharding_query(spark, tables_dir):
    """Shard and slot of every document, in 40 shards of equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
