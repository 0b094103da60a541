"""The prefix trie of conversations: which openings they share, and how much text a model would not read twice.

A node is a distinct sequence of first turns. Conversations are cut into shards by ranges of their ids. Each
shard keeps a bitmap of its conversations for every turn at every position. Its part of the trie is then walked depth
first: the conversations of a child are those of its parent that also stand in the bitmap of the next turn.
Bits are counted and the ids of conversations that end at a node are listed per shard.

Nodes have 128-bit names made of their turns, so equal nodes of different shards meet in plain sums and minimums.
What is summed up over a subtree is taken from each node once, in the first shard that has it, where a
subtree is a range of places in the walk. A node that every conversation shares thus costs one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import ship_package, stored

SHARD_TURNS = 20_000
ROOT = b""

NODE = {"node": pa.binary(), "shard": pa.int64(), "place": pa.int64(), "last": pa.int64(), "parent": pa.int64(),
        "depth": pa.int64(), "members": pa.int64(), "first_id": pa.int64(), "chars": pa.int64(), "ends": pa.string()}
NODE_DDL = ("node binary, shard long, place long, `last` long, parent long, depth long, members long, first_id long, "
            "chars long, ends string")


def _bits(bitmap: int) -> Iterator[int]:
    """Numbers of the set bits, ascending."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> dict[str, list]:
    """The trie of one shard in depth-first order, for ascending ids and the turns (name, length) of each conversation.

    ``place`` to ``last`` (not included) are the places of a node and what is below it.
    """
    index: list[dict[bytes, int]] = []      # position: turn: conversations
    ending: dict[int, int] = {}             # number of turns: conversations
    for i, sequence in enumerate(turns):
        ending[len(sequence)] = ending.get(len(sequence), 0) | 1 << i
        for position, (turn, _) in enumerate(sequence):
            if position == len(index):
                index.append({})
            index[position][turn] = index[position].get(turn, 0) | 1 << i
    out: dict[str, list] = {name: [] for name in NODE}
    stack = [(ROOT, -1, 0, 0, (1 << len(ids)) - 1)]
    while stack:
        node, parent, depth, chars, members = stack.pop()
        place = len(out["node"])
        ends = members & ending.get(depth, 0)
        row = (node, ids[0], place, place + 1, parent, depth, members.bit_count(), ids[next(_bits(members))], chars,
               ",".join(str(ids[i]) for i in _bits(ends)))
        for name, value in zip(NODE, row):
            out[name].append(value)
        left = members ^ ends
        while left:
            turn, length = turns[next(_bits(left))][depth]
            child = left & index[depth][turn]
            stack.append((hashlib.blake2b(node + turn, digest_size=16).digest(), place, depth + 1, length, child))
            left ^= child
    last, parents = out["last"], out["parent"]
    for place in range(len(last) - 1, 0, -1):
        last[parents[place]] = max(last[parents[place]], last[place])
    return out


def _walk(shard_turns: int) -> Callable:
    """``(conv_id, turn name, length)`` in order to the tries of shards; a null name is no turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        turns: list[list[tuple[bytes, int]]] = []
        size = 0

        def nodes() -> pa.RecordBatch:
            found = shard_nodes(ids, turns)
            return pa.RecordBatch.from_arrays([pa.array(found[k], kind) for k, kind in NODE.items()], list(NODE))

        for batch in batches:
            for conv_id, turn, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if not ids or conv_id != ids[-1]:
                    if size >= shard_turns:
                        yield nodes()
                        ids, turns, size = [], [], 0
                    ids.append(conv_id)
                    turns.append([])
                    size += 1
                if turn is not None:
                    turns[-1].append((turn, chars))
                    size += 1
        if ids:
            yield nodes()
    return run


def _below(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up, over the subtrees of one shard, what its own nodes count for."""
    rows = rows.sort_values("place")
    own = (rows["shard"] == rows["owner"]).to_numpy()
    place, last, parent = (rows[c].to_numpy() for c in ("place", "last", "parent"))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(np.where(own, values, 0))]
        return sums[last] - sums[place]

    return pd.DataFrame({
        "node": rows["node"], "depth": rows["depth"], "conv_id": rows["conv_id"],
        "parent_conv_id": pd.array(rows["conv_id"].to_numpy()[parent], dtype="Int64").copy(),
        "n_convs": rows["n_convs"],
        "n_children": np.bincount(parent[own & (parent >= 0)], minlength=len(rows)),
        "n_leaves": total(rows["leaf"].to_numpy()),
        "saved_chars": total(((rows["n_convs"] - 1) * rows["chars"]).to_numpy())})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, ends)`` in order of node and shard to one digest per node; only a piece of a list is held at a time."""
    node, digest = None, None
    for batch in batches:
        nodes, values = [], []
        for now, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != node:
                if digest is not None:
                    nodes.append(node)
                    values.append(digest.hexdigest())
                node, digest = now, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(values, pa.string())], ["node", "digest"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and ``text``; ``conversations`` may add
    ``conv_id`` of conversations without turns. Null roles and texts are empty. Turns of equal number are
    ordered by a hash of their content, so repeated rows are turns of their own. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there is no node.

    Columns: ``conv_id``, the smallest one that starts like this; ``depth``; ``parent_conv_id``, that of the node
    above; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children at or below it; ``saved_chars``, for all
    nodes at or below it the length of the last text times the conversations beyond the first; ``ends_sha256``,
    the digest of the ids of conversations that end here, ascending and joined by commas. One
    conversation's turns, a name and a length each, must fit into a task.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn",
                        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("name"),
                        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        none = {c: F.lit(None).cast(rows.schema[c].dataType) for c in ("turn", "name", "chars")}
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).withColumns(none))
    local = stored(rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
                   .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), F.col("name").asc_nulls_first())
                   .select("conv_id", "name", "chars").mapInArrow(_walk(shard_turns), NODE_DDL), "trie-shards")
    whole = local.groupBy("node").agg(
        F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"), F.min("shard").alias("owner"),
        F.min((F.col("last") == F.col("place") + 1).cast("long")).alias("leaf"))
    below = (local.drop("members", "first_id", "ends").join(whole, "node").groupBy("shard").applyInPandas(
        _below, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_chars long"))
    nodes = below.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")])
    digests = (local.where("ends != ''").repartition("node").sortWithinPartitions("node", "shard")
               .select("node", "ends").mapInArrow(_digests, "node binary, digest string"))
    return (nodes.join(digests, "node", "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
