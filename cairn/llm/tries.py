"""Prefix trie of conversations: how many share their first turns, and what sharing them would save.

Conversations become rows of turn ids.  Range partitioning by these rows gives
shards that are in order among each other.  In a shard the rows, padded to one
width, are sorted with numpy; a mask of changes against the row before, carried
on from turn to turn, marks where nodes start at each depth, and reductions
from start to start give their figures.  Only nodes that hold the first or the
last row of a shard can go on in another one.  They come in parts, which are
put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow import cut
from cairn.session import partition_count

#: Turns in a shard, about.
SHARD_TURNS = 2_000_000
#: Turns compared at first; the others only of rows that agree in all before.
_WIDTH = 16
#: Conversation ids written together.
_IDS = 500
_PAD = np.iinfo(np.int64).min
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, words long, key binary, parent_key binary, path array<binary>, "
          "ends array<struct<first:long,ids:string>>")


@dataclass
class Rows:
    """Conversations of a shard: their ids, and for each turn two hashes and the number of words."""

    conv: np.ndarray
    length: np.ndarray
    first: np.ndarray
    turns: np.ndarray
    words: np.ndarray

    def take(self, order: np.ndarray) -> Rows:
        return Rows(self.conv[order], self.length[order], self.first[order], self.turns, self.words)


def _order(rows: Rows, depth: int = 0) -> np.ndarray:
    """Rows that agree in ``depth`` turns in order of the turns that follow, then of their ids."""
    width = min(max(_WIDTH, depth), int(rows.length.max(initial=0)) - depth)
    if width <= 0:
        return np.argsort(rows.conv, kind="stable")
    at = depth + np.arange(width)
    padded = np.where((at < rows.length[:, None])[..., None],
                      rows.turns.take(np.minimum(rows.first[:, None] + at, len(rows.turns) - 1), axis=0), _PAD)
    padded = np.concatenate([padded.reshape(len(rows.conv), -1), np.minimum(rows.length, depth + width)[:, None]], axis=1)
    order = np.lexsort((rows.conv, *padded.T[::-1]))
    longer = (rows.length > depth + width)[order]
    if longer.any():
        edges = np.flatnonzero(np.append(True, (np.diff(padded[order], axis=0) != 0).any(axis=1)))
        for start, stop in zip(edges, np.append(edges[1:], len(order))):
            if stop - start > 1 and longer[start:stop].any():
                part = order[start:stop]
                order[start:stop] = part[_order(rows.take(part), depth + width)]
    return order


def _levels(rows: Rows) -> list[dict[str, np.ndarray]]:
    """Nodes of each depth of sorted rows: where they start and stop, parent, members, smallest id, words, ends."""
    reached, changed = np.arange(len(rows.conv)), np.arange(len(rows.conv)) == 0
    parent, levels = np.zeros(1, np.int64), []
    for depth in range(int(rows.length.max()) + 1):
        at = np.flatnonzero(changed)
        stop = np.append(at[1:], len(reached))
        ending = rows.length[reached] == depth
        levels.append({"start": reached[at], "stop": reached[stop - 1] + 1, "parent": parent, "n": stop - at,
                       "least": np.minimum.reduceat(rows.conv[reached], at), "ends": np.add.reduceat(ending, at, dtype=np.int64),
                       "words": rows.words[rows.first[reached[at]] + depth - 1] if depth else np.zeros(1, np.int64)})
        node, reached = (np.cumsum(changed) - 1)[~ending], reached[~ending]
        turn = rows.turns[rows.first[reached] + depth]
        changed = np.append(True, (np.diff(node) != 0) | (turn[1:] != turn[:-1]).any(axis=1))[:len(reached)]
        parent = node[changed]
    return levels


def _keys(rows: Rows, row: int) -> list[bytes]:
    """A name for each beginning of a conversation, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in rows.turns[rows.first[row]:rows.first[row] + rows.length[row]]:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def _shard_nodes(rows: Rows) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard, deepest first; figures of open nodes leave out what lies below other open ones."""
    levels, size = _levels(rows), len(rows.conv)
    edge = [_keys(rows, 0), _keys(rows, size - 1)]
    below = {}
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        count, up = len(level["start"]), levels[depth - 1] if depth else None
        children, leaves, saved = (below.get(k, np.zeros(count, np.int64)) for k in ("children", "leaves", "saved"))
        open_left, open_right = level["start"] == 0, level["stop"] == size
        closed = ~(open_left | open_right)
        leaves = np.where(closed & (children == 0), 1, leaves)
        saved = np.where(closed, saved + (level["n"] - 1) * level["words"], saved)
        if depth:
            add = lambda x: np.bincount(level["parent"], np.where(closed, x, 0), len(up["start"])).astype(np.int64)
            below = {"children": add(1), "leaves": add(leaves), "saved": add(saved)}
        keys, above, paths, ends, digests = [None] * count, [None] * count, [None] * count, [None] * count, [None] * count
        for i in range(count):
            ids = rows.conv[level["start"][i]:level["start"][i] + level["ends"][i]]
            if closed[i]:
                digests[i] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
            else:
                path = edge[0 if open_left[i] else 1]
                keys[i], paths[i] = path[depth], path[:depth + 1]
                ends[i] = [{"first": int(ids[k]), "ids": ",".join(map(str, ids[k:k + _IDS].tolist()))}
                           for k in range(0, len(ids), _IDS)]
        parent_id = np.zeros(count, np.int64)
        inner = np.zeros(count, bool)
        if depth:
            parent = level["parent"]
            parent_id, left = up["least"][parent], up["start"][parent] == 0
            inner = ~(left | (up["stop"][parent] == size))
            for i in np.flatnonzero(~inner):
                above[i] = edge[0 if left[i] else 1][depth - 1]
        yield pa.RecordBatch.from_arrays([
            pa.array(level["least"]), pa.array(np.full(count, depth)), pa.array(parent_id, mask=~inner), pa.array(level["n"]),
            pa.array(children), pa.array(leaves), pa.array(saved), pa.array(digests, pa.string()), pa.array(level["words"]),
            pa.array(keys, pa.binary()), pa.array(above, pa.binary()), pa.array(paths, pa.list_(pa.binary())),
            pa.array(ends, pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.string())])))],
            [c.split()[0] for c in _NODES.split(", ")])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = [b for b in batches if b.num_rows]
    if not whole:
        return
    conv, ids, words = (pa.concat_arrays(c) for c in zip(*(b.columns for b in whole)))
    length = np.diff(words.offsets.to_numpy())
    rows = Rows(conv.to_numpy(), length, np.cumsum(length) - length, ids.flatten().to_numpy().reshape(-1, 2),
                words.flatten().to_numpy())
    yield from _shard_nodes(rows.take(_order(rows)))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the id lists of each key, whose parts come one after the other."""
    key, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = now, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                          pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _joined(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts of open ones."""
    nodes = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.first("path").alias("path"), F.first("words").alias("words"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    inner = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    whole = cut(nodes.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))))
    own = whole.select(F.explode("path").alias("key"),
                       (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    lists = (parts.select("key", F.explode("ends").alias("part")).select("key", "part.*")
             .repartition("key").sortWithinPartitions("key", "first").select("key", "ids")
             .mapInArrow(_digest_parts, "key binary, ends_sha256 string"))
    return (whole.drop("n_leaves", "saved_tokens").join(sums, "key").join(lists, "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text) in order of turn (null first), then role, then text."""
    said = F.sort_array(F.collect_list(F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))))
    return turns.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` is an array of (role, text).  A node of depth d stands for the
    first d turns of its members; (conv_id, depth) names it, where conv_id is the
    smallest member.  parent_conv_id names the node one turn shorter.  n_convs
    counts members, n_children nodes one turn longer, n_leaves the nodes below
    it, itself included, that have no children.  saved_tokens are the words that
    need not be read again if each node at or below it is read once instead of
    once a member.  ends_sha256 is the digest of the ids, in order and
    comma-joined, of conversations that end there.

    A null role or text counts as empty, null turns as none.  Rows without an id
    are left out; repeated ids count as conversations of their own.  Turns are
    compared by 128-bit hashes.  An empty table gives no rows.  Other columns are
    ignored.
    """
    said = F.transform(F.coalesce(F.col(turns), F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    hashes = F.flatten(F.transform("said", lambda t: F.array(
        F.xxhash64(t["role"], t["text"]), F.xxhash64(t["text"], t["role"]))))
    words = F.transform("said", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    rows = cut(conversations.select(F.col(conv_id).cast("long").alias("conv_id"), said.alias("said")).where("conv_id is not null")
               .select("conv_id", hashes.alias("ids"), words.alias("words")))
    size = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(partition_count(rows.sparkSession), size // SHARD_TURNS)
    nodes = cut(rows.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_nodes, _NODES))
    whole = cut(_joined(nodes.where("key is not null")))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    columns = [c.split()[0] for c in _NODES.split(", ")[:8]]
    closed = nodes.where("key is null")
    below = closed.where("parent_key is not null").select(*columns, "parent_key").union(whole.withColumn(
        "parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_key"))
    return closed.where("parent_key is null").select(*columns).union(
        below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("parent")).select(*columns))
