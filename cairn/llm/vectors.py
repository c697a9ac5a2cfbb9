"""Near-duplicate vectors by an exact metric range join.

Distances are angles, so the triangle inequality holds.  Sampled vectors serve
as pivots.  A vector lives in the cell of a pivot within ``radius`` of it, or in
the open cell of its label if there is none.  Whatever lies within the search
range of a cell's inhabitants lies within ``radius`` plus the range of its
pivot, so vectors up to there visit the cell too.  Cells are then joined
independently.  Large cells are cut into blocks that meet two at a time, so no
task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow import cut
from cairn.llm.components import connected_components, spanning_links
from cairn.operators.sequence import assign_sequence


def _unit(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch], pivots: object, radius: float, reach: float) -> Iterator[pa.RecordBatch]:
    """A row for every cell that a vector lives in (``home``) or visits."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("label", "ascending"), ("size", "ascending")])
        label, size = table["label"].to_numpy(), table["size"].to_numpy()
        cuts = np.flatnonzero((np.diff(label) != 0) | (np.diff(size) != 0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(label)]) if len(label) else ():
            part = table.slice(start, stop - start).combine_chunks()
            near = pivots.value.get((int(label[start]), int(size[start])))
            home, rows, cells = np.full(len(part), -1), np.arange(len(part)), np.full(len(part), -1)
            if near is not None:
                angles = np.arccos(np.clip(_unit(part["vector"].combine_chunks()) @ near.T, -1, 1))
                home = np.where(angles.min(axis=1) <= radius, angles.argmin(axis=1), -1)
                # a pair in two cells is found in the later one
                guests, visited = np.nonzero((angles <= radius + reach + 1e-9) & (np.arange(len(near)) > home[:, None]))
                rows, cells = np.append(rows, guests), np.append(home, visited)
            out = part.take(pa.array(rows)).append_column("cell", pa.array(cells.astype(np.int32)))
            yield from out.append_column("home", pa.array(cells == home[rows])).to_batches()


def _compare(group: pa.Table, cosine: float, tile: int) -> pa.Table:
    """Linked weight of every vector of a pair of blocks, and links to the smallest vector reached."""
    first = group["block"].to_numpy() == 0
    sides = [group.filter(pa.array(first)), group.filter(pa.array(~first))]
    sides = sides if sides[1].num_rows else [sides[0], sides[0]]
    same = sides[0] is sides[1]
    (a, u, wa, ha), (b, v, wb, hb) = (
        (s["node"].to_numpy(), _unit(s["vector"].combine_chunks()) if s.num_rows else np.empty((0, 1)),
         s["copies"].to_numpy().astype(np.float64), s["home"].to_numpy()) for s in sides)
    na, nb, links = np.zeros(len(a)), np.zeros(len(b)), []
    short_u, short_v = u.astype(np.float32), v.astype(np.float32)
    slack = (u.shape[1] + 4) * 2.0**-23  # more than single precision can be wrong by
    for i in range(0, len(a), tile):
        for j in range(i if same else 0, len(b), tile):
            p, q = slice(i, i + tile), slice(j, j + tile)
            rough = short_u[p] @ short_v[q].T
            near = rough >= np.float32(cosine - slack)
            if not near.any():
                continue
            x, y = np.nonzero(near & (rough <= np.float32(cosine + slack)))
            near[x, y] = np.einsum("ij,ij->i", u[p][x], v[q][y]) >= cosine
            near &= ha[p, None] | hb[None, q]
            if same and i == j:
                near &= np.triu(np.ones(near.shape, bool), 1)
            if near.any():
                na[p] += near @ wb[q]
                nb[q] += wa[p] @ near
                links.append(_tile_links(near, a[p], b[q]))
    ids, counts = np.append(a, b), np.append(na, nb)
    node, root = spanning_links(*np.concatenate(links, axis=1)) if links else (a[:0], a[:0])
    told = counts > 0
    return pa.table({"node": np.append(ids[told], node), "n": np.append(counts[told], np.zeros(len(node))).astype(np.int64),
                     "root": pa.array(np.append(np.zeros(told.sum(), np.int64), root), mask=np.arange(told.sum() + len(node)) < told.sum())})


def _tile_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links from the linked nodes of a tile to the smallest node that each reaches in it."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, a, b = near[rows][:, columns], a[rows], b[columns]
    top, low_a, low_b = np.iinfo(np.int64).max, a, b
    while True:
        new_b = np.minimum(low_b, np.where(near, low_a[:, None], top).min(axis=0))
        new_a = np.minimum(low_a, np.where(near, new_b[None, :], top).min(axis=1))
        if np.array_equal(new_a, low_a) and np.array_equal(new_b, low_b):
            return np.stack([np.append(a, b), np.append(low_a, low_b)])
        low_a, low_b = new_a, new_b


def _pivots(nodes: DataFrame, count: int) -> dict[tuple[int, int], np.ndarray]:
    """Unit vectors of ``count`` nodes chosen by a hash of their id, by label and length."""
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for r in nodes.select("label", "size", "vector", F.xxhash64("node").alias("place")).orderBy("place").limit(count).collect():
        found.setdefault((r.label, r.size), []).append(_unit(pa.array([r.vector])))
    return {k: np.concatenate(v) for k, v in found.items()}


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, pivots: int = 256, block: int = 16_384,
                    tile: int = 2_048, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    Vectors of equal label and length are linked if their cosine is at least
    ``cosine``, in double precision.  component_id is the smallest vec_id that
    links reach and kept says whether it is the vector's own.  Equal vectors
    are compared once, with their number as weight.  A vector that is null,
    empty, zero or holds a null, NaN or infinite component, or that has no
    label or id, is linked with nothing.  Rows that share an id are vectors of
    their own.  At most ``pivots`` vectors are brought together and broadcast; a
    task compares two blocks of about ``block`` vectors in tiles of ``tile``.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    values = F.col("vector")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(values) > 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          F.col(embedding).alias("vector")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    different = (rows.where("usable").groupBy("label", "vector")
                 .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies")).withColumn("size", F.size("vector")))
    # numbers rise with the smallest id, so the smallest number in reach leads to the smallest id
    nodes = cut(assign_sequence(different, [F.col("least"), F.col("label"), F.xxhash64("vector")], "node"))
    reach = float(np.arccos(cosine))

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, cosine, tile)

    near = spark.sparkContext.broadcast(_pivots(nodes, pivots))
    kind = nodes.schema["vector"].dataType.simpleString()
    placed = cut(nodes.select("label", "size", "node", "copies", "vector").mapInArrow(
        partial(_place, pivots=near, radius=reach, reach=reach),
        f"label long, size int, node long, copies long, vector {kind}, cell int, home boolean"))
    blocks = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (placed.join(blocks, ["label", "size", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "size", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).cast("int").alias("block"), "node", "copies", "vector", "home"))
    found = cut(pairs.groupBy("label", "size", "cell", "low", "high").applyInArrow(
        compare, "node long, n long, root long"))
    linked = connected_components(found.where("root is not null").select("node", "root"))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    named = linked.join(nodes.select(F.col("node").alias("component"), F.col("least").alias("first")), "component")
    told = (nodes.join(counts, "node", "left").join(named, "node", "left")
            .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("first", "least").alias("component_id")))
    same = (rows.where("usable").join(told, ["label", "vector"])
            .select("vec_id", "n_links", "component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return same.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

