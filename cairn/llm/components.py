"""Connected components of links that come in large batches.

Each batch is first contracted on its own, to one link for each node that has
a smaller one in reach; what is left goes through the distributed search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators import components


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a-b, (node, smallest node of its component) of every node that isn't the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, side, low)
            np.minimum.at(root, before[side], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            v, u = spanning_links(*(c.to_numpy() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(v), pa.array(u)], ["v", "u"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node but the smallest of each component.

    ``links`` has two columns of non-null long node ids, in any order and with
    repeats; ``component`` is the smallest node that can be reached.  No links
    give no rows.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    return components.connected_components(links.select(a.alias("v"), b.alias("u")).mapInArrow(_contract, "v long, u long"))
