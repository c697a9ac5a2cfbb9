"""Near-duplicates by SimHash fingerprints and a byte-position inverted index.

A fingerprint has eight bytes.  Two fingerprints that differ in at most d bits
agree in at least 8 - d byte positions.  That guaranteed count is the filter:
a posting list is kept for every choice of 8 - d positions and the bytes
found there, so two fingerprints meet in a list exactly if their tally of
shared positional bytes reaches the count.  Lists by single bytes would hold
1/256 of the corpus each and their pairs would grow with its square; these
lists can hold 256 ** d fingerprints at most.  Whoever meets is then verified
by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow import cut, text_slices, texts_of
from cairn.llm.components import connected_components

#: Shingles whose bits are summed together.
_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no word.

    A-Z are lower-cased, words are parted by ASCII white space, and a text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    stops = ends[shingle - 1:].tolist() or [len(joined)]
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(stops), _BLOCK):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[i:i + _BLOCK], stops[i:i + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = np.array([fingerprint(t, shingle) for t in texts_of(batch)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint ``fp`` (its 64 bits as a signed long) of every document."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, fp long"))


def _masks(max_distance: int) -> list[int]:
    """Bit masks of every choice of 8 - max_distance byte positions, as signed longs."""
    kept = combinations(range(8), 8 - max_distance)
    return [int(np.array([sum(0xFF << 8 * p for p in ps)], np.uint64).view(np.int64)[0]) for ps in kept]


def _near_in_lists(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside posting lists, without making all pairs of a list.

    Fingerprints a and b differ in at most 2r bits exactly if some value lies
    within r bits of both.  Each member names the values in its reach that the
    list's free positions allow; neighbours in the sorted values are linked.
    """
    reach = max_distance // 2
    flips = []
    for mask in _masks(max_distance):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        flips.append(np.array([sum(c) for n in range(reach + 1) for c in combinations(free, n)], np.uint64))
    flips = np.stack(flips)
    for batch in batches:
        lists = batch.column(1)
        members = lists.flatten().to_numpy().view(np.uint64)
        which = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        step = max(1, 4_000_000 // flips.shape[1])
        for i in _list_starts(which, lists, step):
            own, at = members[i], which[i]
            values = (own[:, None] ^ flips[at]).ravel()
            order = np.argsort(values)
            same = np.flatnonzero(values[order][1:] == values[order][:-1])
            a, b = (own[order[same + k] // flips.shape[1]] for k in (0, 1))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs.copy()], ["a", "b"])


def _list_starts(which: np.ndarray, lists: pa.ListArray, step: int) -> Iterator[slice]:
    """Slices of about ``step`` members that never part a list."""
    ends = lists.offsets.to_numpy()[1:] - lists.offsets.to_numpy()[0]
    start = 0
    while start < len(which):
        stop = int(ends[min(len(ends) - 1, np.searchsorted(ends, start + step))])
        yield slice(start, stop)
        start = stop


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that join all of ``fp`` whose bits differ in ``max_distance`` places or fewer.

    Two fingerprints in reach are linked directly or over others that are; no
    link joins two that are further apart.
    """
    if max_distance not in (2, 4):
        raise ValueError("max_distance must be 2 or 4")
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                               for i, m in enumerate(_masks(max_distance)))))
    lists = (distinct.select("fp", keys.alias("key")).groupBy("key").agg(F.collect_list("fp").alias("fps"))
             .where(F.size("fps") > 1).select("key.positions", "fps"))
    return (lists.mapInArrow(partial(_near_in_lists, max_distance=max_distance), "a long, b long")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in ``max_distance`` bits
    or fewer, and component_id is the smallest doc_id that links reach.  Equal
    fingerprints are one node of the index, however many documents share
    them.  Null and empty texts have fingerprint zero.  A null doc_id keeps its row; its
    component_id is the smallest id it reaches, null if there is none.
    Repeated ids and rows stay.  Columns other than the two named are ignored.
    """
    marked = cut(fingerprints(docs, shingle, doc_id, text))
    nodes = cut(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(fingerprint_links(nodes, max_distance))
    rooted = (nodes.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
