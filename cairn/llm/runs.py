"""Periodic runs: stretches of words that repeat with a fixed period, found on a compressed text.

Re-Pair turns the word ids of many documents into one grammar: round by round
adjacent symbols become a nonterminal, frequent pairs first, until every
document is one symbol.  Text that recurs, inside a document or between
documents, gets the same nonterminals.  A run lies across the middle of the
smallest nonterminal that holds all of it, so each distinct nonterminal is
searched once, for the runs across its middle.  They are then moved to every
place that derives from it, and of those with one period only maximal stretches
stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cairn.llm.arrow import fresh, text_slices

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Half of such a run holds this many words that equal the words one period further on.
_GRAM = 4
#: Words compared at once.
_BLOCK = 1 << 20
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts (parted by ASCII white space) and how many each text has."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return texts.slice(0, 0), np.zeros(len(texts), np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    inside = (raw != 32) & (raw - np.uint8(9) > 4)
    fresh_text = np.zeros(len(raw) + 1, bool)
    fresh_text[ends - ends[0]] = True
    starts = inside & (np.append(True, ~inside[:-1]) | fresh_text[:-1])
    stops = inside & (np.append(~inside[1:], True) | fresh_text[1:])
    edges = np.empty(2 * np.count_nonzero(starts) + 1, np.int32)    # of each word and of what follows it
    edges[:-1:2], edges[1::2] = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    edges[-1] = len(raw)
    pieces = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges + ends[0]), data)
    counts = np.diff(np.append(0, np.cumsum(starts))[ends - ends[0]])
    return pieces.take(pa.array(np.arange(0, len(pieces), 2))), counts


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for each i, counts[i] numbers each."""
    return np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


def _apart(at: np.ndarray, pair: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Pairs to replace: no two overlap, no other fits between them, frequent pairs come first."""
    order = np.random.default_rng(0).permutation(len(count))        # between equally frequent pairs
    rank = np.full(size + 2, -1)
    stretch = np.append(True, (np.diff(pair) != 0) | (np.diff(at) != 1))
    first = np.maximum.accumulate(np.where(stretch, np.arange(len(at)), 0))
    every_other = (np.arange(len(at)) - first) % 2 == 0             # of a a a a
    left = np.flatnonzero(every_other)
    rank[at[left] + 1] = (count * len(count) + order)[pair[left]]
    chosen = []
    while left.size:
        i = at[left] + 1
        best = (rank[i] > rank[i - 1]) & (rank[i] > rank[i + 1])
        chosen.append(left[best])
        for near in (-1, 0, 1):
            rank[i[best] + near] = -1
        left = left[rank[i] >= 0]
    return np.sort(np.concatenate(chosen))


def _nonterminals(words: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """symbol, start, middle and end of every nonterminal that derives LEAST_WORDS words or more."""
    symbol, start, size = words.astype(np.int64), place, np.ones(len(words), np.int64)
    known, found = int(words.max(initial=0)) + 1, [np.empty((4, 0), np.int64)]
    while True:
        at = np.flatnonzero(start[:-1] + size[:-1] == start[1:])    # documents lie apart
        if not at.size:
            return list(np.concatenate(found, axis=1))
        _, pair, count = np.unique(symbol[at] * known + symbol[at + 1], return_inverse=True, return_counts=True)
        chosen = _apart(at, pair, count, len(symbol))
        left = at[chosen]
        middle = start[left] + size[left]
        symbol[left], size[left] = known + pair[chosen], size[left] + size[left + 1]
        long = size[left] >= LEAST_WORDS
        found.append(np.stack([symbol[left], start[left], middle, start[left] + size[left]])[:, long])
        symbol, start, size = (np.delete(x, left + 1) for x in (symbol, start, size))
        known += len(count)


def _alike(text: np.ndarray, a: np.ndarray, b: np.ndarray, way: int, most: np.ndarray) -> np.ndarray:
    """How many words from a and from b onwards (or backwards) are the same, ``most`` at most."""
    found, left, width = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 16
    while left.size:
        steps, going = np.arange(width) * way, []
        for part in np.array_split(left, left.size * width // _BLOCK + 1):
            x, y = (text.take(z[part, None] + found[part, None] * way + steps, mode="clip") for z in (a, b))
            differ = x != y
            equal = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
            found[part] += equal
            going.append(part[(equal == width) & (found[part] < most[part])])
        left, width = np.concatenate(going), min(2 * width, _BLOCK)
    return np.minimum(found, most)


def _across(text: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs across each middle, as rows (which, run start, run end, period).

    One half of a run holds at least half of its words.  There its first (or
    last) words recur a period further, which gives the periods to try.
    """
    pairs = np.unique(text[:-1] * (text.max() + 1) + text[1:], return_inverse=True)[1]
    grams = np.unique(pairs[:-2] * len(text) + pairs[2:], return_inverse=True)[1]
    keys = np.sort(grams * len(text) + np.arange(len(grams)))
    runs = [np.empty((4, 0), np.int64)]
    for way in (1, -1):
        gram = middle if way == 1 else middle - _GRAM
        which = np.flatnonzero((gram >= start) & (gram + _GRAM <= end))
        own = grams[gram[which]] * len(text)
        near, far = own + gram[which], own + (end[which] - _GRAM if way == 1 else start[which])
        low, high = ((np.searchsorted(keys, near, "right"), np.searchsorted(keys, far, "right")) if way == 1 else
                     (np.searchsorted(keys, far), np.searchsorted(keys, near)))
        period = np.abs(keys[_ranges(low, high - low)] - np.repeat(near, high - low))
        which = np.repeat(which, high - low)

        def equal(x: np.ndarray, q: np.ndarray, most: np.ndarray, to: int = way) -> np.ndarray:
            first = (middle[x] if way == 1 else middle[x] - q) - (to == -1)
            room = end[x] - first - q if to == 1 else first + 1 - start[x]
            return _alike(text, first, first + q, to, np.minimum(room, most))

        need = np.maximum((LEAST_WORDS + 1) // 2 - period, ((LEAST_PERIODS - 2) * period + 1) // 2)
        some = np.minimum(need, 16)
        fits = equal(which, period, some) == some
        which, period, need = which[fits], period[fits], need[fits]
        base, reach, top = np.ones(len(middle), np.int64), np.zeros(len(middle), np.int64), 8
        while which.size:
            # A multiple of a period whose repeats reach further is no smallest period.
            new = (period % base[which] != 0) | (period > reach[which])
            which, period, need = which[new], period[new], need[new]
            now = period < top
            x, q = which[now], period[now]
            fits = equal(x, q, need[now]) == need[now]
            x, q = x[fits], q[fits]
            ahead, back = equal(x, q, end[x], 1), equal(x, q, end[x], -1)
            first = middle[x] if way == 1 else middle[x] - q
            runs.append(np.stack([x, first - back, first + q + ahead, q]))
            order = np.argsort(ahead if way == 1 else back, kind="stable")
            base[x[order]], reach[x[order]] = q[order], (ahead if way == 1 else back)[order]
            which, period, need, top = which[~now], period[~now], need[~now], 2 * top
    which, first, last, period = np.concatenate(runs, axis=1)
    long = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.stack([which, first, last, period])[:, long]
    found = found[:, np.lexsort(found[[3, 2, 1, 0]])]
    return found[:, np.append(True, (np.diff(found[:3]) != 0).any(axis=0))[:found.shape[1]]]


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs in documents of ``counts`` word ids each, as rows (document, start, length, period) in order.

    The period is the smallest one, and no run can be extended.
    """
    if not len(words):
        return np.empty((4, 0), np.int64)
    heads = np.cumsum(counts + 1) - counts                # a mark of its own stands before each document
    place = np.arange(len(words)) + np.repeat(np.arange(len(counts)) + 1, counts)
    text = np.arange(len(words) + len(counts) + 1) + int(words.max()) + 1
    text[place] = words
    symbol, start, middle, end = _nonterminals(words, place)
    _, first, kind = np.unique(symbol, return_index=True, return_inverse=True)
    if not len(first):
        return np.empty((4, 0), np.int64)
    which, low, high, period = _across(text, start[first], middle[first], end[first])
    order, copies = np.argsort(kind, kind="stable"), np.bincount(kind)
    derived = order[_ranges((np.cumsum(copies) - copies)[which], copies[which])]
    shift = start[derived] - np.repeat(start[first][which], copies[which])
    low, high, period = (np.repeat(x, copies[which]) for x in (low, high, period))
    low, high = low + shift, high + shift
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    furthest = np.maximum.accumulate(period * len(text) + high)
    whole = np.append(True, furthest[1:] > furthest[:-1])[:len(low)]
    low, high, period = low[whole], high[whole], period[whole]
    doc = np.searchsorted(heads, low, "right") - 1
    found = np.stack([doc, low - heads[doc], high - low, period])
    return found[:, np.lexsort(found[[3, 1, 0]])]


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def _collapse(batches: Iterator[pa.RecordBatch], at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, at):
        words, counts = words_of(batch.column(at))
        ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        doc, start, length, period = find_runs(ids, counts)
        first = (np.cumsum(counts) - counts)[doc] + start
        repeated = np.cumsum(np.bincount(first + period, minlength=len(ids) + 1)
                             - np.bincount(first + length, minlength=len(ids) + 1)) > 0
        doc_of = np.repeat(np.arange(len(counts)), counts)
        kept = np.bincount(doc_of[~repeated[:-1]], minlength=len(counts))
        texts = pc.binary_join(_lists(kept, words.filter(pa.array(~repeated[:-1]))), " ")
        parts = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, _lists(np.bincount(doc, minlength=len(counts)), parts), texts], names)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """All columns and two more: the periodic runs of each text, and the text with one period of each.

    A run is a stretch of LEAST_WORDS words or more whose words equal those one
    period on, LEAST_PERIODS periods long or longer, that neither neighbour
    extends.  Runs have start (number of the first word, from 0), length and
    smallest period, in words, and stand in order of start and period.
    ``collapsed`` joins by one space the words that no run holds after its
    first period.

    A null or empty text has no runs and collapses to an empty text.  Repeated
    rows stay.  A name that ``docs`` already has gets underscores added.  Texts
    are handled about 1.5 million characters at a time, a longer one alone.
    """
    runs = fresh(docs, runs)
    made = docs.withColumn(runs, F.lit(None).cast(_RUNS))
    schema = StructType([*made.schema.fields, StructField(fresh(made, collapsed), StringType())])
    return docs.mapInArrow(partial(_collapse, at=docs.columns.index(text), names=schema.names), schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """doc_id, number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down.  Of
    runs with equally many periods the first counts, then the one with the
    shorter period; the four columns are null without a run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
