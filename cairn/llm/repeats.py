"""Removing long strings that occurred before, with run-compressed indexes.

Every string of ``length`` bytes picks an anchor: the smallest hash of 32 bytes
in it.  Equal strings pick equal anchors, so repeats are looked for only among
the places of one anchor, and neighbouring strings with the same anchor travel
as one context.  A context that equals an earlier one is repeated as a whole.
Where an anchor has different contexts, one of each kind goes into an index: the
Burrows-Wheeler transform of many contexts as runs, each with the row where its
last column continues in the first.  Contexts are streamed through it from
right to left; the row reached at a place tells which other places match it for
``length`` bytes, and all of these but the first are marked.

Anchors with more text than an index holds, as in a notice that many documents
carry, are counted out beforehand.  Their contexts, and then the single strings
of those that differ, are compared by hash: the first place of each is an
aggregate that tasks combine before rows are dealt out, so no task has to hold
all places of an anchor.  The count names a limited number of anchors and can
miss one whose places are spread thinly.  A task that meets such an anchor
notices when its contexts outgrow the index, passes their strings on to the same
comparison by hash and holds none of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrow import cut, text_slices, texts_of

#: Bytes of an anchor, and string starts that are looked at together: few enough for a processor's cache.
_ANCHOR, _BLOCK = 32, 1 << 16

#: Contexts that are counted together, and common anchors that are told to all tasks: the largest ones.
_COUNTED, _COMMON = 1 << 22, 1 << 16

_ODD, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

#: A place: 25 bits of the text's checksum, 31 of the start, 7 of the number of starts less one.
_START, _CHECK = 7, 38

_CONTEXT = "anchor long, whole long, doc long, place long"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, x))) for x in (_ODD, inverse))


def _stirred(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _STIR
    return x ^ x >> np.uint64(29)


def _contexts(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the whole context, first start and number of starts of each context.

    ``starts`` are the ascending places in ``text`` where a string may begin.
    """
    up, down = _powers(_BLOCK + 256)
    rolled, size, power = text.astype(np.uint64) + np.uint64(1), 1, _ODD
    sums = np.append(np.uint64(0), np.cumsum(_stirred(rolled * _STIR) * down[:len(text)]))
    while size < _ANCHOR:
        rolled, power, size = rolled[:-size] * power + rolled[size:], power * power, 2 * size
    rolled = _stirred(rolled)
    place = np.uint64((1 << 24) - 1)
    least, size, width = rolled & ~place | np.arange(len(rolled), dtype=np.uint64), 1, length - _ANCHOR + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    anchor = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    whole = _stirred((sums[first + count + length - 1] - sums[first]) * up[first] + count.astype(np.uint64))
    return rolled[anchor[new]].view(np.int64), whole.view(np.int64), first, count


def _blocks(ends: list[int]) -> list[int]:
    """Where blocks begin: at a document, or inside one that is longer than a block.

    So the contexts of a document don't depend on the documents around it.
    """
    lows, begin = [0], 0
    for end in ends:
        if end - lows[-1] > _BLOCK and begin > lows[-1]:
            lows.append(begin)
        while end - lows[-1] > _BLOCK:
            lows.append(lows[-1] + _BLOCK)
        begin = end
    return lows


def _anchored(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, whole, doc, place) of all contexts."""
    for batch in text_slices(batches, 2):
        texts = [t.encode() for t in texts_of(batch, 2)]
        text = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        begins = np.append(0, ends[:-1])
        edges = np.zeros(len(text) + 1, np.int32)
        long = ends - begins >= length
        edges[begins[long]] += 1
        edges[ends[long] - length + 1] -= 1
        starts = np.flatnonzero(np.cumsum(edges) > 0)
        doc, check = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        lows = _blocks(ends.tolist())
        for low, high in zip(lows, [*lows[1:], len(text)]):
            own = starts[slice(*np.searchsorted(starts, [low, high]))] - low
            if len(own):
                anchor, whole, first, count = _contexts(text[low:high + length - 1], own, length)
                row = np.searchsorted(ends, first + low, side="right")
                place = check[row] << _CHECK | (first + low - begins[row]) << _START | count - 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, whole, doc[row], place)],
                                                 ["anchor", "whole", "doc", "place"])


def _sizes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of the contexts by the upper half of their anchor.

    What stands only once among ``_COUNTED`` contexts is left out.  An anchor that
    is common in all misses one context for each such lot at most.
    """
    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        half, size = (np.concatenate(x) for x in zip(*held))
        half, at, times = np.unique(half, return_inverse=True, return_counts=True)
        size = np.bincount(at, size).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(half[times > 1]), pa.array(size[times > 1])], ["half", "size"])

    held, count = [], 0
    for batch in _anchored(batches, length):
        held.append(((batch.column(0).to_numpy() >> 32).astype(np.int32),
                     ((batch.column(3).to_numpy() & 127) + length).astype(np.uint16)))
        count += batch.num_rows
        if count >= _COUNTED:
            yield counted(held)
            held, count = [], 0
    if held:
        yield counted(held)


def _chosen(batches: Iterator[pa.RecordBatch], length: int, common: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Contexts whose anchor is common, or those whose anchor is not."""
    for batch in _anchored(batches, length):
        yield batch.filter(pa.array(np.isin(batch.column(0).to_numpy() >> 32, common) == wanted))


def _each(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every string of the contexts at ``place``, and the number of strings of each context."""
    count = (place & 127) + 1
    each = np.repeat(place & -128, count)
    return each + (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) << _START), count


def _named(strings: Iterable[bytes], doc: np.ndarray, place: np.ndarray) -> list[pa.Array]:
    """Strings as contexts of their own, named by 128 bits of hash."""
    name = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64).reshape(-1, 2)
    return [pa.array(x) for x in (*name.T.copy(), doc, place)]


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of the contexts at ``places``."""
    for batch in text_slices(batches, 1):
        for doc, text, places in zip(batch.column(0).to_pylist(), texts_of(batch, 1), batch.column(2)):
            text, place = text.encode(), places.values.to_numpy()
            for some in np.array_split(place, len(place) // 4096 + 1):
                each, _ = _each(some)
                starts = (each >> _START & (1 << 31) - 1).tolist()
                yield pa.RecordBatch.from_arrays(_named((text[a:a + length] for a in starts), np.full(len(each), doc), each),
                                                 ["anchor", "whole", "doc", "place"])


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges joined where they touch or overlap in a row."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    reach = np.maximum.accumulate(end + (row << 32))
    new = np.flatnonzero(np.append(True, start[1:] + (row[1:] << 32) > reach[:-1])) if len(row) else row
    last = np.append(new[1:], len(row)) - 1 if len(row) else row
    return row[new], start[new], reach[last] - (row[last] << 32)


def _told(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of the contexts to index, and ready ranges of those that are repeated as a whole."""
    names = ["anchor", "doc", "place", "context", "end"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [t.encode() for t in texts_of(part, 2)]
            lists = part.column(3)
            row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
            place, anchor, again = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            start = place >> _START & (1 << 31) - 1
            end = start + (place & 127) + length
            doc, check = part.column(0).to_numpy(), part.column(1).to_numpy()
            ask = np.flatnonzero(~again)
            cut = [texts[r][a:b] for r, a, b in zip(row[ask].tolist(), start[ask].tolist(), end[ask].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[ask]), pa.array(doc[row[ask]]), pa.array(place[ask]),
                                              pa.array(cut, pa.binary()), pa.array(end[ask])], names)
            r, a, b = _merged(row[again], start[again], end[again])
            spread = (doc[r] * int(_ODD >> np.uint64(1))) ^ a  # any task may pass these on
            yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array(doc[r]), pa.array(check[r] << _CHECK | a << _START),
                                              pa.nulls(len(r), pa.binary()), pa.array(b)], names)


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of several texts.

    Each text ends with a separator of its own, which sorts before all bytes.
    Of the suffix array only the rows stay where a string of ``length`` symbols
    first appears.
    """

    def __init__(self, text: np.ndarray, sizes: np.ndarray, length: int) -> None:
        count = len(sizes)
        symbol = np.empty(len(text) + count, np.int64)
        symbol[np.arange(len(text)) + np.repeat(np.arange(count), sizes)] = text.astype(np.int64) + count
        symbol[np.cumsum(sizes) + np.arange(count)] = np.arange(count)
        size = len(symbol)
        ahead = lambda x, n: np.append(x[n:], np.full(min(n, size), -1))
        order, new, known = self._by_first_symbols(symbol, count)
        rank, part = np.empty(size, np.int64), None
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        while True:
            if known <= length:
                part, reach = rank.copy(), known
            tied = np.flatnonzero(~(new & np.append(new[1:], True)))      # only these need sorting again
            if not tied.size:
                break
            some = order[tied]
            beyond = some + known
            key = rank[some] * (size + 1) + np.where(beyond < size, rank[np.minimum(beyond, size - 1)] + 1, 0)
            again = np.argsort(key)
            order[tied], key = some[again], key[again]
            new[tied] = np.append(True, key[1:] != key[:-1])
            rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
            known *= 2
        rest = ahead(part, length - reach)
        first, second = part[order], rest[order]
        self.strings = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        last = symbol[order - 1]
        self.runs = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        sizes_ = np.diff(np.append(self.runs, size))
        by_symbol = np.argsort(last[self.runs], kind="stable")
        self.goes_to = np.empty(len(self.runs), np.int64)
        self.goes_to[by_symbol] = np.cumsum(sizes_[by_symbol]) - sizes_[by_symbol]

    @staticmethod
    def _by_first_symbols(symbol: np.ndarray, separators: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Suffixes in order of as many symbols as fit in 63 bits, where new values start, and that number.

        Nothing behind a separator counts, and no two suffixes with one among
        these symbols are equal: the earlier one comes first.
        """
        used = np.append(0, np.cumsum(np.bincount(np.maximum(symbol - separators + 1, 0), minlength=257)[1:] > 0))
        code = used[np.maximum(symbol - separators + 1, 0)]
        bits = int(used[-1]).bit_length()
        width, packed, inside = 63 // bits, code.copy(), code > 0
        for i in range(1, width):
            following = np.append(code[i:], np.zeros(min(i, len(code)), np.int64)) * inside
            packed, inside = packed << bits | following, following > 0
        order = np.argsort(packed)
        ended = np.flatnonzero(~inside[order])
        some = order[ended]
        order[ended] = some[np.lexsort((some, packed[some]))]
        packed = packed[order]
        new = np.append(True, packed[1:] != packed[:-1])
        new[ended] = True
        return order, new, width

    def step(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that begin one symbol earlier."""
        run = np.searchsorted(self.runs, row, side="right") - 1
        return self.goes_to[run] + row - self.runs[run]

    def string_at(self, row: np.ndarray) -> np.ndarray:
        """Number of the string of ``length`` symbols with which the suffix begins."""
        return np.searchsorted(self.strings, row, side="right") - 1


def repeated_starts(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(context, start) of every string of ``length`` bytes that begins earlier in the list, too."""
    sizes = np.array([len(c) for c in contexts])
    index = RunIndex(np.frombuffer(b"".join(contexts), np.uint8), sizes, length)
    text, row, found = np.arange(len(sizes)), np.arange(len(sizes)), []
    for back in range(1, int(sizes.max()) + 1):
        inside = sizes[text] >= back
        text, row = text[inside], index.step(row[inside])
        if back >= length:
            found.append((index.string_at(row), text, sizes[text] - back))
    string, text, start = (np.concatenate(x) for x in zip(*found))
    place = text << 32 | start
    first = np.full(len(index.strings), np.iinfo(np.int64).max)
    np.minimum.at(first, string, place)
    later = first[string] < place
    return text[later], start[later]


def _lots(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[str, pa.Table]]:
    """``ready`` ranges, contexts of whole anchors to ``index``, and parts of anchors that outgrow an index to ``spell``.

    Rows come sorted by anchor; what is to index has about ``limit`` bytes.
    """
    waiting: list[pa.Table] = []
    size, own, last, outgrown = 0, 0, None, False
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield "ready", table.filter(pc.is_null(table["context"]))
        table = table.filter(pc.is_valid(table["context"]))
        anchor = table["anchor"].to_numpy()
        cuts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])).tolist() if len(anchor) else []
        filled = np.append(0, np.cumsum(pc.binary_length(table["context"]).to_numpy())).tolist()
        start = 0
        for low, high in zip(cuts, [*cuts[1:], len(anchor)]):
            if anchor[low] != last:
                last, own, outgrown = anchor[low], 0, False
                held = size + filled[low] - filled[start]
                if held and held + filled[high] - filled[low] > limit:
                    yield "index", pa.concat_tables([*waiting, table.slice(start, low - start)])
                    waiting, size, start = [], 0, low
            own += filled[high] - filled[low]
            if own > limit:
                held = pa.concat_tables([*waiting, table.slice(start, high - start)])
                ahead = 0 if outgrown else int(np.searchsorted(held["anchor"].to_numpy(), last))
                if ahead:
                    yield "index", held.slice(0, ahead)
                yield "spell", held.slice(ahead)
                waiting, size, start, outgrown = [], 0, high, True
        waiting.append(table.slice(start))
        size += filled[-1] - filled[start]
    if size:
        yield "index", pa.concat_tables(waiting)


def _marked(batches: Iterator[pa.RecordBatch], length: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Ranges to remove (doc, place and ``end``), and strings that are still to be compared (without ``end``).

    Rows come sorted by anchor, then document and place.
    """
    names = ["anchor", "whole", "doc", "place", "end"]

    def ranges(doc: np.ndarray, place: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, *(pa.array(x) for x in (doc, place, end))], names)

    for task, held in _lots(batches, limit):
        doc, place = held["doc"].to_numpy(), held["place"].to_numpy()
        if task == "ready":
            yield ranges(doc, place, held["end"].to_numpy())
        elif task == "index":
            held = held.filter(pa.array(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))))  # repeated rows
            text, start = repeated_starts(held["context"].to_pylist(), length)
            text, start, end = _merged(text, start, start + length)
            doc, place = held["doc"].to_numpy()[text], held["place"].to_numpy()[text]
            yield ranges(doc, (place & -128) + (start << _START), (place >> _START & (1 << 31) - 1) + end)
        else:
            for at in range(0, len(doc), 4096):
                some = slice(at, at + 4096)
                each, count = _each(place[some])
                strings = (c[a:a + length] for c, n in zip(held["context"][some].to_pylist(), count.tolist()) for a in range(n))
                yield pa.RecordBatch.from_arrays([*_named(strings, np.repeat(doc[some], count), each),
                                                  pa.nulls(len(each), pa.int64())], names)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the ranges to remove."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sizes, spans, kept = [], [], []
            for text, ranges in zip(texts_of(part, 1), part.column(2)):
                text, past, own, rest = text.encode(), 0, [], []
                if ranges.is_valid and len(ranges):
                    start, end = (ranges.values.field(i).to_numpy() for i in range(2))
                    own = list(zip(*(x.tolist() for x in _merged(np.zeros(len(start), np.int64), start, end)[1:])))
                for start, end in own:
                    rest.append(text[past:start])
                    past = end
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in own])
                kept.append(b"".join([*rest, text[past:]]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def _firsts(contexts: DataFrame) -> DataFrame:
    """The first place of each kind of context, and how many there are of the kind."""
    return contexts.groupBy("anchor", "whole").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))


def _range(end: Column) -> list[Column]:
    """doc, check, start and end of a range that starts at a place."""
    return [F.col("doc"), F.shiftright("place", _CHECK).alias("check"), _start().alias("start"), end.alias("end")]


def _start() -> Column:
    return F.shiftright("place", _START).bitwiseAND(F.lit((1 << 31) - 1))


def _later(contexts: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Ranges (doc, check, start, end) of the contexts that equal an earlier one."""
    return (contexts.join(firsts.where("n > 1"), ["anchor", "whole"]).where(F.col("first") != F.struct("doc", "place"))
            .select(_range(_start() + F.col("place").bitwiseAND(F.lit(127)) + length)))


def _common_ranges(plain: DataFrame, common: np.ndarray, length: int) -> DataFrame:
    """Ranges (doc, check, start, end) to remove at common anchors."""
    contexts = cut(plain.mapInArrow(partial(_chosen, length=length, common=common, wanted=True), _CONTEXT))
    firsts = cut(_firsts(contexts))
    by_doc = (firsts.select("first.*").groupBy("doc", F.shiftright("place", _CHECK).alias("check"))
              .agg(F.collect_list("place").alias("places")))
    strings = (plain.join(by_doc, ["doc", "check"]).select("doc", "text", "places")
               .mapInArrow(partial(_strings, length=length), _CONTEXT))
    return _later(contexts, firsts, length).union(_later(strings, _firsts(strings), length))


def without_repeats(docs: DataFrame, length: int = 100, limit: int = 2_000_000, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, n_bytes, removed ``spans`` (start, end in bytes) and ``kept`` bytes of every document.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller id or earlier in the same one.
    Strings are judged on the whole input and don't cross documents.

    Null and empty texts keep nothing and lose nothing.  Documents without an
    id come before all others.  Rows that share an id count as different
    documents if their texts differ and as the same one if not, so repeated
    rows keep the same bytes.  Other columns are ignored.  An index holds
    about ``limit`` bytes; ``length`` is 64 to 150.
    """
    if not 2 * _ANCHOR <= length <= 150:
        raise ValueError("length must be 64 to 150")
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc"),
                        F.shiftrightunsigned(F.xxhash64(F.col(text)), 39).alias("check"), F.col(text).alias("text"))
    sizes = plain.mapInArrow(partial(_sizes, length=length), "half int, size long").groupBy("half").agg(F.sum("size").alias("size"))
    largest = sizes.where(F.col("size") > limit).orderBy(F.desc("size"), "half").limit(_COMMON)
    common = np.array([r.half for r in largest.collect()], np.int64)
    contexts = plain.mapInArrow(partial(_chosen, length=length, common=common, wanted=False), _CONTEXT)
    alike = Window.partitionBy("anchor", "whole").orderBy("doc", "place")
    first = F.first(F.struct("doc", "place")).over(alike)
    same = Window.partitionBy("anchor")
    judged = (contexts.repartition("anchor")
              .withColumn("again", first != F.struct("doc", "place"))
              .withColumn("several", F.min("whole").over(same) != F.max("whole").over(same))
              .where("again or several"))
    by_doc = judged.groupBy("doc", F.shiftright("place", _CHECK).alias("check")).agg(
        F.collect_set(F.struct("place", "anchor", "again")).alias("found"))
    told = (plain.join(by_doc, ["doc", "check"]).select("doc", "check", "text", "found").mapInArrow(
        partial(_told, length=length), "anchor long, doc long, place long, context binary, end long"))
    marked = cut(told.repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
                 .mapInArrow(partial(_marked, length=length, limit=limit), f"{_CONTEXT}, end long"))
    ranges = marked.where("end is not null").select(_range(F.col("end")))
    strings = marked.where("end is null").drop("end")
    ranges = ranges.union(_later(strings, _firsts(strings), length))
    if len(common):
        ranges = ranges.union(_common_ranges(plain, common, length))
    ranges = ranges.groupBy("doc", "check").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return (plain.join(ranges, ["doc", "check"], "left").select(_id(F.col("doc")).alias("doc_id"), "text", "ranges")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def _id(doc: Column) -> Column:
    return F.when(doc != -2**63, doc)
