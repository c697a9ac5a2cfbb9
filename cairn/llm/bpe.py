"""Byte-pair encoding and decoding with a pair occurrence index.

The words that a partition sees for the first time are laid out in one flat
array of symbols.  An index maps each mergeable pair to all its positions
there.  The active ranks are applied in ascending order: one step merges a
pair wherever it stands, and only the lists of the pairs beside the changed
positions are updated.  Words seen before are looked up.

The vocabulary is a ``tokenizers`` JSON file of the word-end BPE kind (NFC,
white space collapsed, lower case; a split pattern; byte-level symbols; the
suffix ``</w>``).  It holds a few megabytes at most and is broadcast.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.arrow import text_slices, texts_of

#: Chunks whose token ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000

#: No mergeable pair.
_NONE = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """Printable stand-in of each byte: itself where it is printable Latin-1, else the next free code from 256."""
    free = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and text rules of one tokenizer file."""

    def __init__(self, content: str) -> None:
        told = json.loads(content)
        model, added = told["model"], told["added_tokens"]
        if model["type"] != "BPE" or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only BPE with plain added tokens is supported")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in added}
        self.tokens = dict(zip(ids.values(), ids)) | {i: t for t, i in self.added.items()}
        self.pattern = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.inner = np.array([ids[s] for s in _byte_symbols()], np.int64)
        self.final = np.array([ids[s + suffix] for s in _byte_symbols()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.twins = np.array([a == b for a, b in merges])
        last = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if any(last.get(part, -1) > rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a merge uses a token that a later merge makes")
        self.width = max(self.tokens) + 2  # the last symbol stands for none
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, _NONE where they don't merge."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], _NONE).astype(np.int32)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the place where each word's ids end."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        text = np.frombuffer(b"".join(words), np.uint8)
        size, none = len(text), self.width - 1
        symbol = np.append(self.inner[text], none)
        symbol[ends - 1] = self.final[text[ends - 1]]
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = size
        before[0] = size
        before[ends[:-1]] = size
        rank = np.append(self.ranks(symbol[:-1], symbol[after[:-1]]), _NONE)
        index: dict[int, list[np.ndarray]] = {}
        _post(index, rank, np.arange(size), [])
        active = list(index)
        heapify(active)
        while active:
            now = heappop(active)
            lists = index.pop(now)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            at = at[rank[at] == now]
            if self.twins[now] and len(at) > 1:
                at = at[_every_other(after[at[:-1]] == at[1:])]
            right = after[at]
            beyond = after[right]
            symbol[at], symbol[right], rank[right] = self.made[now], none, _NONE
            after[at], before[beyond] = beyond, at
            beside = np.concatenate([at, before[at]])
            beside = beside[beside < size]
            rank[beside] = self.ranks(symbol[beside], symbol[after[beside]])
            _post(index, rank, beside, active)
        alive = symbol[:-1] != none
        return symbol[:-1][alive].astype(np.int32), np.cumsum(alive)[ends - 1]

    def chunks(self, text: str) -> list[str]:
        """Normalised text, split at white space."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.split() if text.isprintable() or not regex.search(r"[\x1c-\x1f]", text) else regex.split(r"\s+", text)


def _every_other(joined: np.ndarray) -> np.ndarray:
    """Of equal neighbours that overlap in a run, the first, third, fifth and so on."""
    place = np.arange(len(joined) + 1)
    start = np.maximum.accumulate(np.where(np.append(False, joined), 0, place))
    return (place - start) % 2 == 0


def _post(index: dict[int, list[np.ndarray]], rank: np.ndarray, at: np.ndarray, active: list[int]) -> None:
    """Add positions to the lists of their pairs; pairs without a list become active."""
    at = at[rank[at] != _NONE]
    at = at[np.argsort(rank[at], kind="stable")]
    ranks = rank[at]
    cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
    for start, stop in zip(cuts[:-1], cuts[1:]) if len(at) else ():
        pair = int(ranks[start])
        if pair not in index:
            index[pair] = []
            heappush(active, pair)
        index[pair].append(at[start:stop])


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def load(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file, sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(batches: Iterator[pa.RecordBatch], content: Broadcast) -> Iterator[pa.RecordBatch]:
    vocabulary, known = _vocabulary(content.value), {}
    special = {t: np.int32(i).tobytes() for t, i in vocabulary.added.items()}
    for batch in text_slices(batches):
        parts = [[p if p in special else vocabulary.chunks(p) for p in vocabulary.special.split(t)]
                 if any(s in t for s in special) else [vocabulary.chunks(t)] for t in texts_of(batch)]
        if len(known) > REMEMBERED:
            known = {}
        new = [*set().union(*(p for ps in parts for p in ps if isinstance(p, list))).difference(known)]
        if new:
            words = [[w.encode() for w in vocabulary.pattern.findall(c)] for c in new]
            ids, ends = vocabulary.encode_words([w for ws in words for w in ws] or [b"-"])
            stops = np.append(0, ends)[np.cumsum([len(ws) for ws in words])].tolist()
            known.update((c, ids[a:b].tobytes()) for c, a, b in zip(new, [0, *stops], stops))
        rows = [b"".join([special[p] if isinstance(p, str) else b"".join(map(known.__getitem__, p)) for p in ps])
                for ps in parts]
        offsets = np.append(0, np.cumsum([len(r) // 4 for r in rows])).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], content: Broadcast) -> Iterator[pa.RecordBatch]:
    tokens = _vocabulary(content.value).tokens
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [" ".join(map(tokens.__getitem__, ids)) for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, vocabulary: Broadcast, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and token ``ids`` of every document's whole text.

    Special tokens are added nowhere, but their strings in a text become their
    ids.  A null or empty text has no ids.  Repeated rows stay; other columns
    are ignored.
    """
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_encode, content=vocabulary), "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The rows of :func:`encode` with ``decoded``: their tokens joined by spaces, special ones included."""
    return encoded.mapInArrow(partial(_decode, content=vocabulary), "doc_id long, ids array<int>, decoded string")
