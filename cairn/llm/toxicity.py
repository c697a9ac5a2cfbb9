"""Toxicity scores by FTRL-proximal logistic regression.

Features are hashed words, word pairs and skip-grams (two words with one
between them), and the first letters of words, so that inflected forms of a
word support each other.  Every coordinate has its own learning rate, and the
L1 term keeps all weights at zero but those with repeated evidence: the model
is a short list of buckets and weights, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cairn.llm.arrow import text_slices, texts_of, with_made

#: Letters and digits stay, other ASCII characters part words.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Learning:
    """How the model is fitted."""

    #: Labelled documents to learn from, the first by a hash of their id.
    max_rows: int = 16_000
    #: The features share 2 ** bits buckets.
    bits: int = 20
    passes: int = 3
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    #: Letters (bytes) of a word's beginning.
    beginning: int = 5


def features(texts: list[str], how: Learning) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features, and the text that each belongs to."""
    split = [t.lower().encode().translate(_LETTERS).split() for t in texts]
    doc = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
    words = [w for ws in split for w in ws]
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    begin = np.fromiter((crc32(w[:how.beginning]) for w in words), np.uint64, len(words))
    kinds = [(word, doc), (begin + np.uint64(1 << 33), doc)]
    for gap in (1, 2):
        same = doc[:-gap] == doc[gap:]
        kinds.append(((word[:-gap] * np.uint64(0x9E3779B1 + 2 * gap) + word[gap:])[same], doc[gap:][same]))
    mixed = np.concatenate([k for k, _ in kinds]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - how.bits)).astype(np.int64), np.concatenate([d for _, d in kinds])


class Regression:
    """FTRL-proximal state; the last coordinate is the bias, which has no L1 term."""

    def __init__(self, how: Learning) -> None:
        self.how = how
        self.z, self.n = np.zeros(2**how.bits + 1), np.zeros(2**how.bits + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, how = self.z[at], self.how
        l1 = np.where(at == len(self.z) - 1, 0.0, how.l1)
        rate = (how.beta + np.sqrt(self.n[at])) / how.alpha + how.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a document with the distinct features ``at``."""
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        before = self.n[at]
        self.n[at] = before + slope**2
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / self.how.alpha * w


def _fit(batches: Iterator[pa.RecordBatch], how: Learning) -> Iterator[pa.RecordBatch]:
    seen: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
    for batch in text_slices(batches):
        found, doc = features(texts_of(batch), how)
        pairs = np.unique(doc << how.bits | found)
        bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) << how.bits)
        seen.append(((pairs & 2**how.bits - 1).astype(np.int32), bounds, batch.column(2).to_pylist()))
    model = Regression(how)
    for _ in range(how.passes):
        for found, bounds, labels in seen:
            for start, stop, label in zip(bounds[:-1], bounds[1:], labels):
                model.learn(np.append(found[start:stop], 2**how.bits), label)
    weights = model.weights(np.arange(len(model.z)))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["bucket", "weight"])


def _scores(texts: list[str], model: Broadcast, how: Learning) -> pa.Array:
    weights = np.zeros(2**how.bits + 1)
    buckets, values = model.value
    weights[buckets] = values
    found, doc = features(texts, how)
    told = weights[found] != 0
    pairs = np.unique(doc[told] << how.bits | found[told])
    sums = np.bincount(pairs >> how.bits, weights[pairs & 2**how.bits - 1], len(texts)) + weights[-1]
    return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))


def fit(docs: DataFrame, labels: DataFrame, how: Learning = Learning()) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights learned from (doc_id, text) and (doc_id, toxic).

    Rows without an id or label are left out, and of several labels of a
    document the highest counts.  At most ``how.max_rows`` documents are used,
    so their ids are small enough to broadcast and one task can learn from them.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .select("doc_id", "toxic", F.xxhash64("doc_id").alias("place")).orderBy("place").limit(how.max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic", "place").repartition(1).sortWithinPartitions("place", "text"))
    found = rows.mapInArrow(partial(_fit, how=how), "bucket long, weight double").toPandas()
    return found["bucket"].to_numpy(), found["weight"].to_numpy()


def with_score(docs: DataFrame, labels: DataFrame, name: str = "score", how: Learning = Learning(),
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns and the toxicity, between 0 and 1, of every document's whole text.

    Empty and null texts get the score of a text without any known feature;
    without labels all scores are 0.5.  Repeated rows stay, and each counts when
    the model is fitted.  A column that is already called ``name`` is replaced.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fit(plain, labels, how))
    return with_made(docs, text, name, DoubleType(), partial(_scores, model=model, how=how))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: the third with remainder 1 of the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
