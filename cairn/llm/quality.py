"""Repetition coverage: how much of a text stands in repeated n-grams and lines.

Words get 64-bit hashes, and rolling hashes of several n-gram lengths are made
from them in numpy for many documents at once.  An n-gram whose hash occurs
more than once in a document covers its words; the characters covered, as a
share of all characters in words, decide whether a text is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow import text_slices, texts_of

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Rules:
    """Limits beyond which a text isn't kept."""

    min_words: int = 20
    #: Words of a repeated window, and their largest share in percent.
    window: int = 8
    max_window_percent: int = 30
    #: By n-gram length: largest share of characters in repeated n-grams.  A short text may repeat one line.
    max_covered: dict[int, float] = field(default_factory=lambda: {5: 0.20, 6: 0.18, 7: 0.17, 8: 0.16, 9: 0.15, 10: 0.14})
    #: Largest share of characters in lines that repeat an earlier one.
    max_line_chars: float = 0.20


def _covered(rolled: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in n-grams found twice or more in their document: all of them, and those outside a first occurrence."""
    starts = np.flatnonzero(doc[:len(rolled)] == doc[n - 1:])
    keys = (rolled[starts] ^ (doc[starts].astype(np.uint64) * _BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = order[1:][same]
    every = np.union1d(later, order[:-1][same])
    return _words_from(starts[every], n, len(doc)), _words_from(starts[later], n, len(doc))


def _words_from(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)[:size + 1]
    return np.cumsum(edges[:size]) > 0


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    if len(lines) == len(set(lines)):
        return 0, 0
    again = [(x, n - 1) for x, n in Counter(lines).items() if n > 1]
    return sum(n for _, n in again), sum(n * len(b"".join(x.split()).decode()) for x, n in again)


def _measure(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [t.encode() for t in texts_of(batch)]
        split = [t.split() for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = [w for ws in split for w in ws]
        doc = np.repeat(np.arange(len(texts)), counts)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        chars = np.diff(np.append(0, np.cumsum(raw & 0xC0 != 0x80))[ends], prepend=0)
        symbols = np.diff(np.append(0, np.cumsum(_SYMBOL[raw]))[ends], prepend=0)

        def total(x: np.ndarray) -> np.ndarray:
            return np.bincount(doc, x, len(texts)).astype(np.int64)

        word_chars = total(chars)
        share = lambda x: x / np.maximum(word_chars, 1)
        rolled = hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        repeated, fine = np.zeros(len(texts), np.int64), np.ones(len(texts), bool)
        shares = {}
        for n in range(2, max(rules.window, *rules.max_covered) + 1):
            rolled = rolled[:-1] * _BASE + hashes[n - 1:]
            if n == rules.window or n in rules.max_covered:
                every, later = _covered(rolled, doc, n)
                if n == rules.window:
                    repeated = total(every)
                if n in rules.max_covered:
                    shares[n] = share(total(chars * later))
                    fine &= shares[n] <= rules.max_covered[n]
        lines = np.array([_repeated_lines(t) for t in texts], np.int64).reshape(-1, 2)
        fine &= share(lines[:, 1]) <= rules.max_line_chars
        failed = (counts < rules.min_words) | (100 * repeated > rules.max_window_percent * counts)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_words": counts, "word_chars": word_chars, "n_symbols": total(symbols),
            "n_dup_lines": lines[:, 0], "n_repeat_words": repeated, "base_failed": failed, "kept": fine & ~failed,
            "line_share": share(lines[:, 1]), "ngram_shares": [[*map(float, s)] for s in zip(*shares.values())]})


def repetition_coverage(docs: DataFrame, rules: Rules = Rules(), doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Counts, shares and verdict for every document's whole text.

    n_repeat_words counts words in windows that the text holds twice or more.
    ``line_share`` and ``ngram_shares`` (in the order of
    ``rules.max_covered``) are the characters in repeats of earlier lines and
    n-grams; ``kept`` is false if ``base_failed`` or if one of them is over its
    limit.  A null or empty text has no words and isn't kept.  Repeated rows
    stay; other columns are ignored.
    """
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        partial(_measure, rules=rules),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, line_share double, ngram_shares array<double>")
