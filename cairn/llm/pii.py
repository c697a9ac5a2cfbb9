"""Personal data found by expanding anchors.

An Aho-Corasick automaton runs over a text once and stops at anchors: at-signs,
plus signs, digits, schemes (``://``) and words that announce an identifier.
From each anchor a small parser reads to both sides as far as its kind of data
can reach, and checks what it has read.

====== ======================================================================
email  local part, at-sign, host with a dot
ip     four numbers up to 255
card   12 to 19 digits, single spaces or dashes between them, Luhn checksum
phone  plus sign and 9 to 15 digits with spaces, brackets, dots or dashes
iban   country, two check digits and up to 30 characters, checksum 97
account an identifier of 6 characters or more, a digit in it, after a word such
       as "account" or "token" and ``:``, ``=``, ``#``, "no", "number", "id" or
       "key"; without one of these the next word is no identifier
url    a web address that names a user before its host
====== ======================================================================

The first four kinds are read from left to right without overlaps in a kind;
a candidate that fails its check is passed over as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cairn.llm.arrow import text_slices, texts_of, with_made

KINDS = ("email", "ip", "card", "phone", "iban", "account", "url")
BASE = KINDS[:4]

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_IDENTIFIER = re.compile(
    r"""(?:[ _-]?(?:number|no|nr|id|key)(?![A-Za-z0-9])\.?[ ]?(?:[:=#]|is)?|[ ]?[:=#])[ ]?["']?([A-Za-z0-9_-]{6,})""", re.I)
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
_USER_URL = re.compile(r"://[^\s/@\"'<>]+@[^\s\"'<>]+")
_CUES = ("account", "iban", "passport", "password", "token", "secret", "api_key", "ssn", "konto", "compte", "cuenta")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Automaton whose values are the kind of an anchor and its length."""
    found = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "url"), *((d, "number") for d in "0123456789")):
        found.add_word(sign, (kind, len(sign)))
    for cue in _CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, ("cue", len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban(code: str) -> bool:
    code = code.replace(" ", "")
    return len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _iban_end(text: str, start: int) -> int | None:
    """End of the account number at ``start``; words in capitals may follow it."""
    found = _IBAN.match(text, start)
    while found:
        end = found.end()
        if _iban(text[start:end]):
            return end
        shorter = text.rfind(" ", start, end)
        found = _IBAN.match(text, start, shorter) if shorter > start else None
    return None


def _run_start(text: str, low: int, end: int) -> int:
    """Start of the run of local-part characters that ends at ``end``, not before ``low``."""
    reach = 64
    while True:
        start = max(low, end - reach)
        run = len(text[start:end]) - len(text[start:end].rstrip(_LOCAL_CHARS))
        if run < end - start or start == low:
            return end - run
        reach *= 4


def find(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data, by start and then in the order of KINDS."""
    spans, past = [], dict.fromkeys((*KINDS, "number"), 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, kind, end))

    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if kind == "number":
            if at >= past["card"]:
                card = _CARD.match(text, at)
                past["card"] = card.end()
                digits = re.sub("[ -]", "", card[0]) if card.end() - at >= 12 else ""
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    add("card", at, card.end())
            if at >= past["ip"]:
                ip = _IP.match(text, at)
                past["ip"] = ip.end() if ip else _DIGITS.match(text, at).end()
                if ip and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in ip[0].split(".")):
                    add("ip", at, ip.end())
            if at >= 2 and at >= past["iban"] and text[at - 2:at].isupper():
                end = None if text[max(0, at - 3):at - 2].isalnum() else _iban_end(text, at - 2)
                if end:
                    past["iban"] = end
                    add("iban", at - 2, end)
        elif kind == "email":
            start = _run_start(text, past["email"], at)
            host = _HOST.match(text, at + 1) if start < at else None
            if host:
                past["email"] = host.end()
                add("email", start, host.end())
        elif kind == "phone":
            phone = _PHONE.match(text, at)
            if phone and 9 <= sum(c in "0123456789" for c in phone[0]) <= 15:
                add("phone", at, phone.end())
        elif kind == "cue":
            told = _IDENTIFIER.match(text, last + 1)
            if told and told.start(1) > last + 1 and any(c in "0123456789" for c in told[1]):
                add("account", *told.span(1))
        elif kind == "url":
            url, scheme = _USER_URL.match(text, at), _SCHEME.search(text, max(0, at - 20), at)
            if url and scheme:
                add("url", scheme.start(), url.end())
    return sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_slices(batches):
        rows = [[{"kind": k, "start": a, "end": b} for a, k, b in find(t)] for t in texts_of(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points, end exclusive) of every document.

    Spans of different kinds can overlap.  Null and empty texts have none.
    Repeated rows stay; other columns are ignored.
    """
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_spans, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"))


def mask(text: str) -> str:
    """A text with its personal data replaced by the kind in brackets; overlapping spans count as one."""
    parts, past, reach = [], 0, 0
    for start, kind, end in find(text):
        if start >= reach:
            parts += [text[past:start], f"[{kind.upper()}]"]
        reach = past = max(reach, end)
    return "".join(parts) + text[past:]


def _masked(texts: list[str]) -> pa.Array:
    return pa.array(map(mask, texts), pa.string())


def with_masked(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """All columns and the masked text; null becomes empty.  A column that is already called ``name`` is replaced."""
    return with_made(docs, text, name, StringType(), _masked)
