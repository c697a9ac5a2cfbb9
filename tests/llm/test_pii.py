"""Spans of personal data against plain regular expressions."""

import os
import random
import re

from cairn.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Made-up texts; no address, number or key in them is real.
SOME = ["a.b+c@mail.example.com", "x@y@z.de", "@a.b", "a@b.c@d.e.f", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "1.1.1.256.9",
        "4845168114407329", "4845-1681 1440 7329", "4845  1681144073", "12 34-56 78 90 12", "0" * 12, "+1 (017) 555-7713",
        "+49.30.1234567", "++123456789", "+1", "-", ".", " ", "@", "+", "7", "é", "٣", "%x@h-.o-"]


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    return sorted((m.start(), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0]))


def test_base_kinds_match_plain_patterns(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(SOME, k=rng.randint(1, 12))) for _ in range(6000)]
    texts += [" ".join(rng.choices(SOME, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += ["a" * 3000 + "@b.c", "1" * 50_000, "+" + "1 " * 9000]
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts += [r.text or "" for r in table.select("text").collect()]
    for text in texts:
        assert sorted(s for s in pii.find(text) if s[1] in pii.BASE) == _expected(text), text[:300]


def test_further_kinds():
    text = 'IBAN GB82 WEST 1234 5698 7654 32, token = "04dbebab91", https://joe:pw@host.example/x, account no: A-778812'
    found = {(k, text[a:b]) for a, k, b in pii.find(text)}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found and ("account", "04dbebab91") in found
    assert ("account", "A-778812") in found and not pii.find("the account is closed, tokens matter, see http://a.example/b")


def test_words_after_a_cue_are_no_account_numbers():
    # Sentences and identifiers are made up.
    for text in ("my account report2024 is due", "secret santa2024", "a token embedding_v2 here", "the token identity2024", "password is summer_2024x"):
        assert not pii.find(text)
    for text in ("account number 7788-1200", "token_id=ab12cd34", "secret: s4nta_2024", "Konto Nr. 00812345", "API_KEY='k3y-000111'", "account #778812"):
        assert [k for _, k, _ in pii.find(text)] == ["account"], text


def test_account_numbers_before_words_in_capitals():
    number = "GB82 WEST 1234 5698 7654 32"
    for text in (number, number.replace(" ", "")):
        for after in ("", " BIC", " BIC ABCDEF12 AND MORE", ", BIC", "."):
            assert (3, "iban", 3 + len(text)) in pii.find(f"to {text}{after}")
    assert not [s for s in pii.find("GB83 WEST 1234 5698 7654 32 BIC XGB82WEST12345698765432") if s[1] == "iban"]


def test_masking():
    assert pii.mask("write to joe@a.example or +1 (017) 555-7713!") == "write to [EMAIL] or [PHONE]!"
    assert pii.mask("") == "" and pii.mask("nothing here") == "nothing here"


def test_tables(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a@b.example", 0), (3, "a@b.example", 0), (None, "é 1.2.3.4", 0)]
    got = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in got) == [
        (0, [("ip", 2, 9)]), (1, []), (2, []), (3, [("email", 0, 11)]), (3, [("email", 0, 11)])]
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
