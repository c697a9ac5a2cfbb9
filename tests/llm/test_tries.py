"""The prefix trie against a plain dictionary of all beginnings."""

import hashlib
import random

from cairn.llm import tries

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def _expected(conversations):
    said = sorted((c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in conversations if c is not None)
    members = {}
    for c, turns in said:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        ends = [c for c, turns in said if turns == node]
        below = [rows[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        words = len(node[-1][1].encode().split()) if node else 0
        rows[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                      sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words,
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=str)


def _check(spark, conversations):
    df = spark.createDataFrame([(c, t, 1) for c, t in conversations], TURNS)
    assert sorted((tuple(r) for r in tries.prefix_trie(df).collect()), key=str) == _expected(conversations)


def test_nodes_match_plain_version(spark):
    # All turns are made up.
    rng = random.Random(4)
    some = [("user", "hello there"), ("user", ""), (None, "hello there"), ("assistant", "a b\x0bc"), ("assistant", None), ("userh", "ello")]
    made = [(i, rng.choices(some, k=rng.randint(0, 5))) for i in range(300)]
    copies = [(i, some[:4]) for i in range(1000, 2300)]
    _check(spark, [*made, *copies, (None, some), (5000, None), (-1, some[:1]), (3, some[:2]), (3, some[:2])])


def test_long_conversations(spark):
    long = [("user", f"turn {i}") for i in range(90)]
    changed = long[:70] + [("user", "else")] + long[71:]
    _check(spark, [(1, long), (2, changed), (3, long), (4, long[:40]), (5, long[:17]), (6, changed), (7, long[1:])])


def test_few_and_no_conversations(spark):
    _check(spark, [(7, [])])
    _check(spark, [(7, [("user", "x")])])
    _check(spark, [])
