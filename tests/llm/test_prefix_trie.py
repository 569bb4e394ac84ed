"""The trie of conversation beginnings against plain Python.  The conversations are made up for the test."""

import hashlib
import random
import re

from trapline.llm import prefix_trie as p

SCHEMA = "conv_id long, turn int, role string, text string, n_convs int, depth string"


def brute(rows, turnless=()):
    talks = {c: [] for c in turnless} | {r[0]: [] for r in rows if r[0] is not None}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    nodes = {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            nodes.setdefault(tuple(talks[conv][:d]), []).append(conv)
    children = {n: [m for m in nodes if m and m[:-1] == n] for n in nodes}
    out = set()

    def below(node):
        leaves, saved = int(not children[node]), 0
        if node:
            saved = (len(nodes[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        ends = ",".join(str(c) for c in nodes[node] if len(talks[c]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        out.add((nodes[node][0], len(node), parent, len(nodes[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if nodes:
        below(())
    return out


def conversations(seed, n):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            common = turn < 2 and rng.random() < 0.8
            text = rng.choice(["Hello there", "", None, "a  b\tc"]) if common else f"own {conv if rng.random() < 0.7 else conv % 7} {turn}"
            rows.append((conv * 3, turn if turn or rng.random() < 0.7 else None, rng.choice(["user", None]) if common else "user", text, 1, "x"))
    rng.shuffle(rows)
    return rows


def check(spark, rows, turnless=()):
    more = spark.createDataFrame([(c,) for c in turnless], "conv_id long") if turnless else None
    got = p.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), more).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == brute(rows, turnless)


def test_nodes_equal_those_of_plain_python(spark):
    rows = conversations(4, 120)
    copies = [(1000 + i, t, "user", f"the same {t}", 1, "x") for i in range(40) for t in range(4)]
    check(spark, [*rows, *copies, (None, 0, "user", "nobody", 1, "x")], turnless=[7, 0, 5000])


def test_a_long_conversation_and_repeated_rows(spark):
    long = [(c, t, "user", f"turn {t}", 1, "x") for c in (5, 9) for t in range(400 + c)]
    check(spark, [*long, (1, 3, "user", "again", 1, "x"), (1, 3, "user", "again", 1, "x"), (2, 3, "user", "again", 1, "x")])


def test_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(p, "screen", lambda df, values, expected: p_screen(df, values, 0))
    check(spark, conversations(6, 60))


def p_screen(df, values, expected):
    """A sketch that holds every value to be repeated."""
    from trapline.llm.screening import SLICE, Screen

    return Screen(1, SLICE, p.np.full(SLICE // 8, 255, p.np.uint8))


def test_small_tables(spark):
    check(spark, [])
    check(spark, [(3, 0, "user", "alone", 1, "x")])
    check(spark, [(3, None, None, None, 1, None)], turnless=[4])
