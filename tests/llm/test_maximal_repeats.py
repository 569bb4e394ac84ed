"""Repeated byte strings against a search for every string.  The texts are made up for the test."""

import random

import numpy as np
import pytest

from trapline.llm import maximal_repeats as m

SCHEMA = "doc_id long, text string, key int, places int"


def brute(rows):
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    first = {}
    for doc, data in texts:
        for i in range(len(data) - 49) if doc is not None else ():
            first[data[i : i + 50]] = min(doc, first.get(data[i : i + 50], doc))
    out = []
    for doc, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49) if doc is not None else ():
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, kept, len(data), int(gone.sum()), int(np.count_nonzero(gone[:-1] & ~gone[1:]))))
    return out


def documents():
    rng = random.Random(2)
    words = lambda n: " ".join(f"{rng.choice('abcdeé')}{rng.randrange(300)}" for _ in range(n))
    passages = [words(rng.choice([8, 12, 13, 14, 15, 60])) for _ in range(25)]
    texts = ["".join(rng.choice([words(rng.randrange(20)), rng.choice(passages)]) + rng.choice([" ", "\n", ""]) for _ in range(rng.randrange(9))) for _ in range(150)]
    texts += [texts[i].replace("a1", "x1") for i in range(40)] + texts[:10]
    texts += ["ab" * 200, "ab" * 90 + "c", "\0" * 70, "\0" * 50 + "a", "é" * 25, "é" * 24 + "x", None, "", "short"]
    texts.append(" ".join(passages) * 3)
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, 1, 1) for i, t in zip(ids, texts)]
    return [*rows, rows[0], (ids[1], texts[2], 1, 1), (None, texts[3], 1, 1), (None, None, 1, 1)]


@pytest.mark.parametrize("together", [50_000, 3])
def test_what_is_removed(spark, monkeypatch, together):
    monkeypatch.setattr(m, "TOGETHER", together)
    rows = documents()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200" if together == 3 else "10000")
    got = m.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=key) == sorted(brute(rows), key=key)


def test_maximal_repeats_of_a_small_suffix_array():
    pieces = m.pa.array([b"x" + b"a" * 55, b"y" + b"a" * 55 + b"z", b"z" * 60], m.pa.binary())
    piece, place, length = m._repeats(np.zeros(3, np.uint64), pieces, np.array([1, 2, 3]))
    assert (1, 1, 55) in set(zip(piece.tolist(), place.tolist(), length.tolist())) and set(piece.tolist()) == {1}


def test_no_documents(spark):
    assert m.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
