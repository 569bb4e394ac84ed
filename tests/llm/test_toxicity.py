"""Severity grades on held-out texts.  All texts are made up for the test."""

import random

import numpy as np

from trapline.llm import toxicity as t

DOCS, LABELS = "doc_id long, text string, toxic int, severity string", "doc_id long, toxic int, text string"


def documents(n, seed):
    """Every fourth text has insults in it, which are the only words that tell."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.randrange(20, 400))]
        if i % 4 == 0:
            for _ in range(rng.randrange(2, 8)):
                words.insert(rng.randrange(len(words)), rng.choice(["blorky", "Snarfling", "grumwit", "vexolump"]))
        rows.append((i, " ".join(words), None, "x"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    train, held = documents(1600, 1), documents(800, 2)
    labels = [(i, int(i % 4 == 0), "x") for i in range(1600)] + [(None, 1, "x"), (3, None, "x"), (99_999, 1, "x")]
    model = t.train(spark.createDataFrame(train, DOCS), spark.createDataFrame(labels, LABELS))
    assert (np.diff(model.thresholds) >= 0).all()
    odd = [(5000, None, 1, "x"), (5001, "", 1, "x"), (5002, "clean " * 200_000, 1, "x"), (None, "word1", 1, "x")]
    got = t.score(spark.createDataFrame(held + odd, DOCS), model).collect()
    assert len(got) == 804
    right = [r.toxic == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id < 5000]
    assert np.mean(right) > 0.97
    assert not any(r.toxic for r in got if r.doc_id is None or r.doc_id >= 5000)
    insults = {r.doc_id: sum(w in held[r.doc_id][1].lower() for w in ("blorky", "snarfling", "grumwit", "vexolump")) for r in got if r.doc_id in range(0, 800, 4)}
    mean = lambda k: np.mean([r.severity for r in got if insults.get(r.doc_id) == k])
    assert mean(1) < mean(4)


def test_toxic_documents_go(spark):
    docs = spark.createDataFrame(documents(800, 3) + [(900, None, 1, "x")], DOCS)
    kept = t.without_toxic(docs, spark.createDataFrame([(i, int(i % 4 == 0), "") for i in range(800)], LABELS))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 900 in ids and len(ids ^ {i for i in [*range(800), 900] if i % 4 or i == 900}) < 20


def test_nothing_to_learn_from(spark):
    docs, none = spark.createDataFrame([(1, "a b", 1, "x")], DOCS), spark.createDataFrame([], LABELS)
    assert t.without_toxic(docs, none).count() == 1
    assert t.without_toxic(spark.createDataFrame([], DOCS), none).count() == 0
