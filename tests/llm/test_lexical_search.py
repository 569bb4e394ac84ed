"""Ranked search against scores of every document in plain Python.  The texts are made up for the test."""

import math
import random
import re

import pytest

from trapline.llm import lexical_search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, questions):
    found = {d: terms(t) for d, t, *_ in docs}
    n_docs, total = sum(map(bool, found.values())), sum(map(len, found.values()))
    asked = {}
    for item, text, *_ in questions:
        asked.setdefault(item, set()).update(terms(text))
    df = {t: sum(t in set(f) for f in found.values()) for t in set().union(*asked.values())}
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc, has in found.items():
            m = 10 + (90 * len(has) * n_docs) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * has.count(t) // (1000 * has.count(t) + 8 * m)) for t in wanted
            )
            scores.append((-score, doc))
        rows += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:10]) if score < 0]
    return set(rows)


@pytest.mark.parametrize("block, pack", [(2000, 500), (7, 3)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, block, pack):
    monkeypatch.setattr(s, "BLOCK", block)
    monkeypatch.setattr(s, "PACK_ITEMS", pack)
    rng = random.Random(5)
    word = lambda: rng.choice(["The", "the", "of", "Élan", "x9", *(f"w{int(rng.paretovariate(0.6))}" for _ in range(6))])
    text = lambda n: " ".join(word() + rng.choice(["", ".", ",", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200])), 1, 1) for i in range(300)]
    docs += [(1000 + i, docs[3][1], 1, 1) for i in range(30)]  # many ties
    docs += [(2000, None, 1, 1), (2001, "", 1, 1), (2002, " .,", 1, 1)]
    questions = [(i, text(20), 1) for i in range(8)] + [(8, None, 1), (9, "nowhere", 1), (3, "w1 the", 1), (10, docs[3][1], 1)]
    got = s.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score int, item_id int").repartition(3),
        spark.createDataFrame(questions, "item_id long, text string, doc_id int"),
    ).collect()
    assert {tuple(r) for r in got} == brute(docs, questions)
    assert len(got) == len(set(got))


def test_empty_tables(spark):
    none, one = [], [(1, "a word")]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string")
    for docs, questions in ((none, one), (one, none), (none, none)):
        assert s.best_documents(frame(docs, "doc_id"), frame(questions, "item_id")).collect() == []
