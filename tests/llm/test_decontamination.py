"""Benchmark items found in documents against an exact search for every item in every document."""

import random
import re

from trapline.llm import decontamination as d

DOCS, ITEMS = "doc_id long, text string, size int, item string", "item_id long, text string, hash int"


def words_of(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def runs(words, n):
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_items_match_a_full_search(spark):
    rng = random.Random(2)
    sentence = lambda k: [rng.choice("alpha beta gamma delta river stone cloud paper".split()) + str(rng.randrange(30)) for _ in range(k)]
    items = [(i, sentence(rng.randrange(5, 70))) for i in range(40)]
    docs = []
    for i in range(120):
        words = sentence(rng.choice([0, 3, 200, 5000]))
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randrange(4)):  # from exact copies to passages that are changed too much
            passage[rng.randrange(len(passage))] = "changed"
        at = rng.randrange(len(words) + 1)
        docs.append((i, ", ".join(words[:at] + passage + words[at:]).upper(), 1, "x"))
    docs += [(500, None, 1, ""), (501, "", 1, ""), (None, docs[0][1], 1, ""), docs[1]]
    docs += [(501 + i, t, 1, "") for i, t in enumerate(["So, too few WORDS here!", "too few words", "Few words?", "one two three too few words here"], 1)]
    items = [(i, " ".join(w), 3) for i, w in items] + [(None, docs[0][1], 3)]
    items += [(90 + i, t, 3) for i, t in enumerate([None, "too few words here", "few words", "?", "few"])]
    want = {}
    for doc_id, text, *_ in docs:
        for item_id, item, _ in items:
            n = min(len(words_of(item)), 5)
            whole = runs(words_of(item), n) if n else set()
            both = len(runs(words_of(text), n) & whole)
            if None not in (doc_id, item_id) and both and both * 100 >= len(whole) * 75:
                want[doc_id, item_id] = (both, len(whole))
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = d.contained_items(docs, items).collect()
    assert len(want) > 60 and len(got) == len(want)
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_item) for r in got} == want
    kept = d.without_leaks(docs, items)
    assert kept.columns == docs.columns
    leaking = {doc_id for doc_id, _ in want}
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in docs.collect() if r.doc_id not in leaking)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert d.contained_items(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f", 1, "")], DOCS)
    assert d.without_leaks(one, items).count() == 1
