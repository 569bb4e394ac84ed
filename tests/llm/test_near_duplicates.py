"""Groups of near duplicates against a comparison of all pairs of shingle sets."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.groups import components
from trapline.llm import near_duplicates as n

SCHEMA = "doc_id long, text string, n int, component string, set_key string"


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def expected(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    linked = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    groups = components(sets, linked)
    return {i: (len(s), groups[i]) for i, s in sets.items()}


def documents():
    rng = random.Random(4)
    shared = [f"w{rng.randrange(60)}" for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(8)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(words[rng.randrange(4) :]))
    # All of these share a long passage; their own parts decide whether they are similar.
    texts += [" ".join(shared + [f"y{i}_{j}" for j in range(rng.randrange(1, 14))]) for i in range(90)]
    texts += ["One two\tTHREE", "one  two three", "ÄÖ a b c", "äö a b c", "a b c d e", "", " \n", None, "x", "X", " ".join(f"long{i}" for i in range(30_000))]
    return [(i * 3 + 1, t, 1, "x", "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize("long_list", [1000, 8])
def test_groups_match_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(n, "LONG_LIST", long_list)
    monkeypatch.setattr(n, "BLOCK_SETS", 30)
    rows = documents()
    got = n.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(i, t, i, "c", None) for i, t in enumerate(["a b c d e f", "a b c d e f", "A b c d e f", "other", None, None, ""])]
    kept = n.one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n", "component", "set_key"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]


def test_no_documents(spark):
    assert n.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
