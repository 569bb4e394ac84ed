"""Targets, repeats and draws of the source mix."""

import random
from collections import Counter

from trapline.llm import mixing as m

SCHEMA = "doc_id long, text string, source string, target string, seed int, size int"


def targets(sizes):
    """Shares by weight; what is above three times a source's size goes to the others."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        want = {s: 3 * sizes[s] if s in full else left * weights[s] / free for s in sizes}
        above = {s for s in sizes if want[s] > 3 * sizes[s]}
        if not above:
            return want
        full |= above


def documents():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        source = rng.choice(["web"] * 12 + ["books", "code", "Zeta", "été", None])
        rows.append((i, " ".join(["word"] * rng.randrange(1, 40)), source, "t", 1, 2))
    return rows + [(9000, None, "web", "t", 1, 2), (9001, "", "empty", "t", 1, 2), (9002, "a\tb c\x0bd", "tiny", "t", 1, 2)]


def test_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = m.mix_sizes(docs).collect()
    source = {r[0]: r[2] for r in documents()}
    size, taken = Counter(), Counter()
    for r in got:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert len(got) == 3003 and size["tiny"] == 3 and size["empty"] == 0
    want = targets(dict(size))
    for r in got:
        assert r.source_size == size[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * max(r.target, 1)
    for s in want:
        assert abs(taken[s] - want[s]) <= max(0.03 * want[s], 40), s
    assert sorted(map(tuple, m.mix_sizes(docs.repartition(7)).collect())) == sorted(map(tuple, got))
    mixed = m.mixed(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in got)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert m.mix_sizes(docs).collect() == [] and m.mixed(docs).collect() == []
