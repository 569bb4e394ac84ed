"""Linked vectors against all pairs, over several blocks, with unusable vectors and many copies."""

import numpy as np
import pytest

from trapline.llm import embedding_duplicates as e

SCHEMA = "vec_id long, embedding array<float>, label int, a string"


def brute(rows, cosine):
    ok = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    want = {r[0]: (0, r[0], True) for r in rows}
    linked = {
        r[0]: [s[0] for s in ok if s[0] != r[0] and s[2] == r[2] and len(s[1]) == len(r[1])
               and np.dot(r[1], s[1]) / np.linalg.norm(r[1]) / np.linalg.norm(s[1]) >= cosine]
        for r in ok
    }
    seen = set()
    for start in sorted(linked):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            for other in linked[todo.pop()]:
                if other not in group:
                    group.add(other)
                    todo.append(other)
        seen |= group
        want.update({i: (len(linked[i]), start, i == start) for i in group})
    return want


def test_blocks_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(e, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    vectors = [np.float32(centres[i % 30] + rng.normal(size=8) * 0.12).tolist() for i in range(240)]
    rows = [(i, v, i % 2, "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7], 1, "x") for i in range(90)]
    rows += [(2000, None, 0, ""), (2001, [], 0, ""), (2002, [0.0] * 8, 0, ""), (2003, [float("nan")] + [1.0] * 7, 0, "")]
    rows += [(2004, [None] + [1.0] * 7, 0, ""), (2005, vectors[7], None, ""), (2006, [1.0, 2.0], 0, ""), (2007, [2.0, 4.0], 0, "")]
    got = e.embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows, 0.98)
    assert sum(w[0] for w in want.values()) > 8000
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 2, "x")]])
def test_nothing_to_link(spark, rows):
    got = e.embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(r[0], 0, r[0], True) for r in rows]


def test_rows_do_not_go_through_the_driver(spark, capsys):
    rows = [(i, [1.0, i / 100], 0, "x") for i in range(20)]
    e.embedding_groups(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
