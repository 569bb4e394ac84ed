"""Personal data against plain regular expressions.  All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from trapline.llm import personal_data as p

SCHEMA = "doc_id long, text string, kind string, start int, passes int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def base_spans(text):
    found = [(m.start(), i, m.end(), k) for i, (k, x) in enumerate(PATTERNS.items()) for m in re.finditer(x, text or "") if confirmed(k, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def documents():
    rng = random.Random(6)
    odd = [
        None, "", "@", "a@b", "a@b.c@d.e.f x@y..z", "é😀 x.y@z-1.org.", "1.2.3.4.5.6.7.8.9", "999.1.1.1 01.002.3.255", "4111 1111-1111 1111", "4111111111111112",
        "+49 (30) 123-456.78", "+1", "++12345678901", "1" * 5000, "a.b" * 3000 + "@c.de", "call 555-123-4567 or joe (at) example (dot) com",
    ]
    mixed = ["".join(rng.choice(["1", "4", "25", ".", ".", "@", "+", " ", "-", "a", "é", "(", "\n", "4111111111111111", "me@x.io", "10.0.0.1"]) for _ in range(60)) for _ in range(300)]
    return [(i, t, "x", 1, 2) for i, t in enumerate(odd + mixed)]


def test_base_spans_match_the_patterns(spark):
    rows = documents() + [(None, "a@b.cd", "x", 1, 2), documents()[20]]
    got = p.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in documents()}
    for r in got:
        want = base_spans(texts[r.doc_id]) if r.doc_id is not None else []
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (texts.get(r.doc_id), want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        assert set(want) <= set(r.spans.split(",")) or not want


def test_trees_judge_loose_candidates(spark):
    """Trained where the text says what a candidate is, they tell apart those of which it says nothing."""
    rng = random.Random(8)
    number = lambda: [f"{rng.randrange(200, 999)}", f"{rng.randrange(200, 999)}", f"{rng.randrange(1000, 9999)}"]
    name = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9)))
    forms = {
        ("phone", True): lambda: "({}) {}-{}".format(*number()),
        ("phone", False): lambda: "{}.{}.{}".format(*number()),
        ("email", True): lambda: f"{name()} (at) {name()} (dot) com",
        ("email", False): lambda: f"{name()} (at) {name()}. {name().title()}",
    }
    said = {("phone", True): "call", ("phone", False): "order", ("email", True): "mail", ("email", False): "will"}
    rows, silent = [], {}
    for i in range(800):
        key = list(forms)[i % 4]
        if i >= 600:
            silent[i] = key
        rows.append((i, f"xyz {'abc' if i in silent else said[key]} {forms[key]()} and more", "x", 1, 2))
    got = {r.doc_id: r.spans for r in p.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key in forms:
        right = [(f"{key[0]}:8:" in got[i]) == key[1] for i in silent if silent[i] == key]
        assert sum(right) >= 0.9 * len(right), (key, sum(right))


def test_one_outcome_adds_nothing(spark):
    texts = [f"call 555-{i}-4567 or write joe (at) example (dot) com" for i in range(100, 200)] + ["order +1 and me@x.io 999.1.1.1"] * 9
    got = p.personal_data(spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.spans for r in got if r.doc_id < 100} == {""}


def test_no_documents(spark):
    assert p.personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_labelled_candidate_is_learned_from(spark):
    found = spark.range(25_000).selectExpr(
        "id as doc_id", "'ip' as kind", "true as base", "0 as start", "concat('1.2.3.', id) as value", "' ' as before", "' ' as after", "id < 256 as passes"
    )
    assert p.labelled(found).count() == 25_000
