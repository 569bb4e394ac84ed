"""The secret scan on held-out findings.  All secrets are random strings made for the test."""

import random
import string

from trapline.llm import secrets as s

SCHEMA = "doc_id long, text string, source string, start int, secret string, label int"


def documents(n):
    rng = random.Random(5)
    rows, real = [], {}
    for i in range(n):
        before = " ".join(rng.choice(["please", "check", "release", "version", "deploy"]) for _ in range(12))
        if i % 3:
            value = "-".join(rng.choice(["release", "version", "deploy", "check"]) for _ in range(4)) + str(rng.randrange(10, 99))
        else:
            value = "A1" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(30))
        rows.append((i, f"{before} {value} end", "web", 1, "x", 2))
        real[i] = (len(before) + 1, len(before) + 1 + len(value), i % 3 == 0)
    return rows, real


def test_held_out_findings(spark):
    rows, real = documents(600)
    odd = [(1000, None, None, 1, "x", 2), (1001, "", None, 1, "x", 2), (1002, "a" * 100_000, "web", 1, "x", 2)]
    labelled = spark.createDataFrame([(i, *real[i]) for i in range(300)], "doc_id long, start long, end long, secret boolean")
    got = {r.doc_id: r for r in s.scan(spark.createDataFrame(rows + odd, SCHEMA), labelled).collect()}
    assert set(got) == set(real)
    assert all((got[i].start, got[i].end) == real[i][:2] for i in real)
    assert sum(got[i].secret == real[i][2] for i in range(300, 600)) > 290


def test_assigned_values_of_any_form_are_candidates():
    """The passwords and keys are made up for the test."""
    values = {
        'password = "Tr0ub4dor&3" here': "Tr0ub4dor&3",
        "passwd: correct-horse!": "correct-horse!",
        "api_key='onlyLettersInThisKey'": "onlyLettersInThisKey",
        '{"secret":"two words","user":"x"}': "two words",
        "?token=ab&user=x": "ab",
        "(token: A1b2C3d4E5f6G7h8J9==).": "A1b2C3d4E5f6G7h8J9==",
        "see A1b2C3d4E5f6G7h8J9 there": "A1b2C3d4E5f6G7h8J9",
    }
    for text, value in values.items():
        assert [text[a:b] for a, b, _ in s.candidates(text)] == [value], text


def test_without_labels_or_documents(spark):
    rows, _ = documents(6)
    assert {r.secret for r in s.scan(spark.createDataFrame(rows, SCHEMA)).collect()} == {False}
    assert s.scan(spark.createDataFrame([], SCHEMA)).collect() == []


def test_dictionary_coverage(spark):
    """Words count if five documents have them; repeated words and rows count each time."""
    texts = ["deploy release"] * 5 + ["seldom word"] * 2 + ["deploy-release-seldom-deploy-1"] * 2 + ["0123456789abcde-0123456789"]
    docs = spark.createDataFrame([(i // 2, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = s.with_dictionary_coverage(s.findings(docs), s.dictionary(docs)).collect()
    assert sorted(r.features[-1] for r in got) == [0, 19 / 30, 19 / 30]
