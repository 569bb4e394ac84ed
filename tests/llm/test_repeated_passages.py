"""Passages that repeat across documents.  The sentences are made up for the test."""

import random

from trapline.llm import repeated_passages as r

SCHEMA = "doc_id long, text string, hash int, place string, places int"


def sentences(rng, n):
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(4, 14))).capitalize() + rng.choice(".!?") for _ in range(n)]


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(8)
    passage = sentences(rng, 9)
    endless = " ".join(f"v{i}" for i in range(60))  # more than 50 words without any full stop
    own = [(sentences(rng, 6), sentences(rng, 5)) for _ in range(40)]
    texts = [" ".join([*a, *(passage if i % 2 else []), *b]) + (f"\n{endless}\n" if i % 5 == 0 else "") for i, (a, b) in enumerate(own)]
    odd = [(100, None, 1, "", 1), (101, "", 1, "", 1), (102, "Short one.", 1, "", 1), (103, "Short one.", 1, "", 1), (None, texts[1], 1, "", 1)]
    rows = [(i, t, 1, "", 1) for i, t in enumerate(texts)] + odd
    got = {x.doc_id: x for x in r.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, (a, b) in enumerate(own):
        assert all(s in got[i].text for s in a + b), i
        assert (" ".join(passage) in got[i].text) == (i == 1)
        assert i == 1 or not any(s in got[i].text for s in passage)
        assert i == 0 or endless not in got[i].text
    assert endless in got[0].text and got[1].n_removed == 0 and got[3].n_removed >= 9
    assert [got[i].text for i in (100, 101, 102, 103, None)] == [t for _, t, *_ in odd]


def test_copies_that_start_within_a_long_sentence_go(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passages = [words(80) for _ in range(20)]
    own = [(words(20 + i), words(30)) for i in range(40)]
    rows = [(i, f"{a} {passages[i % 20]} {b}", 1, "", 1) for i, (a, b) in enumerate(own)]
    got = {x.doc_id: x.text for x in r.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (a, b) in enumerate(own):
        assert i >= 20 or got[i] == rows[i][1]
        assert a in got[i] and b in got[i]
        assert i < 20 or len(got[i].split()) < len((a + " " + b).split()) + 40, i


def test_short_common_sentences_stay(spark):
    rng = random.Random(5)
    texts = [" ".join([*sentences(rng, 4), "Yes. No. Maybe. I do not know. See you later.", *sentences(rng, 4)]) for _ in range(20)]
    got = r.without_repeats(spark.createDataFrame([(i, t, 1, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {x.doc_id: x.text for x in got} == dict(enumerate(texts))


def removed_by_hand(texts):
    """The sentences that stay, by comparing every span with all earlier ones."""
    seen, out = set(), []
    for text in texts:
        found = r.pieces(text)
        keys = [" ".join("\n".join(s.strip().lower() for s in found[i:end]).split(" ")) for i, end in enumerate(r.span_ends(found))]
        gone = set()
        for i, key in enumerate(keys):
            if key in seen:
                gone |= set(range(i, r.span_ends(found)[i]))
            seen.add(key)
        out.append("".join(s for i, s in enumerate(found) if i not in gone))
    return out


def test_same_as_comparing_all_spans(spark):
    rng = random.Random(6)
    pool = sentences(rng, 40)
    texts = []
    for _ in range(60):
        at = rng.randrange(30)
        texts.append(" ".join([*sentences(rng, rng.randrange(3)), *pool[at : at + rng.randrange(12)], *sentences(rng, 2)]))
    got = r.without_repeats(spark.createDataFrame([(i, t, 1, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [x.text for x in sorted(got)] == removed_by_hand(texts)


def test_pieces_make_up_the_text():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", " ", ".", "!", "\n", "é", "\t", "word "]) for _ in range(200))
        assert "".join(r.SENTENCE.findall(text)) == text
        assert "".join(r.pieces(text)) == text


def test_no_documents(spark):
    assert r.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
