"""Token files: ids equal to the tokenizer's, and an exact way back from the compressed form."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trapline.llm import token_files as t

SCHEMA = "doc_id long, text string, part int, start long"
#: Texts made up to meet unusual characters, special tokens and endings.
ODD = [
    None, "", " \n\t", "İstanbul ΣΑΣ ſ K é ﬁ", "áb x̸ ≠", "it's ''s 'salut O'RE don't 'LL", "日本語 テスト 123 ١٢٣",
    "\x1c a\x1fb c d\x85e\x00f", "Straße ÀÉ ŉ ŀ ×÷ ªº µ", "<s> x<|endoftext|>y <|ENDOFTEXT|> </s>", "😀👍🏽 x\tz\r\n", "-" * 3000, "ab" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], t.TOKENIZER)


def test_documents_come_back(spark, tokenizer, monkeypatch, tmp_path):
    monkeypatch.setattr(t, "SHARD_TOKENS", 3000)
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["The", "river", "runs,", "and", "42", "naïve"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = [(i * 7, text, 1, 2) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    path = str(tmp_path / "tokens")
    t.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, tokenizer)
    encoder, want, start = Tokenizer.from_file(tokenizer), [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    got = t.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == want
    assert sum(r.n_symbols for r in got) < start  # shards of a few thousand ids have few frequent pairs


@pytest.mark.parametrize("symbols", [3, 40])
def test_grammar_expands_to_the_same_ids(symbols):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, symbols, 20_000)
    ids[5000:9000] = 2  # a long run of one id
    left, rules = t.repair(ids, 100)
    lengths = t.rule_lengths(rules, 100)
    assert len(rules) and len(left) < len(ids)
    pairs = np.stack([left[:-1], left[1:]])
    pairs = pairs[:, (pairs != t.END_ID).all(0)]
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < t.LEAST_COUNT
    assert np.array_equal(t.expand(left, rules, lengths, 100), ids)
    # Any part of the sequence can be decoded by itself.
    some = t.expand(left[50:90], rules, lengths, 100)
    before = int(t._sizes(left[:50], lengths, 100).sum())
    assert np.array_equal(some, ids[before : before + len(some)])


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b", 1, 1), (5, "x", 1, 1), (5, "x", 1, 1), (2, None, 1, 1)]
    got = t.tokenized(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in got) == [(0, None, 3), (3, 2, 1), (4, 5, 2), (6, 5, 2)]
    assert t.tokenized(spark.createDataFrame([], SCHEMA)).collect() == []
