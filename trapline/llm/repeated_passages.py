"""Removing passages that repeat across documents, by sliding sentence spans.

Every run of ``SPAN`` consecutive sentences, or more if they are short, is hashed and
the hashes are compared over all documents.  The first occurrence, by document id and
place, stays; sentences covered by any later one are removed.

Long sentences count as several.  They are cut where their own words say so, not
after a number of words, so the cuts fall alike in every copy of a passage, whatever
comes before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import stored

SPAN = 3
#: The fewest words of a span.  Shorter runs of sentences are common without being copies.
SPAN_WORDS = 25
#: The fewest words of a part of a long sentence; the most are one less than twice as many.
LEAST_WORDS = 5
#: The words up to the one that ends the sentence or the line, with the white space after it.
SENTENCE = re.compile(r"\s*(?:\S*[^\s.!?][^\S\n]+(?=\S))*+\S+\s*|\s+")
WORD = re.compile(r"\s*\S+\s*")


def _parts(sentence: str) -> list[str]:
    """The sentence, cut between the word pairs with the smallest hashes that leave ``LEAST_WORDS`` on both sides."""
    words = sentence.lower().split()
    n = len(words)
    if n < 2 * LEAST_WORDS:
        return [sentence]
    keys = [crc32(w.encode()) for w in words]
    pairs = [0, *[(a * 0x9E3779B1 + b) & 0xFFFFFFFF for a, b in pairwise(keys)]]
    free = bytearray(b"\1") * (n + LEAST_WORDS)
    taken, cuts = bytes(2 * LEAST_WORDS - 1), [0, n]
    for i in sorted(range(LEAST_WORDS, n - LEAST_WORDS + 1), key=pairs.__getitem__):
        if free[i]:
            cuts.append(i)
            free[i - LEAST_WORDS + 1 : i + LEAST_WORDS] = taken
    cuts.sort()
    words = WORD.findall(sentence)
    return ["".join(words[a:b]) for a, b in pairwise(cuts)]


def pieces(text: str) -> list[str]:
    """The sentences of a text and the parts of its long ones, which together make up the text."""
    return [part for sentence in SENTENCE.findall(text) for part in _parts(sentence)]


def span_ends(found: list[str]) -> list[int]:
    """Where the span that starts at each sentence ends; the last sentences of a text may start none."""
    sizes = [len(s.split()) for s in found]
    ends, end, words = [], 0, 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and (end - start < SPAN or words < SPAN_WORDS):
            words += sizes[end]
            end += 1
        if end - start < SPAN or words < SPAN_WORDS:
            break
        ends.append(end)
        words -= size
    return ends


def span_hashes(text: str) -> list[int]:
    """The hash of the span that starts at each sentence; case and the white space between sentences do not matter."""
    found = [s.strip().lower() for s in pieces(text)]
    return [xxhash.xxh3_64_intdigest("\n".join(found[i:end])) - (1 << 63) for i, end in enumerate(span_ends(found))]


def _spans(docs: DataFrame) -> DataFrame:
    """``hash, doc, place`` for every span; ``doc`` puts documents in order and tells different texts of one id apart."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [span_hashes(t) for t in part["text"].to_pylist()]
                owner = pa.array([i for i, h in enumerate(found) for _ in h], pa.int32())
                yield pa.record_batch(
                    {
                        "hash": pa.array([x for h in found for x in h], pa.int64()),
                        "doc_id": part["doc_id"].take(owner),
                        "text_hash": part["text_hash"].take(owner),
                        "place": pa.array([i for h in found for i in range(len(h))], pa.int32()),
                    }
                )

    return docs.mapInArrow(spans, "hash long, doc_id long, text_hash long, place int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_sentences, n_removed`` for every row of ``docs`` (``doc_id, text``).

    ``text`` lacks the sentences covered by a span that occurred before, in this
    document or in one with a smaller id.  Null texts stay null, and texts
    too short for a span stay whole.  Equal rows are one document and
    come back alike; rows without an id stay as they are.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    known = rows.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    spans = stored(_spans(known), "sentence_spans")
    at = F.struct("doc_id", "text_hash", "place")
    several = spans.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    repeated = stored(spans.join(several, "hash"), "repeated_sentence_spans")
    later = repeated.join(repeated.groupBy("hash").agg(F.min(at).alias("first")), "hash").filter(at != F.col("first"))
    later = later.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                found = pieces(text or "")
                ends = span_ends(found) if places else []
                gone = {j for i in places or () for j in range(i, ends[i])}
                texts.append(text if not gone else "".join(s for i, s in enumerate(found) if i not in gone))
                sizes.append(len(found))
                removed.append(len(gone))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "n_sentences": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            )

    marked = rows.join(stored(later, "repeated_spans"), ["doc_id", "text_hash"], "left")
    return marked.select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, text string, n_sentences long, n_removed long")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document without the passages that an earlier one has."""
    return without_repeats(read(spark, tables_dir, "documents"))
