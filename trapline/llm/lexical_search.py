"""Ranked lexical search: the best documents for each of a set of questions, by NRA.

A first pass reads the texts once and keeps, for blocks of documents, how often
each term of the questions occurs.  Sums over the blocks give the corpus
statistics.  A second pass searches each block on its own: it reads the block's
postings of all terms by falling impact, in runs, and keeps a lower and an upper
score of every document for every question.  The part of a score that was not
read yet is at most one impact for each open term.  A document whose upper score
is below the tenth best lower score is out; reading ends when all that are left
have their final score, so ties are final too.  The best documents found so far
go on from block to block, and only they leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.llm.words import ALPHANUMERIC, distinct, in_parts, word_hashes
from trapline.session import stored

BEST = 10
#: Documents that are searched together; with the questions of a pack they fill one table of scores.
BLOCK = 2000
#: Questions, and their terms, that are searched together, about.
PACK_ITEMS, PACK_TERMS = 500, 200_000
#: Each run of postings goes down to this share of the impact where the one before ended.
STEP = 0.5
BLOCK_SCHEMA = "doc_ids binary, sizes binary, terms binary, docs binary, counts binary"


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's terms in turn, with repeats."""
    for _, hashes, begins in word_hashes(texts, ALPHANUMERIC):
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield hashes[a:b]


def _question_terms(questions: DataFrame) -> DataFrame:
    """``item_id, term`` for the distinct terms of each question."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [distinct(t) for t in _terms(batch["text"])]
            owner = np.repeat(np.arange(len(found)), [len(t) for t in found])
            terms = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(owner)), "term": pa.array(terms)})

    rows = questions.filter("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(split, "item_id long, term long").distinct()


def _blocks(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row for each block of documents: their ids and sizes, and term, document and count of every posting."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, BLOCK):
            sizes, keys, first = [], [], 0
            for _, hashes, begins in word_hashes(batch["text"], ALPHANUMERIC):
                sizes.append(np.diff(begins))
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                owner = np.repeat(np.arange(first, first + len(begins) - 1), np.diff(begins))
                keys.append(at[known] * BLOCK + owner[known])
                first += len(begins) - 1
            postings, counts = np.unique(np.concatenate([*keys, np.empty(0, np.int64)]), return_counts=True)
            columns = [batch["doc_id"].to_numpy(), np.concatenate([*sizes, np.empty(0, np.int64)]), postings // BLOCK, postings % BLOCK, counts]
            kinds = ["<i8", "<i8", "<i4", "<i4", "<i4"]
            yield pa.record_batch([pa.array([c.astype(k).tobytes()], pa.binary()) for c, k in zip(columns, kinds)], BLOCK_SCHEMA.replace(" binary", "").split(", "))

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(count, BLOCK_SCHEMA), "posting_blocks")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [np.frombuffer(v.as_buffer(), k) for v, k in zip(row, ("<i8", "<i8", "<i4", "<i4", "<i4"))]


def _statistics(blocks: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """The documents with terms, all their terms, and the number of documents with each term of the questions."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for _, sizes, terms, _, _ in _arrays(batches):
            total[:n_terms] += np.bincount(terms, minlength=n_terms)
            total[n_terms:] += np.count_nonzero(sizes), sizes.sum()
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(at), "n": pa.array(total[at])})

    total = np.zeros(n_terms + 2, np.int64)
    for at, n in blocks.mapInArrow(add_up, "at long, n long").groupBy("at").agg(F.sum("n")).toLocalIterator():
        total[at] = n
    return int(total[n_terms]), int(total[n_terms + 1]), total[:n_terms]


@dataclass
class Questions:
    """The questions of one pack: their ids, and for each term its weight and the questions that have it."""

    ids: np.ndarray
    weights: np.ndarray
    begins: np.ndarray  # term t is in the questions owners[begins[t]:begins[t + 1]]
    owners: np.ndarray
    n_docs: int
    n_terms: int


def _impacts(q: Questions, sizes: np.ndarray, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What each posting adds to a score, in whole numbers."""
    length = 10 + (90 * sizes * q.n_docs) // max(q.n_terms, 1)
    counts = counts.astype(np.int64)
    return q.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[docs]))


def _search(q: Questions, block: list[np.ndarray], best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``question, document, score`` of those in the block that can be among the best; ``best`` has each question's tenth score so far."""
    doc_ids, sizes, terms, docs, counts = block
    impacts = _impacts(q, sizes, terms, docs, counts)
    order = np.argsort(-impacts, kind="stable")[: np.count_nonzero(impacts)]
    terms, docs, impacts = terms[order], docs[order], impacts[order]
    n_docs, n_items = len(doc_ids), len(q.ids)
    term_of = np.repeat(np.arange(len(q.weights)), np.diff(q.begins))
    n_terms = np.bincount(q.owners, minlength=n_items)[:, None]
    lower = np.zeros((n_items, n_docs), np.int64)
    seen = np.zeros((n_items, n_docs), np.int64)
    possible = np.ones((n_items, n_docs), bool)
    left = np.bincount(terms, minlength=len(q.weights))
    at = 0
    while at < len(order):
        end = int(np.searchsorted(-impacts, -impacts[at] * STEP, "right"))
        times = np.diff(q.begins)[terms[at:end]]
        posting = np.repeat(np.arange(at, end), times)
        nth = np.arange(len(posting)) - np.repeat(np.cumsum(times) - times, times)
        items = q.owners[q.begins[terms[posting]] + nth]
        wanted = possible[items, docs[posting]]
        posting, items = posting[wanted], items[wanted]
        cells = items * n_docs + docs[posting]
        # Scores stay far below 2**53, so sums of doubles are exact.
        lower += np.bincount(cells, impacts[posting], n_items * n_docs).astype(np.int64).reshape(n_items, n_docs)
        seen += np.bincount(cells, minlength=n_items * n_docs).reshape(n_items, n_docs)
        left -= np.bincount(terms[at:end], minlength=len(left))
        at = end
        if at < len(order):
            # Each term that was not read to its end and not met in the document adds at most the next impact.
            unread = np.bincount(q.owners[left[term_of] > 0], minlength=n_items)[:, None]
            upper = lower + impacts[at] * np.minimum(unread, n_terms - seen)
            tenth = np.partition(lower, -BEST, 1)[:, -BEST] if n_docs >= BEST else 0
            possible &= upper >= np.maximum(np.maximum(best, tenth), 1)[:, None]
            if (lower == upper)[possible].all():
                break
    items, found = np.nonzero(possible & (lower >= np.maximum(best, 1)[:, None]))
    return items, doc_ids[found], lower[items, found]


def _first(items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``BEST`` rows of each question, by falling score and rising document."""
    order = np.lexsort([docs, -scores, items])
    items, docs, scores = items[order], docs[order], scores[order]
    keep = np.ones(len(items), bool)
    keep[BEST:] = items[BEST:] != items[:-BEST]
    return items[keep], docs[keep], scores[keep]


def _pack(terms: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary of a pack, its questions, and the questions of each term."""
    table = terms.toArrow()
    ids, owner = np.unique(table["item_id"].to_numpy(), return_inverse=True)
    vocabulary, term = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    order = np.argsort(term, kind="stable")
    return vocabulary, ids, owner[order], np.searchsorted(term[order], np.arange(len(vocabulary) + 1))


def _best_of_pack(docs: DataFrame, terms: DataFrame) -> DataFrame:
    vocabulary, ids, owners, begins = _pack(terms)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    blocks = _blocks(docs, vocabulary)
    n_docs, n_terms, df = _statistics(blocks, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(Questions(ids, weights, begins, owners, n_docs, n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = np.zeros(len(q.ids), np.int64)
        kept = (np.empty(0, np.int64),) * 3
        for block in _arrays(batches):
            kept = _first(*(np.concatenate(pair) for pair in zip(kept, _search(q, block, best))))
            full = np.bincount(kept[0], minlength=len(best)) == BEST
            last = np.searchsorted(kept[0], np.arange(len(best)), "right") - 1
            best[full] = kept[2][last[full]]
        yield pa.record_batch({"item_id": pa.array(q.ids[kept[0]]), "doc_id": pa.array(kept[1]), "score": pa.array(kept[2])})

    return blocks.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``BEST`` documents with the highest scores for each question.

    ``docs`` has ``doc_id, text`` and ``questions`` has ``item_id, text``.  Terms are
    runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  Rare
    terms weigh more, repeated ones gain less and less, and long documents count
    less.  Documents with equal scores are ranked by ``doc_id``; those that share no
    term with a question are not listed.  Null texts have no terms, and rows without
    an id are left out.  The rows of one ``item_id`` are one question; repeated rows of
    ``docs`` are documents of their own.
    """
    terms = stored(_question_terms(questions), "question_terms")
    n_items, n_terms = terms.agg(F.count_distinct("item_id"), F.count(F.lit(1))).first()
    packs = max(1, -(-n_items // PACK_ITEMS), -(-n_terms // PACK_TERMS))
    found = [_best_of_pack(docs, terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(packs)) == k)) for k in range(packs)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents that match each benchmark item best."""
    return best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
