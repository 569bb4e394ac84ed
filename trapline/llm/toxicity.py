"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered.  One weight for each word is shared by all grades, and
ordered thresholds cut the weighted sum: P(grade >= k) = sigmoid(score -
threshold k).  The expected severity is the sum of those probabilities.

The features are the distinct words of a text.  The model is trained on a
bounded sample of labelled documents, and a lasso penalty leaves only words that
tell grades apart, so long clean texts do not add up to a high score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.llm.words import ALPHANUMERIC, distinct, in_parts, mix, word_hashes

#: Labelled documents to train on at most, and the fewest of them that a word must occur in.
TRAINING_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 5
#: Beginnings of words, in bytes, that count as features beside the whole words: compounds share them.
HEADS = (8,)
PENALTY = 5e-4
STEPS = 300


@dataclass(frozen=True)
class SeverityModel:
    """``words`` are the sorted hashes of the words with a weight; ``thresholds`` rise from grade 1 on.

    A text is toxic if its probability of any grade above 0 reaches ``toxic_from``.
    """

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    toxic_from: float = 0.5

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text (rows) and each grade k from 1 (columns)."""
        scores = np.zeros(len(texts))
        for first, hashes, begins in word_hashes(texts, ALPHANUMERIC, HEADS):
            at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
            known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
            owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[known]
            pairs = distinct(owner * len(self.words) + at[known])
            if len(pairs):
                np.add.at(scores, first + pairs // len(self.words), self.weights[pairs % len(self.words)])
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _word_sets(texts: pa.Array) -> list[np.ndarray]:
    return [distinct(h[a:b]) for _, h, begins in word_hashes(texts, ALPHANUMERIC, HEADS) for a, b in zip(begins[:-1], begins[1:])]


def _index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all sets, in how many sets each is, and the set and the word of every entry.

    Sets are looked up one by one, which takes far less memory than sorting all entries with their places.
    """
    words, documents = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    column = np.empty(len(owner), np.int32)
    at = 0
    for s in sets:
        column[at : at + len(s)] = np.searchsorted(words, s)
        at += len(s)
    return words, documents, owner, column


def _without_copies(sets: list[np.ndarray]) -> list[int]:
    """The first of each group of word sets that agree in half of eight MinHash values of their rarer words."""
    words, documents = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
    common = words[documents > max(LEAST_DOCUMENTS, len(sets) // 20)]
    first_with: dict[tuple[int, int], int] = {}
    firsts = []
    for i, s in enumerate(sets):
        rare = s[~np.isin(s, common, assume_unique=True)]
        keys = [(j, int(mix(rare ^ np.uint64(j)).min(initial=np.uint64(2**64 - 1)))) for j in range(8)]
        before = Counter(first_with[k] for k in keys if k in first_with)
        if not before or before.most_common(1)[0][1] < 4:
            firsts.append(i)
        for k in keys:
            first_with.setdefault(k, i)
    return firsts


def severity_grades(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grade texts, given as word sets, of which only is known whether they are toxic: 0 if not, else 1 or 2.

    Grade 2 goes to toxic texts with more telling words than the median one has.
    A word is telling if toxic texts have it far more often than their number
    would explain.
    """
    toxic = np.asarray(toxic, bool)
    _, documents, owner, column = _index(sets)
    share = toxic.mean() if len(toxic) else 0.0
    hits = np.bincount(column[toxic[owner]], minlength=len(documents))
    telling = (documents >= LEAST_DOCUMENTS) & (hits > documents * share + 5 * np.sqrt(documents * share * (1 - share)))
    count = np.bincount(owner[telling[column]], minlength=len(sets))
    usual = np.median(count[toxic & (count > 0)]) if (toxic & (count > 0)).any() else 0
    return toxic.astype(np.int64) + (toxic & (count > usual))


def _descend(owner: np.ndarray, column: np.ndarray, above: np.ndarray, words: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights from 0 up and thresholds by proximal gradient steps with momentum."""
    n, levels = above.shape
    share = np.clip(above.mean(0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(words), np.log((1 - share) / share)
    ahead, momentum = weights, 1.0
    # The curvature along a word is at most a quarter of the lengths of its texts, for each threshold.
    lengths = np.bincount(owner, minlength=n).astype(float)
    step = 4.0 * n / levels / np.maximum(np.bincount(column, lengths[owner], minlength=words), 1)
    for _ in range(STEPS if words else 0):
        error = _sigmoid(np.bincount(owner, ahead[column], minlength=n)[:, None] - thresholds) - above
        slope = np.bincount(column, error.sum(1)[owner], minlength=words) / n
        moved = np.maximum(ahead - step * (slope + penalty), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
        thresholds = np.maximum.accumulate(thresholds + 2 * error.mean(0))
    return weights, thresholds


def fit(sets: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Fit to the word sets of texts and their grades 0, 1, ...

    Copies and near copies of a text count once, or a single mislabelled text
    that was copied often would make its words look toxic.
    """
    firsts = _without_copies(sets)
    sets, grades = [sets[i] for i in firsts], np.asarray(grades, np.int64)[firsts]
    above = (grades[:, None] >= np.arange(1, max(grades.max(initial=0), 1) + 1)).astype(float)
    if not len(sets):
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(1, 30.0))
    words, documents, owner, column = _index(sets)
    # Words that are in many texts or in very few say nothing about a single one, and a weight
    # above 0 needs more toxic texts than chance gives.
    kept = (documents >= LEAST_DOCUMENTS) & (documents <= max(LEAST_DOCUMENTS, len(sets) // 5))
    kept &= np.bincount(column[above[owner, 0] > 0], minlength=len(words)) > 1.5 * documents * above[:, 0].mean()
    for penalty in (PENALTY, PENALTY / 20):  # the first fit selects words, the second one weighs them
        use = kept[column]
        words, column, owner = words[kept], (np.cumsum(kept) - 1)[column[use]], owner[use]
        weights, thresholds = _descend(owner, column, above, len(words), penalty)
        kept = weights > 0
    chance = _sigmoid(np.bincount(owner, weights[column], minlength=len(sets)) - thresholds[0])
    return SeverityModel(words[kept], weights[kept], thresholds, _best_cut(chance, above[:, 0]))


def _best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The probability from which on texts are best called toxic, by the F1 score."""
    order = np.argsort(-chance, kind="stable")
    chance, hits = chance[order], np.cumsum(toxic[order])
    last = np.append(chance[1:] < chance[:-1], True)  # equal probabilities are not cut apart
    f1 = np.where(last, 2 * hits / (np.arange(1, len(hits) + 1) + max(toxic.sum(), 1)), -1)
    return float(chance[np.argmax(f1)]) if toxic.any() else 1.0


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train on ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    Labels without an id or a toxic flag are left out.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS)
    # At most TRAINING_DOCUMENTS rows of two small values.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = rows.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "toxic", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = _word_sets(batch["text"])
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            words = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
            yield batch.drop_columns("text").append_column("words", pa.ListArray.from_arrays(ends, words))

    # Only hashes of distinct words leave the executors.
    table = rows.mapInArrow(hashed, "doc_id long, text_hash long, toxic boolean, words array<long>").toArrow()
    sets = []
    for lists in table["words"].chunks:
        words, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        sets += [words[a:b] for a, b in zip(ends[:-1], ends[1:])]
    order = np.lexsort((table["text_hash"].to_numpy(), table["doc_id"].to_numpy()))
    sets = [sets[i] for i in order]
    return fit(sets, severity_grades(sets, table["toxic"].to_numpy()[order]))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, p_toxic, toxic`` for every row of ``docs``; null and empty texts
    count as texts without any telling word."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probabilities(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "severity": p.sum(1), "p_toxic": p[:, 0], "toxic": p[:, 0] >= model.toxic_from}
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scored, "doc_id long, severity double, p_toxic double, toxic boolean")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of every stored document."""
    docs = read(spark, tables_dir, "documents")
    return score(docs, train(docs, read(spark, tables_dir, "labels")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, judged by a model trained on ``labels`` and the same rows."""
    model, columns = train(docs, labels), docs.columns
    at = columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            toxic = model.probabilities(batch.column(at).cast(pa.string()))[:, 0] >= model.toxic_from
            yield batch.filter(pa.array(~toxic))

    return docs.mapInArrow(clean, docs.schema)
