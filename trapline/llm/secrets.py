"""Scanning documents for secrets, with a random forest that removes false positives.

Every long run of letters and digits is a candidate, and so is every value that the
text assigns to a name such as ``password``.  The forest judges it by its length, by how often its characters change kind, by how much of it is made of
ordinary words, by where the document comes from and by the words around it.  It is
trained from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A telling name and the value it gets: in quotes, or up to white space, a tag or the next name.
ASSIGNED = re.compile(
    r"""(?:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key)["']?\s*[:=]+>?\s*"""
    r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?((?:(?![&,;]["']?[\w-]+["']?[:=]|</?[a-z])\S)+))""",
    re.I,
)
#: Marks after a value without quotes that belong to the text around it.
CLOSING = "\"',;.)]}>"
#: The fewest documents that a word needs to be in the dictionary, and the buckets of paths and neighbours.
LEAST_DOCUMENTS = 5
PATHS = NEIGHBOURS = 8
AROUND = 60
TRAINING_FINDINGS = 20_000
SECRET_PROBABILITY = 0.5


def dictionary(docs: DataFrame) -> DataFrame:
    """``word``: the words of 4 to 32 letters that at least ``LEAST_DOCUMENTS`` documents have."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.filter(F.length("word").between(4, 32)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= LEAST_DOCUMENTS).select("word")


def features(value: str, source: str | None, before: str, after: str) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "m" for c in value]
    near = [0.0] * NEIGHBOURS
    for word in re.findall(r"\w+", before.lower())[-3:] + re.findall(r"\w+", after.lower())[:3]:
        near[crc32(word.encode()) % NEIGHBOURS] += 1
    path = [0.0] * PATHS
    path[crc32((source or "").encode()) % PATHS] = 1
    return [
        float(len(value)),
        sum(a != b for a, b in pairwise(kinds)) / len(value),
        *(kinds.count(k) / len(value) for k in "dulm"),
        len(set(value)) / len(value),
        *path,
        *near,
    ]


def candidates(text: str) -> list[tuple[int, int, int | None]]:
    """``start, end, name`` of every candidate in order; ``name`` is where the name begins that the text assigns it to."""
    found = []
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(CLOSING))
        if end > start:
            found.append((start, end, m.start()))
    taken, at = list(found), 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((m.start(), m.end(), None))
    return sorted(found, key=lambda c: c[0])


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, assigned, runs, features`` for every candidate in ``docs`` (``doc_id, text, source``).

    ``runs`` are its runs of letters, which may be words.  ``assigned`` says whether the text gives it to a name such as ``token``.  That
    name is no feature, so the forest has to find other marks of a secret.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, source in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "source"))):
                for start, end, name in candidates(text or ""):
                    before = text[max(0, start - AROUND) : start if name is None else name]
                    value = text[start:end]
                    runs = re.findall(r"[a-z]{4,}", value.lower())
                    rows.append((doc_id, start, end, name is not None, runs, features(value, source, before, text[end : end + AROUND])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    names = ["doc_id", "start", "end", "assigned", "runs", "features"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.float64())]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"))
    return rows.mapInArrow(found, "doc_id long, start long, end long, assigned boolean, runs array<string>, features array<double>")


def with_dictionary_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with one feature more: how much of each candidate is made of ``words``."""
    found = stored(found.withColumn("id", F.monotonically_increasing_id()), "secret_candidates")
    known = found.select("id", F.explode("runs").alias("word")).join(words, "word").groupBy("id").agg(F.sum(F.length("word")).alias("letters"))
    coverage = F.coalesce("letters", F.lit(0)) / (F.col("end") - F.col("start"))
    return found.join(known, "id", "left").withColumn("features", F.array_append("features", coverage)).drop("id", "runs", "letters")


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, end, probability, secret`` for every candidate in ``docs``.

    ``labelled`` holds earlier findings as ``doc_id, start, end, secret``.  Without
    it, those that ``docs`` assign to a telling name are taken for secrets and the
    others for harmless.  If all labels agree, every candidate gets that label.
    Null and empty texts have no candidates.
    """
    rows = stored(with_dictionary_coverage(findings(docs), dictionary(docs)), "secret_features")
    known = rows.withColumn("label", F.col("assigned").cast("double"))
    if labelled is not None:
        known = rows.join(labelled.select("doc_id", "start", "end", F.col("secret").cast("double").alias("label")), ["doc_id", "start", "end"])
    sample = known.filter(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id", "start"), "start").limit(TRAINING_FINDINGS)
    sample = stored(sample.select("label", array_to_vector("features").alias("features")), "secret_labels")
    labels = [r.label for r in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        judged = rows.withColumn("probability", F.lit(labels[0] if labels else 0.0))
    else:
        model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(sample)
        judged = model.transform(rows.withColumn("features", array_to_vector("features")))
        judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "end", "probability", (F.col("probability") >= SECRET_PROBABILITY).alias("secret"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets and the harmless look-alikes in all stored documents."""
    return scan(read(spark, tables_dir, "documents"))
