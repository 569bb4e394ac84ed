"""Finding benchmark items inside training documents, however long the documents are.

A size-partitioned MinHash containment search.  A sketch of a long document
forgets a short passage, so only the items are sketched: an item's MinHash
signature holds its smallest shingle hashes, and every shingle of a document is
looked up in it.  Items are partitioned by size, doubling from one partition to
the next, and each partition turns the containment threshold into a signature
length: a document that holds 75 % of an item misses at most a quarter of its
shingles, so one hash more than that quarter always hits.  Documents too small
to hold an item of a partition are not candidates for it.

Candidates are verified by the exact share of the item's shingles they contain.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import stored

WORDS = 5
PERCENT = 75
#: What separates words; case, punctuation and layout do not tell passages apart.
SEPARATORS = r"[^\p{L}\p{N}]+"


def _with_shingles(texts: DataFrame, short: tuple[int, ...] = ()) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of all its runs of ``WORDS`` words and of the ``short`` numbers of words.

    A text of fewer words is one run, one without words has null.  ``size`` counts the runs of ``WORDS`` words.
    """
    words = F.array_remove(F.split(F.lower(F.col("text").cast("string")), SEPARATORS), "")

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(n)]))

    texts = texts.withColumn("words", words).withColumn("size", F.greatest(F.size("words") - WORDS + 1, F.lit(1)))
    every = F.concat(*map(runs, (WORDS, *short))) if short else runs(WORDS)
    return texts.withColumn("shingles", F.when(F.size("words") > 0, every)).drop("text", "words")


def _missing(size: Column, percent: int) -> Column:
    """How many shingles of an item of ``size`` a document may lack."""
    return size - F.ceil(size * percent / 100)


def item_signatures(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``hash, item_id, least``: the MinHash signature of each item (``item_id, shingles``).

    ``least`` is the number of shingles that a document needs to hold an item of
    this size partition.
    """
    size = F.size("shingles")
    bits = F.length(F.bin(size))  # the partition: sizes from 2**(bits - 1) to 2**bits - 1
    smallest, largest = F.pow(F.lit(2), bits - 1), F.pow(F.lit(2), bits) - 1
    signature = F.slice(F.array_sort("shingles"), 1, (_missing(largest, percent) + 1).cast("int"))
    return items.select(F.explode(signature).alias("hash"), "item_id", F.ceil(smallest * percent / 100).alias("least"))


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, n_shared, n_item, containment`` for every item that a document contains.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An item of
    fewer than five words is contained where all its words stand in a row.  Rows
    without an id or words are never found; of repeated ids the highest containment
    counts.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    benchmark = benchmark.select("item_id", "text").filter(F.col("item_id").isNotNull())
    n_words = F.size(F.array_remove(F.split(F.col("text").cast("string"), SEPARATORS), ""))
    short = tuple(sorted(r.n for r in benchmark.select(n_words.alias("n")).filter(F.col("n").between(1, WORDS - 1)).distinct().collect()))
    items = _with_shingles(benchmark)
    items = items.filter(F.col("shingles").isNotNull()).withColumn("shingles", F.array_distinct("shingles")).drop("size")
    items = stored(items, "benchmark_items")
    signatures = stored(item_signatures(items, percent), "benchmark_signatures")
    # An outer explode, as for a plain one Spark would compute the shingles twice, to filter on them first.
    looked_up = _with_shingles(docs, short).select("doc_id", "size", F.explode_outer("shingles").alias("hash"))
    # Spark broadcasts the stored signatures if they are small enough, and shuffles both sides if not.
    candidates = looked_up.join(signatures, "hash").filter(F.col("size") >= F.col("least"))
    candidates = stored(candidates.select("doc_id", "item_id").distinct(), "benchmark_candidates")
    found = _with_shingles(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"), short)
    shared = F.size(F.array_intersect("shingles", "item")).cast("long")
    size = F.size("item").cast("long")
    return (
        found.join(candidates, "doc_id")
        .join(items.withColumnRenamed("shingles", "item"), "item_id")
        .select("doc_id", "item_id", shared.alias("n_shared"), size.alias("n_item"))
        .filter(F.col("n_shared") * 100 >= F.col("n_item") * percent)
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("containment", "n_shared", "n_item")).alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.n_item", "best.containment")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stored documents contain."""
    return contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaks = stored(contained_items(docs, benchmark).select("doc_id").distinct(), "leaking_documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
