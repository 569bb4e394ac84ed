"""Mixing sources to target weights by repeating and dropping whole documents.

The words of each source are summed, its target gives a repetition rate, and
every document is taken ``floor(rate)`` times plus once more with the
probability of the fraction.  That draw comes from a hash of the document's id
and a seed, so a rerun makes the same mix.  Each source uses the one of a few
seeds that brings it closest to its target, as one long document can weigh much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.operators.ranking import rank_within
from trapline.session import stored

#: Weights of the sources in code-point order, repeated for more sources.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MOST_REPEATS = 3
SEEDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, seed`` from ``doc_id, source, size`` rows.

    The targets share the total size by weight.  A target stops at
    ``MOST_REPEATS`` times its source's size, and what that leaves over is shared
    among the others until no target is above its limit.
    """
    sums = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    ranked = rank_within(sums, [], [F.col("source").asc_nulls_last()])
    weight = F.array(*map(F.lit, WEIGHTS))[((F.col("rank") - 1) % len(WEIGHTS)).cast("int")]
    limit = F.col("source_size") * MOST_REPEATS
    sources = stored(ranked.select("source", "source_size", weight.alias("weight"), limit.alias("limit")), "source_weights")
    level, stopped = 0.0, -1  # words for each unit of weight; how many sources are at their limit
    while True:
        full = F.col("limit") <= F.col("weight") * level
        total, fixed, free, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n == stopped or not free:
            break
        level, stopped = ((total or 0) - (fixed or 0)) / free, n
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(float(level)))
    sources = stored(sources.select("source", "source_size", target.alias("target")), "source_targets")
    misses = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.lit(k))) - F.col("target")).alias("by"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    seeds = _with_targets(sizes, sources).groupBy("source", "source_size", "target").agg(F.least(*misses)["seed"].alias("seed"))
    return stored(seeds, "source_seeds")


def _copies(seed: Column) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _with_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join by source, where null is a source like any other."""
    targets = targets.withColumnRenamed("source", "_source")
    return docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``taken`` is the number of words that the mix takes from the row, repeats
    counted.  Null and empty texts have size 0.  Rows that repeat a ``doc_id``
    are drawn alike.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    return _with_targets(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("seed"))).alias("taken")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mix uses every stored document."""
    return mix_sizes(read(spark, tables_dir, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    repeated = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    repeated = _with_targets(repeated, source_targets(sizes))
    return repeated.select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("seed")).cast("int")))).select("row.*")
