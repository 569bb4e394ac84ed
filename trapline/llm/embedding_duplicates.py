"""Near-duplicate embeddings: an epsilon grid order join.

Vectors of length 1 whose cosine is at least ``COSINE`` lie at most ``epsilon``
apart.  They are turned to their leading principal dimensions and sorted by the
cells of a grid with that side, so near vectors are near in the sequence.  The
sequence is cut into blocks.  Two blocks are compared only if their cells can hold
vectors within ``epsilon`` of each other, and within a task the intervals of two
blocks are halved again and again, skipping the halves that are provably apart.

Equal vectors with one label are one class, so a vector that is stored very often
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.operators.components import connected_components
from trapline.operators.ranking import rank_within
from trapline.session import stored

COSINE = 0.98
#: Principal dimensions that make up the grid, vectors in a block, and in an interval that is compared at once.
GRID_DIMENSIONS = 4
BLOCK_VECTORS = 1000
LEAF_VECTORS = 64


def _unit(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, and those as rows of length 1; all must have the same size."""
    rows = [np.asarray(v, float) if v is not None and None not in v else np.empty(0) for v in vectors.to_pylist()]
    lengths = np.array([np.linalg.norm(v / np.abs(v).max()) if len(v) and np.isfinite(v).all() and v.any() else 0.0 for v in rows])
    usable = np.flatnonzero(lengths > 0)
    scaled = [rows[i] / np.abs(rows[i]).max() / lengths[i] for i in usable]
    return usable, np.array(scaled) if scaled else np.empty((0, 0))


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal directions of all vectors; only sums of ``size`` squared numbers reach the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            v = np.stack(batch["unit"].to_numpy(zero_copy_only=False))
            total += np.vstack([v.T @ v, v.sum(0)])
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select("unit").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) * size)
    for r in rows:
        total[r.place] = r.value
    total, n = total.reshape(size + 1, size), max(vectors.count(), 1)
    mean = total[-1] / n
    return np.linalg.eigh(total[:-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :GRID_DIMENSIONS]


def _join_intervals(a: np.ndarray, b: np.ndarray, ga: np.ndarray, gb: np.ndarray, same: bool, epsilon: float, cosine: float, found: list) -> None:
    """Add the index pairs of linked rows of two intervals, given with their grid coordinates."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        if j <= i or m <= k or (same and k + (m - k) <= i):
            continue
        gap = np.maximum(ga[i:j].min(0) - gb[k:m].max(0), gb[k:m].min(0) - ga[i:j].max(0))
        if (np.maximum(gap, 0) ** 2).sum() > epsilon**2:
            continue
        if j - i <= LEAF_VECTORS and m - k <= LEAF_VECTORS:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
            x, y = x + i, y + k
            keep = x < y if same else np.ones(len(x), bool)
            found.append((x[keep], y[keep]))
        elif j - i >= m - k:
            half = (i + j) // 2
            stack += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            stack += [(i, j, k, half), (i, j, half, m)]


def linked_vectors(classes: DataFrame, size: int, cosine: float = COSINE) -> DataFrame:
    """``a, b`` for all pairs of ``classes`` (``vec, label, unit``) with the same label that reach the cosine."""
    # A little more than the true distance, against rounding.
    axes, epsilon = _axes(classes, size), float(np.sqrt(max(2 - 2 * cosine, 0))) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.stack(batch["unit"].to_numpy(zero_copy_only=False)) @ axes
            yield pa.record_batch(
                {"vec": batch["vec"], "label": batch["label"], "grid": pa.array(grid.tolist()), "cell": pa.array(np.floor(grid / epsilon).astype(int).tolist())}
            )

    placed = classes.mapInArrow(cells, "vec long, label long, grid array<double>, cell array<long>")
    ranked = rank_within(placed, ["label"], [F.col("cell"), F.col("vec")])
    blocks = stored(ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_VECTORS)).drop("rank", "cell"), "vector_blocks")
    dimensions = range(axes.shape[1])
    low = [F.min(F.col("grid")[i]) for i in dimensions]
    high = [F.max(F.col("grid")[i]) for i in dimensions]
    boxes = blocks.groupBy("label", "block").agg(F.array(*low).alias("low"), F.array(*high).alias("high"))
    x, y = boxes.alias("x"), boxes.alias("y")
    near = [F.col("x.low")[i] - F.col("y.high")[i] <= epsilon for i in dimensions] + [F.col("y.low")[i] - F.col("x.high")[i] <= epsilon for i in dimensions]
    tasks = x.join(y, F.col("x.label") == F.col("y.label")).filter(F.col("x.block") <= F.col("y.block"))
    for condition in near:
        tasks = tasks.filter(condition)
    tasks = tasks.select("x.label", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))

    def compare(table: pa.Table) -> pa.Table:
        unit = np.stack(table["unit"].to_numpy())
        vec, grid, block = table["vec"].to_numpy(), np.stack(table["grid"].to_numpy()), table["block"].to_numpy()
        order = np.lexsort((vec, *np.floor(grid / epsilon).T[::-1]))
        unit, vec, grid, block = unit[order], vec[order], grid[order], block[order]
        one, two = block == table["i"][0].as_py(), block == table["j"][0].as_py()
        found = [(np.empty(0, int), np.empty(0, int))]
        _join_intervals(unit[one], unit[two], grid[one], grid[two], bool((one & two).any()), epsilon, cosine, found)
        a, b = (np.concatenate(side) for side in zip(*found))
        return pa.table({"a": vec[one][a], "b": vec[two][b]})

    rows = tasks.join(blocks.hint("merge"), ["label", "block"]).join(classes.select("vec", "unit"), "vec")
    return rows.groupBy("label", "i", "j").applyInArrow(compare, "a long, b long")


def embedding_groups(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Vectors link if their labels are equal and their cosine reaches ``cosine``.
    Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, link with nothing; nor do vectors of different sizes.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list = [None] * len(batch)
            lengths = np.array([len(v) if v is not None else 0 for v in batch["embedding"].to_pylist()])
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                usable, unit = _unit(batch["embedding"].take(pa.array(at)))
                for i, v in zip(at[usable], unit):
                    found[i] = v.tolist()
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "unit": pa.array(found, pa.list_(pa.float64()))})

    usable = rows.mapInArrow(units, "vec_id long, label long, unit array<double>")
    usable = stored(usable.withColumn("key", F.when(F.col("label").isNotNull(), F.xxhash64("label", "unit"))), "unit_vectors")
    known = usable.filter(F.col("unit").isNotNull() & F.col("key").isNotNull())
    classes = stored(
        known.groupBy(F.col("key").alias("vec"), "label").agg(F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")),
        "vector_classes",
    )
    links = None
    for size in sorted(r[0] for r in classes.select(F.size("unit")).distinct().collect()):
        found = linked_vectors(classes.filter(F.size("unit") == size).select("vec", "label", "unit"), size, cosine)
        links = found if links is None else links.union(found)
    if links is None:
        links = classes.select(F.col("vec").alias("a"), F.col("vec").alias("b"))
    links = stored(links, "vector_links")
    # All these tables have a row for each class or vector, so none is sent through the driver.
    both = links.union(links.select("b", "a"))
    copies = classes.select(F.col("vec").alias("b"), "copies")
    others = both.join(copies.hint("merge"), "b").groupBy(F.col("a").alias("vec")).agg(F.sum("copies").alias("others"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "vec")
    joined = classes.drop("unit").join(groups.hint("merge"), "vec", "left").join(others.hint("merge"), "vec", "left")
    joined = joined.withColumn("component", F.coalesce("component", "vec"))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    named = joined.join(firsts.hint("merge"), "component").select(F.col("vec").alias("key"), n_links.alias("n_links"), "component_id")
    key = F.when(F.col("unit").isNotNull(), F.col("key")).alias("key")
    return usable.select("vec_id", key).join(named.hint("merge"), "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored embedding."""
    return embedding_groups(read(spark, tables_dir, "embeddings"))
