"""Near-duplicate documents: an exact Jaccard join on word shingles with adaptive prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 75 %.  Documents with equal sets form one class, and
the join runs between classes.

Shingles are ordered from rare to common.  Similar sets must then share at
least ``l`` of their first ``size - overlap + l`` shingles, where ``overlap``
is the least number of shingles they have in common.  Each class picks its own
``l``: where the first shingles are common and would bring many candidates, the
prefix gets longer and a candidate has to share more of it before the two sets
are compared.

Most shingles occur in one class only.  They are removed first, and with them
every class that has too few shared shingles to be similar to any other.  Near
copies are first merged by comparing each class with one pivot.  Classes that are
still apart and share enough of their prefixes are then compared, one by one or,
where very many of them share a passage, in blocks; their pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.llm.words import distinct, in_parts, mix, shingle_sets
from trapline.operators.components import connected_components
from trapline.operators.ranking import rank_within
from trapline.session import stored

WORDS = 5
PERCENT = 75
#: Shingle occurrences that one task orders at a time.
GROUP_SHINGLES = 3_000_000
#: A shingle is known by its group and this many bytes of its hash.
HASH_BYTES = 6
#: Values of ``l`` to choose from, and what comparing two sets costs against reading one list entry.
PREFIX_STEPS = (1, 2, 4, 8, 16)
COMPARE_COST = 30
#: Lists of more sets are compared in blocks of so many sets.
LONG_LIST = 64
BLOCK_SETS = 500


def _set_key(shingles: np.ndarray) -> int:
    """One number for the whole set; 64 bits, so different sets practically never share it."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_classes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_key`` for every document; ``set_key`` is null for an empty set."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch["text"], words)]
            sizes, sets = zip(*found) if found else ((), ())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(sets, pa.int64())}
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        keys, "doc_id long, n_shingles long, set_key long"
    )


def _postings(docs: DataFrame, words: int, groups: int) -> DataFrame:
    """The shingles of each set, packed by shingle group: the sets' keys and sizes and the shingles' hashes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = {_set_key(s): s for s in shingle_sets(batch["text"], words) if len(s)}
            if not sets:
                continue
            shingles = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
            group = (shingles % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            keys = np.fromiter(sets, np.int64, len(sets))
            raw = (shingles // np.uint64(groups)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            rows = []
            for g in np.flatnonzero(np.diff(cuts)).tolist():
                at = order[cuts[g] : cuts[g + 1]]
                counts = np.bincount(owner[at], minlength=len(sets))
                there = np.flatnonzero(counts)
                rows.append((g, keys[there].tobytes(), counts[there].astype(np.int32).tobytes(), raw[at].tobytes()))
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["grp", "keys", "counts", "hashes"])

    return docs.select(F.col("text").cast("string")).mapInArrow(
        packed, "grp long, keys binary, counts binary, hashes binary"
    )


def _shared_shingles(table: pa.Table) -> pa.Table:
    """``set_key, shingle, sets`` for the shingles of one group that several sets have."""
    group = table["grp"][0].as_py()
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    keys = np.repeat(keys, np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32))
    hashes = np.zeros((len(keys), 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    hashes = hashes.view(np.int64).ravel()
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    several = np.zeros(len(hashes) + 1, bool)
    several[1:-1] = hashes[1:] == hashes[:-1]
    order, hashes = order[several[1:] | several[:-1]], hashes[several[1:] | several[:-1]]
    keys = keys[order]
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    new = np.ones(len(keys), bool)  # equal sets from different batches count once
    new[1:] = (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1])
    keys, hashes = keys[new], hashes[new]
    _, back, sets = np.unique(hashes, return_inverse=True, return_counts=True)
    sets = sets[back]
    keys, hashes, sets = keys[sets > 1], hashes[sets > 1], sets[sets > 1]
    return pa.table({"set_key": keys, "shingle": hashes ^ (np.int64(group) << np.int64(48)), "sets": sets.astype(np.int64)})


def _least_overlap(size: Column, percent: int) -> Column:
    """The fewest shingles that a set of ``size`` has in common with any similar set."""
    return F.ceil(size * percent / 100).cast("int")


def _candidates(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``set_key, n, shingles, least, prefix, common`` for the sets that may be similar to another one.

    ``shingles`` are the shared ones from rare to common; the first ``prefix``
    of them are looked up, and ``least`` of those must be met by a similar set.
    ``common`` tells how common the shingles are on average.
    """
    entries = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    sets = shared.groupBy("set_key").agg(entries.alias("entries")).join(sizes, "set_key")
    overlap = _least_overlap(F.col("n"), percent)
    # Shingles of no other set come first in the order, so they shorten what is left of the prefix.
    first = F.size("entries") - overlap
    sets = sets.withColumn("overlap", overlap).withColumn("first", first).filter(F.col("first") >= 0)

    def cost(least: int) -> Column:
        lists = F.aggregate(F.slice("entries", 1, F.col("first") + least), F.lit(0).cast("long"), lambda a, e: a + e["sets"])
        return F.when(F.col("overlap") >= least, F.struct((lists * (1 + COMPARE_COST / least)).alias("cost"), F.lit(least).alias("least")))

    chosen = F.least(cost(PREFIX_STEPS[0]), *[F.coalesce(cost(k), cost(PREFIX_STEPS[0])) for k in PREFIX_STEPS[1:]])["least"]
    common = F.aggregate("entries", F.lit(0.0), lambda a, e: a + F.ln(e["sets"])) / F.col("n")
    return sets.withColumn("least", chosen).withColumn("common", common).select(
        "set_key", "n", F.col("entries.shingle").alias("shingles"), "least", (F.col("first") + F.col("least")).alias("prefix"), "common"
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that reach the similarity, by their exact intersection."""
    one = sets.select(F.col("set_key").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("set_key").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    enough = both * (100 + percent) >= (F.col("na") + F.col("nb")) * percent
    return pairs.join(one, "a").join(two, "b").filter(enough).select("a", "b")


def _pivot_links(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found by comparing each set with one other: the pivot that most of its lists name.

    A list names the set whose shingles are the most common, as that is the one
    closest to the middle of a group of near copies.
    """
    pivots = prefixes.groupBy("shingle").agg(F.max(F.struct("common", "set_key")).alias("top"), F.count(F.lit(1)).alias("m"))
    pivots = pivots.filter(F.col("m") > 1).select("shingle", F.col("top.set_key").alias("b"))
    met = prefixes.join(pivots, "shingle").filter(F.col("set_key") != F.col("b"))
    met = met.groupBy(F.col("set_key").alias("a"), "b").agg(F.count(F.lit(1)).alias("m"))
    return _similar(met.groupBy("a").agg(F.max_by("b", F.struct("m", "b")).alias("b")), sets, percent)


def _links_of_short_lists(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different components that share enough entries of lists of at most ``LONG_LIST`` sets."""
    side = [F.col(c) for c in ("set_key", "n", "least", "component")]
    x = entries.select("shingle", *[c.alias(f"{name}a") for c, name in zip(side, "knlc")])
    y = entries.select("shingle", *[c.alias(f"{name}b") for c, name in zip(side, "knlc")])
    near = (F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent)
    pairs = x.join(y, "shingle").filter((F.col("ka") < F.col("kb")) & (F.col("ca") != F.col("cb")) & near)
    pairs = pairs.groupBy(F.col("ka").alias("a"), F.col("kb").alias("b")).agg(
        F.count(F.lit(1)).alias("m"), F.min(F.least("la", "lb")).alias("least")
    )
    return _similar(pairs.filter(F.col("m") >= F.col("least")).select("a", "b"), sets, percent)


def _compare_blocks(percent: int):
    """Compare all sets of two blocks; each set found similar to others is linked to one of its component."""

    def compare(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        sizes, lengths = table["n"].to_numpy(), np.diff(shingles.offsets.to_numpy())
        _, column, sets = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner, several = np.repeat(np.arange(len(keys)), lengths), sets[column] > 1
        owner, column = owner[several], (np.cumsum(sets > 1) - 1)[column[several]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(keys), len(keys)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            has = np.zeros((len(keys), 4096), np.float32)
            has[owner[part], column[part] - first] = 1
            both += has @ has.T
        linked = both * (100 + percent) >= (sizes[:, None] + sizes) * percent
        a, b, left = [], [], np.ones(len(keys), bool)
        while left.any():
            root = int(np.argmax(left))
            new = np.array([root])
            left[root] = False
            while len(new):
                new = np.flatnonzero(linked[new].any(0) & left)
                left[new] = False
                a += keys[new].tolist()
                b += [keys[root]] * len(new)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links_of_long_lists(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets that meet in lists of more than ``LONG_LIST`` sets.

    Such sets share most of their text without being similar enough to be merged
    yet.  Listing their pairs would take far more rows than there are sets, so
    they are compared in blocks, each pair of blocks in a task of its own.
    """
    firsts = entries.groupBy("shingle").agg(F.min("set_key").alias("first"))
    groups = connected_components(entries.join(firsts, "shingle").select("set_key", "first"), "set_key", "first")
    groups = groups.select(F.col("node").alias("set_key"), F.col("component").alias("group"))
    member = entries.select("set_key", "n", "component").distinct().join(groups, "set_key")
    ranked = rank_within(member, ["group"], [F.col("component"), F.col("n"), F.col("set_key")])
    blocks = stored(ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_SETS)).drop("rank"), "set_blocks")
    spans = blocks.groupBy("group", "block").agg(*[f(c).alias(f"{name}_{c}") for c in ("n", "component") for f, name in ((F.min, "min"), (F.max, "max"))])
    x, y = spans.alias("x"), spans.alias("y")
    near = (F.col("x.max_n") * 100 >= F.col("y.min_n") * percent) & (F.col("y.max_n") * 100 >= F.col("x.min_n") * percent)
    merged = F.least("x.min_component", "y.min_component") == F.greatest("x.max_component", "y.max_component")
    tasks = x.join(y, F.col("x.group") == F.col("y.group")).filter((F.col("x.block") <= F.col("y.block")) & near & ~merged)
    tasks = tasks.select("x.group", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    tasks = tasks.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))
    rows = blocks.select("set_key", "group", "block").join(tasks, ["group", "block"]).join(sets.select("set_key", "n", "shingles"), "set_key")
    return rows.groupBy("group", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` between sets; their components are those of all similar pairs."""
    prefix = F.explode(F.slice("shingles", 1, F.col("prefix"))).alias("shingle")
    prefixes = stored(sets.select("set_key", "n", "least", "common", prefix), "prefixes")
    links = stored(_pivot_links(prefixes, sets, percent), "pivot_links")
    merged = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    entries = prefixes.join(merged, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lists = entries.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("m"), F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    # Lists within one component have nothing left to link.
    lists = lists.filter(F.col("lowest") != F.col("highest")).select("shingle", (F.col("m") > LONG_LIST).alias("long"))
    entries = stored(entries.join(lists, "shingle"), "prefix_entries")
    short = _links_of_short_lists(entries.filter(~F.col("long")), sets, percent)
    long = _links_of_long_lists(entries.filter("long"), sets, percent)
    return stored(links.union(short).union(long), "similar_sets")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    empty texts have no shingles and link with nothing; a text of fewer than
    ``words`` words is one shingle.  Repeated rows are copies like any others; a
    null ``doc_id`` is linked too but never names a component.
    """
    classes = stored(shingle_classes(docs, words), "shingle_classes")
    sizes = classes.filter(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.max("n_shingles").cast("int").alias("n"), F.min("doc_id").alias("first_doc")
    )
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _postings(docs, words, 1 + total // GROUP_SHINGLES).groupBy("grp").applyInArrow(
        _shared_shingles, "set_key long, shingle long, sets long"
    )
    sets = stored(_candidates(shared, sizes.select("set_key", "n"), percent), "candidate_sets")
    groups = connected_components(similar_sets(sets, percent), "a", "b").withColumnRenamed("node", "set_key")
    firsts = sizes.select("set_key", "first_doc").join(groups, "set_key", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "set_key"))
    smallest = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = firsts.join(smallest, "component").select("set_key", "component_id")
    return classes.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group, that with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(stored(groups, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)
