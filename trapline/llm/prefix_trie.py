"""The trie of what conversations have in common from their start.

Conversations that begin with the same turns share the nodes of those turns, so a
model needs to read them only once.  Most conversations soon go their own way.  A
count-min sketch over the digests of all prefixes tells which ones occur once for
sure: those tails become nodes right where they are.  Only prefixes that may be
shared are shuffled, to be grouped exactly.

Rows are spread by conversation and turn, so a conversation of any length is
handled by as many tasks as its turns fill.  The digest of a prefix is a sum that
can be continued: each task gets what its first conversation had before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Generator, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.llm.screening import screen
from trapline.llm.words import BASE, INVERSE
from trapline.session import shared_dir, stored

NODE = ["depth", "a", "b"]
MASK = (1 << 64) - 1
WORD = r"[^\x20\x09-\x0D]+"
#: Before a conversation's first turn: its id, turns, the two digests with and without the last turn, that turn's words.
NOTHING = (None, 0, 0, 0, 0, 0, 0)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _shift(values: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """Each row's predecessor in its conversation: ``first`` for the first row, 0 where another conversation starts."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = 0
    out[:1] = first
    return out


def _walk(batches: Iterator[pa.RecordBatch], state: tuple) -> Generator[tuple[pa.RecordBatch, dict[str, np.ndarray]], None, tuple]:
    """For each row the node before it: its depth, digests ``a, b``, its parent's digests and the words of its last turn.

    ``state`` is what came before the first row; what the last row leaves is returned.
    """
    for batch in batches:
        size = len(batch)
        if not size:
            continue
        conv = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        if conv[0] != state[0]:
            state = (int(conv[0]), *NOTHING[1:])
        owner = np.repeat(starts, np.diff(np.append(starts, size)))
        depth = np.arange(size) - owner
        goes_on = owner == 0
        depth[goes_on] += state[1]
        powers, back = _powers(BASE, size), _powers(INVERSE, size)
        out, left = {"depth": depth}, []
        for k, name in enumerate("ab"):
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(batch[name].to_numpy().view(np.uint64) * powers, out=total[1:])
            through = (total[1:] - total[owner]) * back[owner]
            through[goes_on] = through[goes_on] * np.uint64(pow(BASE, state[1], 1 << 64)) + np.uint64(state[2 + k])
            out[name] = _shift(through, starts, state[2 + k])
            out["p" + name] = _shift(out[name], starts, state[4 + k])
            left.append((int(through[-1]), int(out[name][-1])))
        words = batch["words"].to_numpy()
        out["words"] = _shift(words, starts, state[6])
        state = (int(conv[-1]), int(depth[-1]) + 1, left[0][0], left[1][0], left[0][1], left[1][1], int(words[-1]))
        yield batch, out
    return state


def _left_over(rows: DataFrame) -> dict[int, tuple]:
    """By partition, the state before its first row.  One row for each partition goes to the driver."""

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part = [], []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch) and not first:
                    first.append(batch["conv_id"][0].as_py())
                    part.append(batch["part"][0].as_py())
                yield batch

        walk = _walk(noted(), NOTHING)
        while True:
            try:
                next(walk)
            except StopIteration as end:
                state = end.value
                break
        if first:
            yield pa.record_batch({"part": pa.array(part, pa.int32()), "first": pa.array(first, pa.int64()), "state": pa.array([" ".join(map(str, state))])})

    before, state = {}, NOTHING
    for part, first, text in sorted(map(tuple, rows.mapInArrow(last, "part int, first long, state string").collect())):
        before[part] = state
        conv, n, a, b, pa_, pb, words = map(int, text.split())
        if conv == first == state[0]:
            scale = pow(BASE, state[1], 1 << 64)
            a, pa_ = ((state[2] + scale * x) & MASK for x in (a, pa_))
            b, pb = ((state[3] + scale * x) & MASK for x in (b, pb))
            n += state[1]
        state = (conv, n, a, b, pa_, pb, words)
    return before


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Digests and word counts of all turns in order, then one row for the end of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(False).alias("ended"),
        F.col("turn").cast("double"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))],
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    ends = ids.distinct().select("conv_id", F.lit(True), F.lit(None).cast("double"), none, none, none)
    shared_dir(turns.sparkSession)
    order = ["conv_id", "ended", "turn", "a", "b"]
    both = said.union(ends).repartitionByRange(*order).sortWithinPartitions(*order)
    return both.withColumn("part", F.spark_partition_id()).checkpoint()


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth; ``alone`` says that no other conversation has the prefix for sure."""
    rows = _ordered(turns, conversations)
    before = _left_over(rows)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is not None:
            yield from _walk((b for part in ([first], batches) for b in part), before[first["part"][0].as_py()])

    seen = screen(rows, lambda batches: (found["a"] for _, found in walk(batches)), expected=rows.count())
    shared = rows.sparkSession.sparkContext.broadcast(seen)

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in walk(batches):
            alone = {"alone": ~shared.value.may_repeat(found["a"]), "parent_alone": ~shared.value.may_repeat(found["pa"])}
            digests = {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in found.items()}
            yield pa.record_batch({"conv_id": batch["conv_id"], "ended": batch["ended"], **digests, **alone})

    schema = "conv_id long, ended boolean, depth long, a long, pa long, b long, pb long, words long, alone boolean, parent_alone boolean"
    return stored(rows.mapInArrow(flagged, schema), "conversation_prefixes")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of its conversations' ids in order, read as a few long texts."""
    order = [*NODE, "conv_id"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(*k, ids := [r[3] for r in g]) for k, g in groupby(zip(*(batch[c].to_pylist() for c in order)), lambda r: r[:3])]
            columns = list(zip(*runs)) or [[]] * 4
            keys = {c: pa.array(columns[i], pa.int64()) for i, c in enumerate(NODE)}
            yield pa.record_batch(
                {**keys, "first": pa.array([ids[0] for ids in columns[3]], pa.int64()), "ids": pa.array([",".join(map(str, ids)) for ids in columns[3]], pa.string())}
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))))
        for key, parts in groupby(rows, lambda r: r[:3]):
            total = hashlib.sha256(next(parts)[3].encode())
            for part in parts:
                total.update(b"," + part[3].encode())
            yield pa.record_batch({**{c: pa.array([v], pa.int64()) for c, v in zip(NODE, key)}, "ends_sha256": pa.array([total.hexdigest()])})

    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "depth long, a long, b long, first long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def _with_parents(children: DataFrame, parents: DataFrame, total: int) -> DataFrame:
    """``children`` with the conversation of their parents; the few parents of very many children are broadcast."""
    key = ["depth", "pa", "pb"]
    parents = parents.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > max(1000, total // 1000)  # true for fewer than 1000 parents
    found = children.join(F.broadcast(parents.filter(many).drop("n_children")), key, "left")
    rest = found.filter("parent_conv_id is null").drop("parent_conv_id").join(parents.filter(~many).drop("n_children"), key, "left")
    return found.filter("parent_conv_id is not null").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node of depth d stands for a sequence of d turns, its members are the
    conversations that begin with it.  ``conv_id`` is the smallest member and
    ``parent_conv_id`` that of the node one turn shorter; the root has depth 0 and
    no parent.  ``n_convs`` counts the members, ``n_children`` the nodes one turn
    longer, ``n_leaves`` the nodes without children in the subtree.
    ``saved_tokens`` are the words that need not be read again, summed over the
    subtree, and ``ends_sha256`` is the SHA-256 of the members that end here.

    Turns come in the order of their number, null first; equal numbers in an order
    that depends on role and text alone.  A null role or text counts as empty, and
    repeated rows are repeated turns.  Rows without ``conv_id`` are left out.
    ``conversations`` (``conv_id``) may name conversations that have no turns.
    """
    rows = _prefixes(turns, conversations)
    tails, maybe = rows.filter("alone"), rows.filter("not alone")
    groups = stored(
        maybe.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            *[F.max(c).alias(c) for c in ("pa", "pb", "words", "parent_alone")],
        ),
        "shared_prefixes",
    )
    linked = "depth > 0 and not parent_alone"
    tops = tails.filter(linked)
    parent = [(F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b")]
    children = groups.filter(linked).select(*parent).union(tops.select(*parent)).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = groups.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    nodes = stored(nodes, "prefix_nodes")

    # Every node and every leaf is put down to its smallest member.  A subtree is then the sum over the members of its top.
    own = nodes.select("conv_id", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    own = own.union(tails.filter("ended").select("conv_id", F.lit(0).cast("long"), F.lit(1).cast("long")))
    own = own.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.max("leaf").alias("leaf")).filter("all_saved > 0 or leaf > 0")
    sums = maybe.select("conv_id", *NODE).join(own, "conv_id").groupBy(*NODE).agg(F.sum("all_saved").alias("all_saved"), F.sum("leaf").alias("n_leaves"))
    above = F.expr("coalesce(sum(saved) over (partition by conv_id order by depth rows between unbounded preceding and 1 preceding), 0)")
    exact = (
        nodes.withColumn("above", above)
        .join(sums, NODE)
        .join(_digests_of_ends(maybe.filter("ended")), NODE, "left")
        .withColumn("saved_tokens", F.col("all_saved") - F.col("above"))
    )
    local = tails.select(
        "*",
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("ended")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ended"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"),
    )
    columns = ["conv_id", "depth", "pa", "pb", "parent_alone", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    both = exact.select(*columns).union(local.select(*columns))
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    own_parent = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    out = both.filter(f"not ({linked})").withColumn("parent_conv_id", own_parent).unionByName(_with_parents(both.filter(linked), nodes, total))
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
