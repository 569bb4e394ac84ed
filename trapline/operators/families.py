"""Families of captured files that are near copies of each other.

Two files are alike if most of their distinct runs of ``RUN`` bytes are the same.
Identical files are one from the start.  The others meet in buckets: files that
share ``BAND`` of their smallest hashes.  In a bucket no two files need to be
compared unless one is a leader.  A file that is no closer than ``LEADS`` to any
leader becomes one, and a file is linked to each leader it is closer to than
``LINKS``.  As distances add up at most, two files with a similarity of 0.9 always
end up with a leader in common, and no link is weaker than 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.operators.components import connected_components
from trapline.session import stored

RUN = 8
#: Hashes kept of a file.  Files with fewer distinct runs are compared exactly, others within about 0.02.
KEPT = 4096
BANDS, BAND = 16, 4
LINKS, LEADS = 0.72, 0.87
#: Most files of a bucket are far from its leaders.  A sample of ``SAMPLE`` runs tells them apart: files that
#: have less than ``MAYBE`` of it in common are not compared.  It errs by about 0.02, a sixth of what is left to ``LINKS``.
SAMPLE, MAYBE = 512, 0.6
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, BANDS * BAND, np.uint64) | np.uint64(1)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(content: bytes) -> np.ndarray:
    """The hashes of the distinct ``RUN``-byte runs in rising order; a shorter content is one run."""
    data = np.frombuffer(content, np.uint8)
    if len(data) < RUN:
        return _spread(np.array([int.from_bytes(content, "little") + ((len(content) + 1) << 56)], np.uint64))
    runs = np.zeros(len(data) - RUN + 1, np.uint64)
    for i in range(RUN):
        runs = (runs << np.uint64(8)) | data[i : i + len(runs)]
    return np.unique(_spread(_spread(runs)))


def sample(hashes: np.ndarray) -> np.ndarray:
    """Some bits of the smallest hash in each of ``SAMPLE`` classes; 0 if a class is empty."""
    classes, first = np.unique(hashes % np.uint64(SAMPLE), return_index=True)
    found = np.zeros(SAMPLE, np.uint16)
    found[classes.astype(int)] = np.maximum((hashes[first] // np.uint64(SAMPLE)).astype(np.uint16), 1)
    return found


def perhaps_alike(mine: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The rows of ``others`` whose sample has so much in common with ``mine`` that the files can be linked."""
    both = np.count_nonzero((others == mine) & (mine > 0), axis=1)
    return np.flatnonzero(both >= MAYBE * np.count_nonzero(others | mine, axis=1))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of runs that two files have in common, from their sketches."""
    either = np.union1d(a, b)[:KEPT]
    both = np.intersect1d(a, b, assume_unique=True)
    return np.count_nonzero(both <= either[-1]) / len(either)


def _sketched(files: DataFrame) -> DataFrame:
    """``path, digest, sketch, sample, bands`` of each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [run_hashes(c.as_buffer().to_pybytes()) for c in batch["content"]]
            sketches = [h[:KEPT] for h in hashes]
            least = [np.array([_spread(s * f).min() for f in FACTORS]).reshape(BANDS, BAND) for s in sketches]
            bands = [_spread(m @ FACTORS[:BAND]).view(np.int64) for m in least]
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "digest": batch["digest"],
                    "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                    "sample": pa.array([sample(h).tobytes() for h in hashes], pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    rows = files.select("path", F.sha2("content", 256).alias("digest"), "content")
    return rows.mapInArrow(run, "path string, digest string, sketch binary, sample binary, bands array<long>")


def _links(buckets: DataFrame) -> DataFrame:
    """``digest, leader`` for the files of each bucket, which are read one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("band", "key", "digest", "sketch", "sample"))))
        for _, group in groupby(rows, lambda r: r[:2]):
            leaders: list[tuple[str, np.ndarray]] = []
            samples = np.zeros((16, SAMPLE), np.uint16)  # of the leaders; the rest is room for more
            for _, _, digest, data, some in group:
                mine, some = np.frombuffer(data, np.uint64), np.frombuffer(some, np.uint16)
                near = [(leaders[i][0], similarity(mine, leaders[i][1])) for i in perhaps_alike(some, samples[: len(leaders)])]
                linked = [leader for leader, s in near if s >= LINKS]
                if linked:
                    yield pa.record_batch({"digest": pa.array([digest] * len(linked)), "leader": pa.array(linked)})
                if not any(s >= LEADS for _, s in near):
                    if len(leaders) == len(samples):
                        samples = np.concatenate([samples, np.zeros_like(samples)])
                    samples[len(leaders)] = some
                    leaders.append((digest, mine))

    order = ["band", "key"]
    return buckets.repartition(*order).sortWithinPartitions(*order, "digest").mapInArrow(run, "digest string, leader string")


def payload_families(files: DataFrame) -> DataFrame:
    """``path, family, members`` for each of ``files`` (``path, content``); ``family`` is its smallest path."""
    sketched = stored(_sketched(files), "payload_sketches")
    different = sketched.groupBy("digest").agg(F.any_value("sketch").alias("sketch"), F.any_value("sample").alias("sample"), F.any_value("bands").alias("bands"))
    bands = different.select("digest", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    buckets = bands.join(shared, ["band", "key"]).join(different.select("digest", "sketch", "sample"), "digest")
    groups = connected_components(stored(_links(buckets).distinct(), "payload_links"), "digest", "leader")
    member = sketched.select("path", "digest").join(groups, sketched["digest"] == groups["node"], "left")
    member = member.select("path", F.coalesce("component", "digest").alias("component"))
    families = member.groupBy("component").agg(F.min("path").alias("family"), F.count(F.lit(1)).alias("members"))
    return member.join(families, "component").select("path", "family", "members")
