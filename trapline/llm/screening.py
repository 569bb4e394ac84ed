"""Telling values that occur once from those that may occur again, in bounded memory.

This is a count-min sketch whose counters stop at two.  Every value adds to one
counter in each row.  A value with a counter below two occurs once for sure; any
other may occur again.  Tasks send the numbers of their counters, each slice of
counters is added up on its own, and only the finished table of single bits goes
to the driver and from there to the executors.  Its size depends on the settings
alone: a corpus with more values makes more of them look repeated, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trapline.llm.words import mix

SLICE = 1 << 20
SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _counters(values: np.ndarray, rows: int, width: int) -> np.ndarray:
    """The number of each value's counter, one row of the result for each row of the sketch."""
    return np.stack([(mix(values ^ SEEDS[r]) & np.uint64(width - 1)) + np.uint64(r * width) for r in range(rows)])


def _packed(numbers: np.ndarray) -> bytes:
    """Rising numbers as their differences, first bytes first, which compress well."""
    return np.diff(numbers, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


@dataclass
class Screen:
    """What the finished sketch says about a value."""

    rows: int
    width: int
    twice: np.ndarray  # one bit for each counter: it reached two

    def may_repeat(self, values: np.ndarray) -> np.ndarray:
        """Whether each of the 64-bit ``values`` may occur more than once; False is certain."""
        at = _counters(values, self.rows, self.width)
        return ((self.twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)


def screen(
    df: DataFrame, values: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], expected: int, rows: int = 3, most: int = 1 << 28
) -> Screen:
    """The screen of the 64-bit values that ``values`` finds in the batches of ``df``.

    It has about eight counters in each of ``rows`` rows for every value that is
    ``expected``, but no more than ``most`` counters and bits in all.
    """
    width = SLICE
    while width < 8 * expected and 2 * width * rows <= most:
        width *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in values(batches):
            at = np.sort(_counters(found, rows, width).ravel())
            at = at[np.concatenate([np.ones(min(len(at), 2), bool), at[2:] != at[:-2]])]  # twice is enough
            which = (at // np.uint64(SLICE)).astype(np.int32)
            slices, first = np.unique(which, return_index=True)
            parts = np.split((at % np.uint64(SLICE)).astype("<u4"), first[1:]) if len(at) else []
            yield pa.record_batch({"slice": pa.array(slices, pa.int32()), "at": pa.array([_packed(p) for p in parts], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, at in zip(batch["slice"].to_pylist(), batch["at"]):
                if k not in once:
                    once[k], twice[k] = np.zeros(SLICE, bool), np.zeros(SLICE, bool)
                at = _unpacked(at.as_buffer())
                twice[k][at[once[k][at]]] = True
                twice[k][at[1:][at[1:] == at[:-1]]] = True
                once[k][at] = True
        for k, bits in twice.items():
            yield pa.record_batch({"slice": pa.array([k], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    parts = df.mapInArrow(count, "slice int, at binary").repartition("slice").mapInArrow(add_up, "slice int, bits binary")
    twice = np.zeros(rows * width // 8, np.uint8)
    for k, bits in parts.toLocalIterator():
        twice[k * SLICE // 8 : (k + 1) * SLICE // 8] = np.frombuffer(bits, np.uint8)
    return Screen(rows, width, twice)
