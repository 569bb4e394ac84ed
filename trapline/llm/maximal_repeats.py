"""Removing byte strings that an earlier document has, by an enhanced suffix array.

A suffix array of all texts would not fit in any machine, so it is dealt out.  Each
string of ``LENGTH`` bytes belongs to the smallest hash among its runs of ``GRAM``
bytes.  Neighbouring strings mostly share it and travel together as one piece of
text.  Equal strings have equal hashes wherever they occur, so each hash can be
searched on its own, and hashes that occur once in the corpus, as a count-min sketch
shows, need no search at all.

The search sorts the suffixes of a hash's pieces and scans them with a stack for the
intervals that share a prefix.  Intervals whose members all follow the same byte only
repeat what a longer string says.  The others are the maximal repeats, with all their
occurrences: those in any but the first document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.screening import screen
from trapline.llm.tables import read
from trapline.llm.words import BASE, INVERSE, mix
from trapline.session import stored

LENGTH = 50
GRAM = 20
#: Strings in one piece at most; its text is ``LENGTH - 1`` bytes longer.
STRINGS = 31
WIDTH = STRINGS + LENGTH - 1
CHUNK_BYTES = 1 << 20
#: Different pieces of one hash that are searched together.  Beyond them, each string is searched on its own.
TOGETHER = 50_000
PIECES = "key long, doc long, piece binary, places binary"
#: Where a piece occurs: the document, a hash that tells apart texts of one id, and the first byte.
PIECE_SCHEMA = pa.schema({"key": pa.int64(), "doc": pa.int64(), "piece": pa.binary(), "places": pa.binary()})
PLACE = np.dtype([("doc", "<i8"), ("text", "<i4"), ("start", "<i4")])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``first, data, bounds, starts, sizes, keys`` for groups of consecutive texts.

    The strings that start at the ``sizes`` bytes from each of ``starts`` in ``data`` have the hash in ``keys``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    powers, back = _powers(BASE, CHUNK_BYTES), _powers(INVERSE, CHUNK_BYTES)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        chunk = data[offsets[first] : offsets[last]]
        n = len(chunk)
        if n > len(powers):
            powers, back = _powers(BASE, n), _powers(INVERSE, n)
        if n >= LENGTH:
            total = np.zeros(n + 1, np.uint64)
            np.cumsum((chunk + np.uint64(1)) * powers[:n], out=total[1:])
            least = mix((total[GRAM:] - total[:-GRAM]) * back[: n - GRAM + 1])
            reach = 1
            while reach < LENGTH - GRAM + 1:
                step = min(reach, LENGTH - GRAM + 1 - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            whole = np.ones(len(least), bool)
            for end in bounds[1:].tolist():
                whole[max(end - LENGTH + 1, 0) : end] = False
            new = whole.copy()
            new[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
            starts = np.flatnonzero(new)
            stops = np.flatnonzero(whole & np.append(~whole[1:] | new[1:], True)) + 1
            parts = -(-(stops - starts) // STRINGS)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + nth * STRINGS
            sizes = np.minimum(np.repeat(stops, parts) - starts, STRINGS)
            yield first, chunk, bounds, starts, sizes, least[starts]
        first = last


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The given slices of ``data`` as binary values."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[at])])


def _packed(keys: np.ndarray, pieces: pa.Array, places: np.ndarray) -> pa.RecordBatch:
    """One row for each different piece, with its places by rising document."""
    which = pieces.dictionary_encode()
    code = which.indices.to_numpy()
    order = np.lexsort([places["doc"], code])
    code, places = code[order], places[order]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    size = PLACE.itemsize
    listed = _slices(places.view(np.uint8), first * size, np.diff(np.append(first, len(code))) * size)
    return pa.record_batch({"key": pa.array(keys[order][first].view(np.int64)), "doc": pa.array(places["doc"][first]), "piece": which.dictionary, "places": listed})


def _pieces(docs: DataFrame) -> DataFrame:
    """The pieces of text whose hashes may occur elsewhere."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (run[-1] for batch in batches for run in _runs(batch["text"]))

    seen = screen(docs, keys, expected=2 * size // (LENGTH - GRAM + 2), rows=2, most=1 << 29)
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for first, data, bounds, starts, sizes, found in _runs(batch["text"]):
                keep = shared.value.may_repeat(found)
                starts, sizes, found = starts[keep], sizes[keep], found[keep]
                owner = np.searchsorted(bounds, starts, "right") - 1
                places = np.empty(len(starts), PLACE)
                places["doc"], places["text"], places["start"] = ids[first + owner], hashes[first + owner], starts - bounds[owner]
                yield _packed(found, _slices(data, starts, sizes + LENGTH - 1), places)

    return docs.mapInArrow(cut, PIECES)


def _intervals(shared: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``length, first, last`` of the maximal repeats among sorted suffixes.

    ``shared[i]`` is the length of the prefix that suffixes ``i - 1`` and ``i`` share, if at
    least ``LENGTH``, else 0.  ``before`` is the byte before each suffix, or a different negative
    number where its piece begins.
    """
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    for start, stop in _stretches(shared):
        stack: list[tuple[int, int]] = []
        values = [*shared[start + 1 : stop].tolist(), 0]
        for i, length in enumerate(values, start + 1):
            left = i - 1
            while stack and stack[-1][0] > length:
                size, left = stack.pop()
                if changes[i - 1] != changes[left]:
                    yield size, left, i - 1
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))


def _stretches(shared: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end of the longest runs of suffixes that each share a prefix with the one before."""
    inside = np.concatenate([[False], shared[1:] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return zip(edges[::2].tolist(), (edges[1::2] + 1).tolist())


def _suffixes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, place in it and padded text of each suffix of at least ``LENGTH`` bytes."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.append(np.frombuffer(pieces.buffers()[2], np.uint8), np.zeros(WIDTH, np.uint8))
    count = np.diff(offsets) - LENGTH + 1
    piece = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    text = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[offsets[piece] + place].copy()
    text[np.arange(WIDTH) >= (offsets[piece + 1] - offsets[piece] - place)[:, None]] = 0
    return piece, place, text


def _repeats(keys: np.ndarray, pieces: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``piece, place, length`` of what repeats an earlier document, among different pieces with the first document of each."""
    piece, place, text = _suffixes(pieces)
    words = text.view(">u8").astype(np.uint64)
    length = pc.binary_length(pieces).to_numpy()[piece] - place
    order = np.lexsort([length, *words.T[::-1], keys[piece]])
    piece, place, text, length = piece[order], place[order], text[order], length[order]
    differs = text[1:] != text[:-1]
    same = np.where(differs.any(1), differs.argmax(1), WIDTH)
    same = np.minimum(same, np.minimum(length[1:], length[:-1]))
    shared = np.append(0, np.where((same >= LENGTH) & (keys[piece[1:]] == keys[piece[:-1]]), same, 0))
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset :]
    before = np.where(place > 0, data[np.maximum(offsets[piece] + place - 1, 0)], -1 - np.arange(len(piece)))
    owner = docs[piece]
    found = []
    for size, first, last in _intervals(shared, before):
        later = first + np.flatnonzero(owner[first : last + 1] > owner[first : last + 1].min())
        found.append((piece[later], place[later], np.full(len(later), size)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All places of the rows, and the row of each."""
    offsets = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1] // PLACE.itemsize
    places = np.frombuffer(lists.buffers()[2], PLACE, offsets[-1])[offsets[0] :]
    return places, np.repeat(np.arange(len(lists)), np.diff(offsets))


def _search(rows: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place`` of all that is removed, and the pieces that are to be searched string by string.

    ``place`` is the first byte times 128 plus the length.
    """

    def removed(places: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        n = len(places)
        none = {"key": pa.nulls(n, pa.int64()), "doc": pa.nulls(n, pa.int64()), "piece": pa.nulls(n, pa.binary()), "places": pa.nulls(n, pa.binary())}
        at = {"doc_id": pa.array(places["doc"]), "text_hash": pa.array(places["text"]), "place": pa.array(places["start"].astype(np.int64) * 128 + sizes)}
        return pa.record_batch({**at, **none})

    def again(pieces: pa.Array, places: np.ndarray, chosen: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
        """Each string of the pieces at the ``chosen`` places under a hash of its own."""
        piece, place, text = _suffixes(pieces.take(pa.array(row[chosen])))
        text = np.ascontiguousarray(text[:, :LENGTH])
        keys = np.zeros(len(text), np.uint64)
        for word in np.pad(text, [(0, 0), (0, -LENGTH % 8)]).view("<u8").T:
            keys = mix(keys * np.uint64(BASE) + word)
        places = places[chosen][piece]
        places["start"] += place.astype(np.int32)
        packed = _packed(keys, _slices(text.ravel(), np.arange(len(text)) * LENGTH, np.full(len(text), LENGTH)), places)
        n = len(packed)
        none = {"doc_id": pa.nulls(n, pa.int64()), "text_hash": pa.nulls(n, pa.int32()), "place": pa.nulls(n, pa.int64())}
        return pa.record_batch({**none, **dict(zip(packed.schema.names, packed.columns))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, old, by_string = None, 0, None
        for batch in chain((pa.record_batch(b.columns, PIECE_SCHEMA) for b in batches if len(b)), [None]):
            table = pa.Table.from_batches([*([held] if held else []), *([batch] if batch else [])], PIECE_SCHEMA).combine_chunks()
            if not len(table):
                continue
            keys, docs, pieces = table["key"].to_numpy(), table["doc"].to_numpy(), table["piece"].combine_chunks()
            # Rows come by hash and document, so the first row of a piece has its first document.
            _, first, which = np.unique(pieces.dictionary_encode().indices.to_numpy(), return_index=True, return_inverse=True)
            places, row = _listed(table["places"].combine_chunks())
            earliest = places["doc"] == docs[first[which[row]]]
            later = ~earliest & (row >= old)
            yield removed(places[later], pc.binary_length(pieces).to_numpy()[row[later]])

            last = keys[-1] if batch else None
            if np.count_nonzero(keys[first] == last) > TOGETHER:
                by_string = last
            alone = keys[first] == by_string
            if alone.any():
                yield again(pieces, places, np.flatnonzero(earliest & alone[which[row]]), row)
            several = np.unique(keys[first], return_inverse=True, return_counts=True)
            done = np.flatnonzero((several[2][several[1]] > 1) & (keys[first] != last) & ~alone)
            if len(done):
                piece, place, length = _repeats(keys[first[done]], pieces.take(pa.array(first[done])), docs[first[done]])
                # A document may have the piece in several places.
                own = np.flatnonzero(earliest)
                own = own[np.argsort(which[row[own]], kind="stable")]
                begins = np.searchsorted(which[row[own]], np.arange(len(first) + 1))
                times = np.diff(begins)[done[piece]]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at = places[own[np.repeat(begins[done[piece]], times) + nth]]
                at["start"] += np.repeat(place, times).astype(np.int32)
                yield removed(at, np.repeat(length, times))
            stays = (keys == last) & (docs == docs[first[which]]) & (last != by_string)
            held = table.filter(pa.array(stays)).combine_chunks().to_batches()
            held = held[0] if held else None
            old = len(held) if held else 0

    order = ["key", "doc"]
    schema = f"doc_id long, text_hash int, place long, {PIECES}"
    return rows.repartition("key").sortWithinPartitions(*order).mapInArrow(search, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs`` (``doc_id, text``).

    Each byte of a text goes that is covered by ``LENGTH`` bytes which also stand in a
    document with a smaller id.  ``kept`` are the others, which may begin or end within a
    character.  ``n_spans`` counts the gaps.  Null texts count as empty, rows without an id
    stay whole, and rows that share an id take nothing from each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.hash("text"))
    known = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    found = stored(_search(_pieces(known)), "repeated_strings")
    more = _search(found.filter("piece is not null").select(*PIECE_SCHEMA.names))
    places = found.filter("piece is null").unionByName(more).groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, places in zip(batch["text"], batch["places"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not places.is_valid:
                    kept.append(data)
                    counts.append((len(data), 0, 0))
                    continue
                places = np.sort(places.values.to_numpy())
                starts, ends = places // 128, np.maximum.accumulate(places // 128 + places % 128)
                new = np.append(True, starts[1:] > ends[:-1])
                starts, ends = starts[new], ends[np.append(new[1:], True)]
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])))
                counts.append((len(data), len(data) - len(kept[-1]), len(starts)))
            names = ("n_bytes", "n_removed", "n_spans")
            columns = {name: pa.array([c[i] for c in counts], pa.int64()) for i, name in enumerate(names)}
            yield pa.record_batch({"doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), **columns})

    marked = rows.join(places, ["doc_id", "text_hash"], "left").select("doc_id", "text", "places")
    return marked.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every stored document, and the digest of the rest."""
    rows = without_repeats(read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
