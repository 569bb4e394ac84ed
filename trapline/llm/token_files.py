"""Token-id files compressed by a grammar (Re-Pair), with random access to documents.

Documents are tokenized in ascending id order and packed into shards.  In each
shard the most frequent pairs of neighbouring symbols are replaced by new
symbols, again and again; the shard keeps the pair behind each new symbol (the
rules), how many ids each of them expands to, and what is left of the sequence.
No symbol spans two documents, so one document is decoded without the others.

Shards are rows of a Parquet table, so they are written and read on any store
that Spark knows, and a repeated task leaves no second copy.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import new_output_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: A shard ends with the document that fills it.
SHARD_TOKENS = 1 << 20
#: Pairs are replaced in rounds: first those that make up this share of a shard, then ever rarer
#: ones, until no pair occurs ``LEAST_COUNT`` times.  Rules for rarer pairs would save next to nothing.
FIRST_SHARE, NEXT_SHARE, LEAST_COUNT = 4e-4, 0.1, 48
#: Pairs replaced in one round, which bounds the table to find them by; others wait for the next round.
ROUND_PAIRS = 4096
#: Texts that are encoded together, and pieces of words whose ids are remembered.
TEXTS, KNOWN_PIECES = 2000, 400_000
#: Words of printable ASCII characters, but for the < of special tokens, and of Latin letters whose
#: small form is one letter too; and the pieces of such words.
LATIN = r"[!-;=-~À-ÖØ-öø-įı-ž]*"
PIECE = r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-įı-ž]+|[0-9]|[!-/:-@\[-`{-~]+"

SHARD_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, doc_symbols array<long>, "
    "first_rule long, rules array<long>, lengths array<long>, symbol_bytes int, symbols binary"
)


def repair(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The compressed sequence and the rules: row ``i`` is the pair behind symbol ``first_rule + i``.

    ``END_ID`` is never part of a pair, so no symbol goes beyond a document.
    """
    symbols, rules, made = symbols.astype(np.int32), [np.empty((0, 2), np.int64)], 0
    least = max(len(symbols) * FIRST_SHARE, LEAST_COUNT)
    while len(symbols) > 1:
        common = np.bincount(symbols) >= least  # a frequent pair has frequent symbols
        common[END_ID : END_ID + 1] = False
        common = common[symbols]
        found = symbols.astype(np.int64)
        found = np.sort((found[:-1] << 32 | found[1:])[common[:-1] & common[1:]])
        far = math.ceil(least) - 1  # a frequent pair meets itself this much further on
        found = np.unique(found[far:][found[far:] == found[: max(len(found) - far, 0)]])[:ROUND_PAIRS]
        if len(found):
            # The number of each frequent pair by its first and second symbol; most symbols are in none.
            pairs, row = np.stack([found >> 32, found & 0xFFFFFFFF], 1), np.zeros((2, first_rule + made), np.int32)
            for side, numbers in enumerate(row):
                known = np.unique(pairs[:, side])
                numbers[known] = np.arange(1, len(known) + 1)
            table = np.zeros(row.max(1) + 1, np.int32)
            table[row[0][pairs[:, 0]], row[1][pairs[:, 1]]] = np.arange(1, len(found) + 1)
            which = table.ravel()[row[0][symbols[:-1]] * np.int32(table.shape[1]) + row[1][symbols[1:]]]
            at = np.flatnonzero(which)
            which = which[at] - 1
            # Of pairs that overlap in a row, take every other one.
            new_run = np.append(True, np.diff(at) > 1)
            free = (at - at[new_run][np.cumsum(new_run) - 1]) % 2 == 0
            at, which = at[free], which[free]
            symbols[at] = first_rule + made + which
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
            rules.append(pairs)
            made += len(found)
        elif least <= LEAST_COUNT:
            break
        least = max(least * NEXT_SHARE, LEAST_COUNT)
    return symbols, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first_rule else lengths[s - first_rule] for s in pair))
    return np.array(lengths, np.int64)


def _sizes(symbols: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.append(lengths, 1)[np.where(symbols >= first_rule, symbols - first_rule, len(lengths))]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind ``symbols``; these may be any part of a sequence."""
    starts = np.append(0, np.cumsum(lengths))
    table = np.empty(starts[-1], np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        at = starts[i]
        for s in (a, b):
            n = 1 if s < first_rule else lengths[s - first_rule]
            table[at : at + n] = s if s < first_rule else table[starts[s - first_rule] : starts[s - first_rule] + n]
            at += n
    rule, known = np.maximum(symbols - first_rule, 0), symbols >= first_rule
    sizes = _sizes(symbols, lengths, first_rule)
    ends = np.cumsum(sizes)
    ids = np.repeat(symbols, sizes)
    inside = np.repeat(known, sizes)
    place = np.arange(len(ids)) + np.repeat(starts[rule] - (ends - sizes), sizes)
    ids[inside] = table[place[inside]]
    return ids


def _gather(ids: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the strings ``at``, one after the other, and where those of each end.

    String ``i`` has the ids from ``ends[i]`` up to ``ends[i + 1]``.
    """
    sizes = ends[at + 1] - ends[at]
    new_ends = np.append(0, np.cumsum(sizes))
    return ids[np.arange(new_ends[-1]) + np.repeat(ends[at] - new_ends[:-1], sizes)], new_ends


class _Pieces:
    """The ids of pieces of words.

    The tokenizer drops white space and never joins what it separates.  It
    lower-cases a word, splits it into runs of letters, single digits, runs of other
    characters and a few English endings, and encodes each piece by itself.  Texts
    have far fewer different pieces than words, so the ids of pieces are remembered.
    Words with other characters or special tokens go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.simple = re.compile(LATIN)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.int64)

    def _encode(self, piece: str) -> list[int]:
        if not self.simple.fullmatch(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        known = piece if piece.isascii() else self.bytes.pre_tokenize_str(piece)[0][0]
        return [t.id for t in self.model.tokenize(known)]

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``pieces`` and where those of each end."""
        if len(self.numbers) > KNOWN_PIECES:
            self.clear()
        coded = pieces.dictionary_encode()
        at = np.fromiter(map(self.numbers.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.int64)
        found = [self._encode(piece) for piece in islice(self.numbers, len(self.ends) - 1, None)]
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(f) for f in found], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int64))
        return _gather(self.ids, self.ends, at[coded.indices.to_numpy()])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> _Pieces:
    return _Pieces(path)


def token_ids(texts: pa.Array, path: str) -> list[np.ndarray]:
    """The ids of each text with the end id."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary
    pieces = pc.replace_substring_regex(pc.utf8_lower(words), PIECE, r"\0 ")
    pieces = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(words, rf"\A{LATIN}\z"), pieces, words))
    ids, ends = _tokenizer(path).look_up(pieces.flatten())
    ids, ends = _gather(ids, ends[_ends(pieces)], coded.indices.to_numpy())
    return [np.append(part, END_ID) for part in np.split(ids, ends[_ends(split)[1:-1]])]


def _ends(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _shard(part: int, start: int, doc_ids: list, docs: list[np.ndarray], first_rule: int) -> dict:
    symbols, rules = repair(np.concatenate(docs), first_rule)
    lengths = rule_lengths(rules, first_rule)
    ends = np.cumsum(_sizes(symbols, lengths, first_rule))
    size = 2 if first_rule + len(rules) <= 1 << 16 else 4
    return {
        "part": part,
        "start": start,
        "n_tokens": sum(map(len, docs)),
        "doc_ids": doc_ids,
        "doc_tokens": [len(d) for d in docs],
        "doc_symbols": np.diff(np.searchsorted(ends, np.cumsum([len(d) for d in docs])), prepend=-1).tolist(),
        "first_rule": first_rule,
        "rules": rules.ravel().tolist(),
        "lengths": lengths.tolist(),
        "symbol_bytes": size,
        "symbols": symbols.astype(f"<u{size}").tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every row of ``docs`` (``doc_id, text``) to new files at ``path``.

    Null and empty texts have the end id only.  Rows without an id come first,
    rows that repeat an id follow each other by text.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, ids, docs = TaskContext.get().partitionId(), 0, 0, [], []
        first_rule = _tokenizer(tokenizer).tokenizer.get_vocab_size()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, start, ids, docs, first_rule)], schema)

        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.slice(at, TEXTS)
                for doc_id, found in zip(some["doc_id"].to_pylist(), token_ids(some["text"], tokenizer)):
                    ids.append(doc_id)
                    docs.append(found)
                    size += len(found)
                    if size >= SHARD_TOKENS:
                        yield packed()
                        start, size, ids, docs = start + size, 0, [], []
        if docs:
            yield packed()

    long, longs = pa.int64(), pa.list_(pa.int64())
    kinds = [pa.int32(), long, long, longs, longs, longs, long, longs, longs, pa.int32(), pa.binary()]
    schema = pa.schema(list(zip([c.split()[0] for c in SHARD_SCHEMA.split(", ")], kinds)))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, n_symbols`` for every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, ``n_symbols`` is the
    length of the compressed document.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(b.to_pylist() for b in batches):
            symbols = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}").astype(np.int64)
            rules, lengths = np.array(shard["rules"], np.int64).reshape(-1, 2), np.array(shard["lengths"], np.int64)
            ids = expand(symbols, rules, lengths, shard["first_rule"]).astype("<u4")
            ends = np.cumsum(shard["doc_tokens"])
            begins = ends - shard["doc_tokens"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": begins + shard["start"] + shard["before"],
                    "n_tokens": pa.array(shard["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
                    "n_symbols": pa.array(shard["doc_symbols"], pa.int64()),
                }
            )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each part that was written; the parts are in document order.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(parts, "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long, n_symbols long"
    )


def tokenized(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and return what they hold."""
    path = new_output_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token files of all stored documents, as read back."""
    return tokenized(read(spark, tables_dir, "documents"))
