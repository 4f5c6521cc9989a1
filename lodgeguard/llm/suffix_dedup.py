"""Removal of long passages that repeat anywhere in the corpus, by a family of suffix indexes.

The index holds suffixes of the texts, sampled where the content itself chooses: each string of
``length`` bytes is filed under the suffix inside it whose beginning has the smallest hash, so equal
strings meet wherever they stand.  New batches are indexed and merge-scanned against the existing
levels, which returns the suffixes whose beginnings match; two levels of equal size are merged into
one, so there are only logarithmically many.  Runs of matching strings are settled by the hash of
the whole run, and only runs at the borders of repeats are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lodgeguard.llm.hashing import mix
from lodgeguard.llm.storage import broadcast_if_small
from lodgeguard.sources.intermediate import stored

# Texts are hashed in pieces of this many bytes, which overlap by one string.
PIECE = 2**22
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**64, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """Hashes of any byte range of a text in constant time, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        if len(data) >= len(RangeHashes.up):
            size = max(2 * len(data), 2**16)
            RangeHashes.up, RangeHashes.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * RangeHashes.up[:len(data)], dtype=np.uint64)))

    up = down = np.empty(0, np.uint64)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        sums = (self.sums[ends] - self.sums[starts]) * RangeHashes.down[:len(self.sums)][starts]
        return mix(sums + np.asarray(lengths).astype(np.uint64))


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, RangeHashes, int]]:
    """(offset, hashes, strings that start here) of each piece of ``text``."""
    for offset in range(0, len(text) - length + 1, PIECE):
        data = np.frombuffer(text, np.uint8)[offset:offset + PIECE + length - 1]
        yield offset, RangeHashes(data), len(data) - length + 1


def suffix_entries(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(head, run, start, end): the runs of strings [start, end) filed under one suffix.

    ``head`` is the hash of the suffix's beginning, half a string long, ``run`` that of all bytes of the run's strings.
    """
    out, beginning = [], length // 2
    for offset, hashes, count in _pieces(text, length):
        n = len(hashes.sums) - 1
        heads = hashes.of(slice(0, n - beginning + 1), slice(beginning, None), beginning)
        # The position in the low bits makes the leftmost of equal heads the smallest.
        low = (heads & ~np.uint64(2**23 - 1)) | np.arange(len(heads), dtype=np.uint64)
        width, span = length - beginning + 1, 1
        while span * 2 <= width:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        low = np.minimum(low[:count], low[width - span:width - span + count])
        place = (low & np.uint64(2**23 - 1)).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        end = np.append(start[1:], count)
        out.append((heads[place[start]], hashes.of(start, end + length - 1, end - start), start + offset, end + offset))
    if not out:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*out))


class SuffixIndex:
    """Levels of indexed suffixes, each from a power of two of batches."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch of entries; returns all entries whose heads the batch shares with any other."""
        new = batch.withColumn("new", F.lit(True))
        for _, level in self.levels:
            new = new.union(level.withColumn("new", F.lit(False)))
        same = Window.partitionBy("head")
        shared = stored(new.withColumn("n", F.sum(F.size("starts")).over(same)).withColumn("met", F.max("new").over(same))
                        .where("n > 1 and met").drop("n", "met", "new"), "shared")
        size = 1
        while self.levels and self.levels[-1][0] == size:
            size, batch = 2 * size, self.levels.pop()[1].union(batch)
        self.levels.append((size, batch))
        return shared


def _string_hashes(suspects: DataFrame, length: int) -> DataFrame:
    """(hash, id, start) of every string in the runs of each suspect that are still open."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, runs = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
                for offset, hashes, count in _pieces(text, length):
                    inside = np.zeros(count, bool)
                    for run in runs:
                        if run["open"]:
                            start = run["starts"][0] - offset
                            inside[max(start, 0):max(start + run["strings"], 0)] = True
                    start = np.flatnonzero(inside)
                    if len(start):
                        found = hashes.of(start, start + length, length).view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(start), batch.column(0)[row].as_py())),
                                                          pa.array(start + offset)], ["hash", "id", "start"])
    return suspects.select("id", "text", "runs").mapInArrow(hashed, "hash long, id long, start long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, batches: int = 3) -> DataFrame:
    """Documents with bytes inside a ``length``-byte string that starts anywhere else as well.

    Returns ``id_col``, n_removed, n_spans and kept (the text without those bytes) of every
    document that has any; all others stay as they are.  Texts are judged as UTF-8 bytes, matches
    never cross documents, and ids must be unique.  ``batches`` is how many parts the documents
    are indexed in, which bounds the size of one merge-scan's new entries.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(F.length("text") >= length)

    def index(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for number, text in zip(part.column(0), part.column(1)):
                head, run, start, end = suffix_entries(text.as_py(), length)
                # Equal runs of one text, as in text that repeats itself, share a row.
                order = np.argsort(run, kind="stable")
                run = run[order]
                first = np.flatnonzero(np.concatenate((np.ones(min(1, len(run)), bool), run[1:] != run[:-1])))
                starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(run)), pa.int32()), pa.array(start[order], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head[order[first]].view(np.int64)), pa.array(run[first].view(np.int64)), pa.array(np.full(len(first), number.as_py())),
                     pa.array((end - start)[order[first]], pa.int32()), starts], ["head", "run", "id", "strings", "starts"])
    entries = stored(docs.mapInArrow(index, "head long, run long, id long, strings int, starts array<int>"), "suffixes")

    levels, found = SuffixIndex(), None
    for number in range(batches):
        shared = levels.add(entries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number))
        found = shared if found is None else found.union(shared)
    # A run that occurs twice is repeated throughout.  Runs that occur once are compared string by
    # string, with each other and with one copy of the repeated runs under the same head.
    head, copies = Window.partitionBy("head"), Window.partitionBy("head", "run")
    runs = (found.distinct().withColumn("n", F.sum(F.size("starts")).over(copies))
            .withColumn("first", F.row_number().over(copies.orderBy("id")) == 1)
            .withColumn("first", F.col("first") & (F.min("n").over(head) == 1))
            .groupBy("id").agg(F.collect_list(F.struct("starts", "strings", (F.col("n") > 1).alias("sure"), F.col("first").alias("open"))).alias("runs")))
    suspects = stored(docs.join(broadcast_if_small(stored(runs, "runs")), "id"), "suspects")

    equal = Window.partitionBy("hash")
    strings = (_string_hashes(suspects, length).withColumn("n", F.count("*").over(equal)).where("n > 1")
               .groupBy("id").agg(F.collect_list("start").alias("starts")))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for number, text, runs, starts in zip(*(column.to_pylist() for column in part.columns)):
                change = np.zeros(len(text) + 1, np.int64)
                for run in runs:
                    if run["sure"]:
                        begin = np.array(run["starts"])
                        np.add.at(change, begin, 1)
                        np.add.at(change, begin + run["strings"] + length - 1, -1)
                starts = np.array(starts or [], np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                if gone.any():
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((number, int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["id", "n_removed", "n_spans", "kept"])
    return (suspects.join(stored(strings, "strings"), "id", "left").select("id", "text", "runs", "starts")
            .mapInArrow(cut, "id long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))
