"""Similarity join of documents on their word n-grams, by a token-group matrix.

Two documents are linked when the Jaccard similarity of their shingle sets reaches the
threshold.  The join is exact and never lists all pairs of a group of similar documents:

1. **Candidate groups.**  Sets that similar have few differing shingles.  Dealing the shingles
   into more parts than there can be differences leaves at least one part equal, so any linked
   pair shares a part signature.  Documents with equal sets are folded first; then the documents
   sharing a signature form a group, named by the smallest of them.  There are a few more parts
   than needed, so each document can spare its most frequent signatures, which are mostly those
   of common phrases.
2. **Outlines.**  Most documents of a group share a common phrase only.  Counting tokens by ranges of
   their values bounds the overlap of two sets, which rules these out before any token set is moved.
3. **Token-group matrix.**  Groups are cut into blocks of bounded size, and a block's row of the
   matrix is the union of its members' tokens.  A document opens another block only if its overlap
   with that union could still reach the threshold; members of opened blocks are compared exactly.
4. **Classes.**  A pair of blocks returns a spanning forest of its links, not the links
   themselves, and the forests are joined into connected components.

Documents with null text, or text without words, have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodgeguard.llm.components import connected_components
from lodgeguard.llm.grouping import KINDS, Links, Members, forest, links_in_groups
from lodgeguard.llm.hashing import mix, shingle_set
from lodgeguard.llm.storage import broadcast_if_small, small_batches
from lodgeguard.sources.intermediate import stored

# Columns of the incidence matrix multiplied at a time, which bounds memory for long texts.
COLUMNS = 16384


def size_class(n: int) -> tuple[int, int]:
    """(number, largest size) of the size class of ``n``; classes grow by half."""
    number, low = 0, 1
    while True:
        high = max(low + 1, low * 3 // 2)
        if n < high:
            return number, high - 1
        number, low = number + 1, high


def max_difference(larger: int, percent: int) -> int:
    """Most shingles in which two linked sets can differ, the larger one having ``larger``."""
    return 2 * larger * (100 - percent) // (100 + percent)


def part_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Signatures of which any two linked sets share at least one, and how many can be spared.

    The last bits of a signature (``KINDS``) tell its size class; the second result has, for each
    class with any to spare, their number times ``KINDS`` plus the class.  Two linked sets share more signatures of a class than either can spare, so
    they still share one if each leaves out that many, the first ones in an order common to all.

    A pair is dealt into parts by the size class of its larger set, so a set is signed for
    its own class and for the classes of larger sets that it could be linked with.  Empty
    parts are signed only where the filled ones might all differ.
    """
    n = len(shingles)
    if not n:
        return np.empty(0, np.uint64), []
    out, spare, size = [], [], n
    scattered = mix(shingles + np.uint64(1))
    while size * percent <= n * 100:
        number, size = size_class(size)
        differences = max_difference(size, percent)
        parts = differences + 1 + differences // 4
        part = ((scattered >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sums = np.add.reduceat(scattered[order], first)
        ids = part[first]
        if len(ids) > differences + 1:
            spare.append((len(ids) - differences - 1) * KINDS + number)
        elif len(ids) <= differences:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), ids)
            ids, sums = np.concatenate((ids, empty)), np.concatenate((sums, np.zeros(len(empty), np.uint64)))
        signatures = mix(sums ^ mix(ids * np.uint64(1000) + np.uint64(number + 1)))
        out.append(signatures & ~np.uint64(KINDS - 1) | np.uint64(number))
        size += 1
    return np.concatenate(out), spare


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _sized(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size and print of every set, and the signatures that it can spare."""
    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            prints = np.array([(s.sum(), (s * mix(s)).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array([part_signatures(s, percent)[1] for s in sets], pa.list_(pa.int64()))], ["id", "n_shingles", "print_a", "print_b", "spare"])
    return docs.mapInArrow(size, "id long, n_shingles long, print_a long, print_b long, spare array<long>")


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The signatures of every set.  They are many, so they go straight into the shuffle and are never stored."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            signed = [part_signatures(shingle_set(text, width), percent)[0] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(signed)], ["id", "signatures"])
    return docs.mapInArrow(sign, "id long, signatures array<long>")


def outline(tokens: np.ndarray) -> bytes:
    """How many tokens fall in each of equal ranges of values: a sixteenth of the size of the set, or less."""
    bits = max(len(tokens).bit_length() - 2, 2)
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _outlines(docs: DataFrame, width: int) -> DataFrame:
    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([outline(shingle_set(text, width)) for text in batch.column(1).to_pylist()], pa.binary())], ["id", "value"])
    return docs.mapInArrow(outlined, "id long, value binary")


def possible_partners(left: Members, right: Members | None, percent: int) -> Links:
    """The sets of two blocks, or of one, that could be linked with another by their outlines.

    Two sets share at most the smaller count of every range.
    """
    ids = left[0] if right is None else np.concatenate((left[0], right[0]))
    counts = [np.frombuffer(value, np.uint8) for block in (left, right) if block is not None for value in block[1].to_pylist()]
    total, n_ranges = np.array([c.sum(dtype=np.int64) for c in counts]), np.array([len(c) for c in counts])
    alike = np.zeros((len(ids), len(ids)), bool)
    for ranges in np.unique(n_ranges):
        # The larger of two linked sets has more ranges by a bounded factor only; they are added up to match.
        fewer = np.flatnonzero(n_ranges == ranges)
        others = np.flatnonzero((n_ranges >= ranges) & (percent * n_ranges <= 200 * ranges))
        folded = np.stack([counts[i].reshape(ranges, -1).sum(axis=1, dtype=np.uint16) for i in others])
        for i in fewer:
            most = np.minimum(folded, counts[i].astype(np.uint16)).sum(axis=1, dtype=np.int64)
            alike[i, others] = (100 + percent) * most >= percent * (total[i] + total[others])
    alike |= alike.T
    if right is None:
        np.fill_diagonal(alike, False)
    else:
        alike[:len(left[0]), :len(left[0])] = alike[len(left[0]):, len(left[0]):] = False
    found = ids[alike.any(axis=1)]
    return found, found


def _token_sets(docs: DataFrame, width: int) -> DataFrame:
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists([shingle_set(text, width) for text in batch.column(1).to_pylist()])], ["id", "value"])
    return docs.mapInArrow(tokens, "id long, value array<long>")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set of ``left`` with every set of ``right``."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        columns = shared[start:start + COLUMNS]

        def incidence(sets: list[np.ndarray]) -> np.ndarray:
            hits = np.zeros((len(sets), len(columns)), np.float32)
            for row, tokens in enumerate(sets):
                at = np.minimum(np.searchsorted(columns, tokens), len(columns) - 1)
                hits[row, at[columns[at] == tokens]] = 1
            return hits

        a = incidence(left)
        out += a @ (a if right is left else incidence(right)).T
    return out


def linked_sets(left: Members, right: Members | None, percent: int) -> Links:
    """Spanning links between two blocks of sorted token sets, or within one when ``right`` is None."""
    def sets(block: Members) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, tokens = block
        flat, ends = tokens.values.to_numpy().view(np.uint64), tokens.offsets.to_numpy()
        return ids, [flat[a:b] for a, b in zip(ends, ends[1:])]

    def opening(queries: tuple, group: tuple) -> tuple:
        """The queries whose overlap with the token union of ``group`` may reach the threshold."""
        union, smallest = np.unique(np.concatenate(group[1])), min(map(len, group[1]))
        may = [percent * (len(t) + max(smallest, len(t) * percent // 100)) <= (100 + percent) * np.isin(t, union).sum()
               for t in queries[1]]
        return queries[0][may], [t for t, opens in zip(queries[1], may) if opens]

    a = sets(left)
    b = a if right is None else sets(right)
    if right is not None:
        a = opening(a, b)
        b = opening(b, a) if len(a[0]) else a
        if not len(b[0]):
            return np.empty(0, np.int64), np.empty(0, np.int64)
    shared = _overlaps(a[1], b[1]).astype(np.int64)
    n_a, n_b = (np.array([len(t) for t in x[1]]) for x in (a, b))
    near = 100 * shared >= percent * (n_a[:, None] + n_b[None, :] - shared)
    if right is None:
        return forest(near, a[0])
    linked = np.zeros((len(near) + len(near.T),) * 2, bool)
    linked[:len(near), len(near):] = near
    return forest(linked | linked.T, np.concatenate((a[0], b[0])))


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents connected by a shingle-set similarity of ``percent`` or more.

    Returns one row per document: ``id_col``, ``n_shingles`` (size of its set of ``width``-word
    shingles) and ``component_id`` (the smallest id reachable by links, itself included).
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(_sized(docs, width, percent), "signed")
    prints = ["n_shingles", "print_a", "print_b"]
    sets = stored(signed.where("n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("first")), "sets")

    firsts = docs.join(broadcast_if_small(sets.select(F.col("first").alias("id"))), "id", "left_semi")
    links = links_in_groups(_signatures(firsts, width, percent), lambda ids: _token_sets(docs.join(ids, "id", "left_semi"), width),
                            lambda left, right: linked_sets(left, right, percent), signed.select("id", "spare"),
                            lambda ids: _outlines(docs.join(ids, "id", "left_semi"), width), lambda left, right: possible_partners(left, right, percent))
    classes = connected_components(links).select(F.col("node").alias("first"), "component")
    named = stored(sets.join(classes, "first", "left")
                   .select(*prints, F.coalesce("component", "first").alias("component")), "classes")
    return (signed.select("id", *prints).join(named, prints, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
