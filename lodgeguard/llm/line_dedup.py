"""Removal of lines that repeat across the corpus, also where they differ by a few edits.

A segment-partition join finds near-equal lines: two lines within ``max_edits`` edits, cut into
one segment more than that, share a segment, at a place that their lengths confine.  Lines are
therefore signed with their segments for every partner length, and lines that share a signature
are verified by banded bit-parallel edit distance.  Lengths and edits count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lodgeguard.llm.components import connected_components
from lodgeguard.llm.grouping import Links, Members, forest, links_in_groups
from lodgeguard.llm.hashing import mix, shingle_set
from lodgeguard.llm.ngram_join import similarity_classes
from lodgeguard.llm.storage import broadcast_if_small, free_name, small_batches
from lodgeguard.sources.intermediate import stored
from lodgeguard.llm.suffix_dedup import RangeHashes

# Smallest shingle hashes that stand for a text when likely near copies are looked for.
SKETCH = 64
_BYTE_BITS = [1 << i for i in range(64)]


def segment_probes(length: int, partner: int, max_edits: int) -> list[tuple[int, int, int]]:
    """(segment, start, end) in a line of ``length`` that may equal segments of a line of ``partner`` bytes.

    ``partner`` is at most ``length``.  An edit before a segment shifts it by one at most, so a
    segment only needs comparing at few places.
    """
    count, shift = max_edits + 1, length - partner
    edges = [partner * i // count for i in range(count + 1)]
    out = []
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        low = max(start - i, start + shift - (max_edits - i), 0)
        high = min(start + i, start + shift + (max_edits - i), length - (end - start))
        out += [(i, place, place + end - start) for place in range(low, high + 1)]
    return out


def within_edits(a: bytes, b: bytes, max_edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by ``max_edits`` insertions, deletions and replacements of bytes.

    Bit-parallel over a band of 2 * max_edits + 1 diagonals: bit d of ``reached[e]`` tells that e
    edits suffice so far on diagonal d.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    if a == b:
        return True
    width = 2 * max_edits + 1
    full, centre = (1 << width) - 1, 1 << max_edits
    reached = [0] * (max_edits + 1)
    reached[0] = centre
    for e in range(1, max_edits + 1):  # insertions before the first byte of a
        reached[e] = reached[e - 1] | (reached[e - 1] << 1) & full
    window = bytes(max_edits) + b + bytes(width)
    inside = ((1 << len(b)) - 1) << max_edits  # places of window that hold bytes of b
    for i, byte in enumerate(a):
        equal = 0
        for d in range(width):
            if window[i + d] == byte:
                equal |= _BYTE_BITS[d]
        equal &= inside >> i & full
        before, reached[0] = reached[0], reached[0] & equal
        for e in range(1, max_edits + 1):
            now = reached[e] & equal | before | before >> 1  # equal or replaced, or a's byte deleted
            now |= reached[e - 1] << 1 & full  # b's byte inserted
            before, reached[e] = reached[e], now
        if not reached[max_edits]:
            return False
    return bool(reached[max_edits] >> (len(b) - len(a) + max_edits) & 1)


def _near_lines(left: Members, right: Members | None, max_edits: int) -> Links:
    """Spanning links between lines of one or two blocks; byte counts rule most pairs out."""
    parts = [left] if right is None else [left, right]
    ids = np.concatenate([p[0] for p in parts])
    lines = [line for p in parts for line in p[1].to_pylist()]
    counts = np.array([np.bincount(np.frombuffer(line, np.uint8), minlength=256) for line in lines], np.int32)
    linked = np.zeros((len(ids), len(ids)), bool)
    for i in range(len(left[0]) if right is not None else len(ids)):
        others = np.arange(i + 1 if right is None else len(left[0]), len(ids))
        for j in others[np.abs(counts[others] - counts[i]).sum(axis=1) <= 2 * max_edits]:
            linked[i, j] = linked[j, i] = within_edits(lines[i], lines[j], max_edits)
    return forest(linked, ids)


def _signed_lines(docs: DataFrame, min_bytes: int, max_edits: int, chance_words: int) -> DataFrame:
    """(id, line, print, n_bytes, long, signatures) of every line of ``min_bytes`` or more.

    Lines of more than ``chance_words`` words are long.
    """
    probes: dict[int, np.ndarray] = {}

    def places(n: int) -> np.ndarray:
        if n not in probes:
            if len(probes) > 50_000:
                probes.clear()
            probes[n] = np.array(sorted({(start, end, partner * 16 + i) for partner in range(max(n - max_edits, 1), n + 1)
                                         for i, start, end in segment_probes(n, partner, max_edits)}), np.int64)
        return probes[n]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or b""
                data = np.frombuffer(text, np.uint8)
                ends = np.append(np.flatnonzero(data == 10), len(data))
                starts = np.concatenate(([0], ends[:-1] + 1))
                lines = np.flatnonzero(ends - starts >= min_bytes)
                if not len(lines):
                    continue
                starts, sizes, hashes = starts[lines], (ends - starts)[lines], RangeHashes(data)
                found = [places(n) for n in sizes.tolist()]
                per_line = np.array([len(f) for f in found])
                place = np.concatenate(found) + np.repeat(starts, per_line)[:, None] * np.array([1, 1, 0])
                signatures = mix(hashes.of(place[:, 0], place[:, 1], place[:, 2]))
                offsets = np.concatenate(([0], np.cumsum(per_line)))
                # So many words take twice as many bytes, less one, which spares short lines the count.
                long = [n > 2 * chance_words and len(text[start:start + n].split()) > chance_words for start, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()] * len(lines), pa.int64()), pa.array(lines, pa.int32()),
                     pa.array(hashes.of(starts, starts + sizes, sizes).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(long, pa.bool_()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signatures.view(np.int64)))],
                    ["id", "line", "print", "n_bytes", "long", "signatures"])
    return docs.mapInArrow(sign, "id long, line int, print long, n_bytes long, long boolean, signatures array<long>")


def _line_texts(docs: DataFrame) -> DataFrame:
    """The texts (id: print of the line, value) of wanted lines: columns text and wanted (line, print)."""
    return (docs.select(F.split(F.col("text").cast("string"), "\n").alias("lines"), F.explode("wanted").alias("one"))
            .select(F.col("one.print").alias("id"), F.col("lines")[F.col("one.line")].cast("binary").alias("value")))


def _by_document(repeated: DataFrame) -> DataFrame:
    return repeated.groupBy("id").agg(F.sum("n_bytes").alias("n_repeated"), F.sort_array(F.collect_list("line")).alias("lines"))


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            least = [np.sort(shingle_set(text, 5).view(np.int64))[:SKETCH] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.list_(pa.int64()))], ["id", "sketch"])
    return docs.mapInArrow(sketch, "id long, sketch array<long>")


def _not_from_copies(docs: DataFrame, repeated: DataFrame, percent: int) -> DataFrame:
    """``repeated`` (id, line, n_bytes, origin) without lines whose ``origin`` is a near copy of the document.

    Sketches rule out most pairs.  The others are compared exactly, as they are without the lines
    that come from elsewhere, for this is how a later removal of near duplicates sees them.
    """
    pairs = stored(repeated.where("id != origin").select("id", "origin").distinct(), "pairs")

    def texts(pairs: DataFrame) -> DataFrame:
        ids = stored(pairs.select("id").union(pairs.select("origin")).distinct(), "ids")
        return docs.join(broadcast_if_small(ids), "id", "left_semi")
    sketches = stored(_sketches(texts(pairs)), "sketches")
    least = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(least, "sketch"), "other"))
    # The margin of 30 is about six standard deviations, so chance rules out no near copy.
    likely = stored(pairs.join(sketches, "id").join(sketches.select(F.col("id").alias("origin"), F.col("sketch").alias("other")), "origin")
                    .where(shared * 100 >= F.size(least) * (percent - 30)).select("id", "origin"), "likely")
    elsewhere = stored(_by_document(repeated.join(broadcast_if_small(likely), ["id", "origin"], "left_anti")), "elsewhere")
    trimmed = without_lines(texts(likely).withColumn("text", F.col("text").cast("string")), elsewhere, id_col="id")
    classes = stored(similarity_classes(trimmed, id_col="id", width=5, percent=percent), "classes")
    copies = (likely.join(classes.select("id", "component_id"), "id")
              .join(classes.select(F.col("id").alias("origin"), "component_id"), ["origin", "component_id"]).select("id", "origin"))
    return repeated.join(broadcast_if_small(stored(copies, "copies")), ["id", "origin"], "left_anti")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 20,
                   max_edits: int = 1, max_occurrences: int = 6, chance_words: int = 50, copy_percent: int | None = None) -> DataFrame:
    """Lines to remove: ``id_col``, n_repeated (bytes in repeated lines) and lines (their numbers, from 0).

    Near-equal lines form a class.  Lines of up to ``chance_words`` words may recur by chance, so their
    class is boilerplate only if it has more than ``max_occurrences`` lines; a class of longer lines
    is from the second line on.  All but its first line (by id and place) are repeated, whatever
    share of a document they make up.
    Shorter lines than ``min_bytes`` are never repeated.  Only documents with lines to remove have a row, so
    null and empty texts have none.

    With ``copy_percent``, lines stay whose first occurrence is in a near copy of the document, one
    that shares so many of its 5-word shingles.  A later removal of near duplicates then still
    recognises the copy and drops it as a whole, instead of keeping what differs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    lines = stored(_signed_lines(docs, min_bytes, max_edits, chance_words), "lines")
    unique = stored(lines.groupBy("print").agg(F.min(F.struct("id", "line")).alias("at")), "prints")
    firsts = (lines.join(unique.select("at.id", "at.line"), ["id", "line"], "left_semi").select(F.col("print").alias("id"), "signatures"))

    def texts(ids: DataFrame) -> DataFrame:
        wanted = (unique.join(ids.withColumnRenamed("id", "print"), "print", "left_semi")
                  .groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("at.line", "print")).alias("wanted")))
        return _line_texts(docs.join(broadcast_if_small(stored(wanted, "wanted")), "id"))
    links = links_in_groups(firsts, texts, lambda left, right: _near_lines(left, right, max_edits))
    classes = connected_components(links).select(F.col("node").alias("print"), "component")

    # Everything below concerns frequent classes only, counted before any line is joined.
    counted = lines.groupBy("print").agg(F.count("*").alias("n"), F.max("long").alias("long"), F.min(F.struct("id", "line")).alias("at"))
    counted = stored(counted.join(classes, "print", "left").withColumn("component", F.coalesce("component", "print")), "counted")
    frequent = stored(counted.groupBy("component").agg(F.sum("n").alias("n"), F.max("long").alias("long"), F.min("at").alias("first"))
                      .where((F.col("n") > max_occurrences) | F.col("long") & (F.col("n") > 1)), "frequent")
    marked = stored(counted.select("print", "component").join(frequent, "component").select("print", "first"), "marked")
    repeated = (lines.select("id", "line", "print", "n_bytes").join(marked, "print").where(F.struct("id", "line") != F.col("first"))
                .select("id", "line", "n_bytes", F.col("first.id").alias("origin")))
    if copy_percent is not None:
        repeated = _not_from_copies(docs, stored(repeated, "repeated"), copy_percent)
    return _by_document(repeated).withColumnRenamed("id", id_col)


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given lines (a stored table) removed from their texts; all rows and columns stay."""
    own, lines = free_name(docs, "__id"), free_name(docs, "__lines")
    gone = broadcast_if_small(repeated).select(F.col(id_col).alias(own), F.col("lines").alias(lines))
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(lines, i))
    return (docs.join(gone, F.col(id_col) == F.col(own), "left")
            .withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .select(docs.columns))
