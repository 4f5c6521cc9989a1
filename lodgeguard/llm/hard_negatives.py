"""Hard-negative mining: for each anchor and positive, the best-scoring rows of other labels.

Scores are inner products of whole-number vectors, and exact.  Every vector is stored with the mean and
the deviation of each of its segments.  For two segments, the product of the means times their length,
plus or minus the product of the deviations, bounds the inner product.  Bounds of a few wide segments rule out
most hopeless rows, those of narrower ones more, and only what is left is scored.

Anchors and rows meet in blocks of bounded size, so neither one label nor one anchor is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeguard.sources.intermediate import stored

# Rows or anchors in one block, on average, and anchors that are compared at a time.
BLOCK, TILE = 8192, 512
# Narrow segments in a vector, and how many of them make a wide one.
SEGMENTS, WIDE = 16, 4
ROW = "id long, label long, vector array<long>, means array<double>, deviations array<double>"
NOTHING = np.iinfo(np.int64).min


def segment_bounds(width: int) -> np.ndarray:
    """First component of each narrow segment; vectors may have fewer components than there are segments."""
    return np.unique(np.linspace(0, width, min(SEGMENTS, width) + 1).astype(int)[:-1])


def summaries(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the narrow segments, and their deviations: the lengths of the segments without their means."""
    starts = segment_bounds(x.shape[1])
    lengths = np.diff([*starts, x.shape[1]])
    means = np.add.reduceat(x, starts, axis=1) / lengths
    return means, np.sqrt(np.add.reduceat((x - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1))


def _widened(means: np.ndarray, deviations: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The summaries of wide segments, from those of the narrow ones in them."""
    starts = np.arange(0, len(lengths), WIDE)
    total = np.add.reduceat(lengths, starts)
    mean = np.add.reduceat(means * lengths, starts, axis=1) / total
    apart = means - np.repeat(mean, np.diff([*starts, len(lengths)]), axis=1)
    return mean, np.sqrt(np.add.reduceat(deviations ** 2 + lengths * apart ** 2, starts, axis=1)), total


class Block:
    """Rows of a block: ids, labels, whole-number vectors and the summaries of their segments."""

    def __init__(self, table: pa.Table):
        def matrix(name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = matrix("vector")
        means, deviations = matrix("means"), matrix("deviations")
        lengths = np.diff([*segment_bounds(self.vectors.shape[1]), self.vectors.shape[1]])
        # Wide segments first: they are fewer, and so cheaper to compare.
        self.levels = [_widened(means, deviations, lengths), (means, deviations, lengths)]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact, and faster, while all sums stay below 2**53."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def scores_between(anchors: Block, rows: Block, tile: slice, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of the ``wanted`` pairs that may lie between ``low`` and ``high`` of their anchor; others are ``NOTHING``."""
    for (mean, deviation, lengths), (row_mean, row_deviation, _) in zip(anchors.levels, rows.levels):
        asking, open_rows = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        middle = (mean[tile][asking] * lengths) @ row_mean[open_rows].T
        reach = deviation[tile][asking] @ row_deviation[open_rows].T
        slack = 1e-6 * (1 + np.abs(middle) + reach)
        within = (middle + reach + slack >= low[asking, None]) & (middle - reach - slack <= high[asking, None])
        wanted[np.ix_(asking, open_rows)] &= within
    out = np.full(wanted.shape, NOTHING)
    asking, open_rows = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    if len(asking):
        at = np.ix_(asking, open_rows)
        out[at] = np.where(wanted[at], _scores(anchors.vectors[tile][asking], rows.vectors[open_rows]), NOTHING)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best scores of each row, ties going to smaller ids."""
    floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), NOTHING)
    rows, columns = np.nonzero((scores >= floor[:, None]) & (scores > NOTHING))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    top = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[top], columns[top]


def prepared(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows that take part, with whole-number vectors (``scale`` times each component, rounded down) and summaries."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & finite
    whole = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                         F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = summaries(batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(list(x), pa.list_(pa.float64())) for x in found]],
                                                 ["id", "label", "vector", "means", "deviations"])
    return stored(whole.mapInArrow(summarise, ROW), "vectors")


def _in_blocks(anchors: DataFrame, rows: DataFrame, group: Column, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` over every block of anchors with every block of rows of the same ``group``."""
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(group.alias("group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    sizes = stored(blocks(anchors, "anchor_blocks").join(blocks(rows, "row_blocks"), "group"), "blocks")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        placed = (df.withColumn("group", group).join(sizes, "group").withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
                  .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))
        return placed.toDF(*placed.columns)  # columns of its own, as anchors are rows too
    keys = ["group", "anchor_blocks", "row_blocks"]
    return (dealt(anchors, "anchor_blocks", "row_blocks").groupBy(*keys)
            .cogroup(dealt(rows, "row_blocks", "anchor_blocks").groupBy(*keys)).applyInArrow(search, schema))


def _first(found: DataFrame, by: list[str], k: int, rank: str) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn(rank, F.row_number().over(best)).where(F.col(rank) <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For every anchor and positive, the ``negatives`` best rows of other labels that score nearly as high.

    An anchor's positives are its ``positives`` best other rows of the same label.  A negative scores from
    ``percent`` percent of the positive's score up to that score.  ``is_anchor`` is evaluated on the ids
    (column ``id``).  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; fewer rows where fewer qualify.  Ties go to smaller ids.  Rows without id or label, and those whose
    vector is null, empty or not finite, take no part.  All vectors must have the same number of components,
    and their scores must fit 64 bits.
    """
    rows = prepared(vectors, id_col, label_col, vector_col, scale)
    anchors = rows.where(is_anchor)

    def same_label(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            a, b = Block(asked), Block(held)
            for start in range(0, len(a.ids), TILE):
                tile = slice(start, start + TILE)
                wanted = a.ids[tile, None] != b.ids
                # The best rows of a first piece set a floor that the others must reach.
                few = wanted.copy()
                few[:, 4 * TILE:] = False
                free = np.full(len(wanted), np.inf)
                scores = scores_between(a, b, tile, few, -free, free)
                if wanted.shape[1] > 4 * TILE:
                    floor = np.partition(scores, -positives, axis=1)[:, -positives].astype(float)
                    wanted[:, :4 * TILE] = False
                    scores = np.maximum(scores, scores_between(a, b, tile, wanted, floor, free))
                at, column = _best(scores, b.ids, positives)
                out.append((a.ids[tile][at], b.ids[column], scores[at, column]))
        return _table(out, ["anchor_id", "id", "score"])

    found = _in_blocks(anchors, rows, F.col("label"), same_label, "anchor_id long, id long, score long")
    chosen = stored(_first(found, ["anchor_id"], positives, "place").withColumnRenamed("id", "positive_id"), "positives")
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("limits"))
    asking = anchors.join(limits, "id").withColumn("limits", F.col("limits.score"))

    def other_labels(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            a, b = Block(asked), Block(held)
            limits = np.full((len(asked), positives), NOTHING)
            for row, scores in enumerate(asked["limits"].to_pylist()):
                limits[row, :len(scores)] = scores
            for start in range(0, len(a.ids), TILE):
                tile = slice(start, start + TILE)
                high = limits[tile]
                low = np.where(high > 0, -(-high * percent // 100), 0)
                asks = high >= 0
                scores = scores_between(a, b, tile, (a.labels[tile, None] != b.labels) & asks.any(axis=1)[:, None],
                                        np.where(asks, low, np.inf).min(axis=1), high.max(axis=1).astype(float))
                for place in range(positives):
                    within = asks[:, place, None] & (scores >= low[:, place, None]) & (scores <= high[:, place, None])
                    at, column = _best(np.where(within, scores, NOTHING), b.ids, negatives)
                    out.append((a.ids[tile][at], np.full(len(at), place + 1), b.ids[column], scores[at, column]))
        return _table(out, ["anchor_id", "place", "id", "score"])

    near = _in_blocks(asking, rows, F.lit(0), other_labels, "anchor_id long, place long, id long, score long")
    best = _first(near, ["anchor_id", "place"], negatives, "rank").select("anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (best.join(chosen.withColumnRenamed("score", "positive_score"), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)
