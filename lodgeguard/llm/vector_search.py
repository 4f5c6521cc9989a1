"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are dealt into inverted lists around centroids; a query probes the lists whose centroids
suit it best.  Within a list, vectors are rotated at random and read in blocks of columns.  After
each block, a hypothesis test on the partial product tells what the final product may still
become, and candidates that cannot reach the best ones found so far are abandoned.
Blocks are read for all pairs at once until few candidates are left.
Survivors are scored exactly.  Long lists and long query sets are cut into parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeguard.sources.intermediate import stored

# Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
# Vectors or queries that are held against each other in one piece, on average.
PART = 2048
# Queries that are held against a part at a time.
QUERIES = 256
COLUMNS = 16
# Share of candidates left below which they are picked out one by one.
FEW = 0.05
# Standard deviations by which an abandoned candidate is out of reach.
CONFIDENCE = 2.5


def usable(vector: Column) -> Column:
    """True for vectors of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit length, by spherical k-means from evenly spread starting points."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(rounds):
        near = np.argmax(unit @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, unit)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centroids)
    return centroids


def probes_needed(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """Lists to probe so that sample vectors find ``recall`` of their neighbours within the sample.

    Neighbours are farther apart in a sample than among all vectors, so this errs on the safe side.
    """
    near = np.argmax(sample @ centroids.T, axis=1)
    asking = sample[:: max(1, len(sample) // 256)]
    scores = asking @ sample.T
    best = np.argsort(-scores, axis=1)[:, 1:k + 1]
    place = np.argsort(np.argsort(-(asking @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(place, near[best], axis=1) + 1
    return int(np.quantile(needed, recall, method="higher")) if needed.size else 1


def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix everywhere."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(7)).normal(size=(dimensions, dimensions)))[0]


def _tails(x: np.ndarray) -> np.ndarray:
    """Length of each row from every column on."""
    return np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])


def _in_reach(product: np.ndarray, floor: np.ndarray, seen: np.ndarray, unread: np.ndarray, read: int, width: int) -> np.ndarray:
    """True for candidates whose product over ``read`` columns may still reach ``floor``.

    Read and unread columns of a random rotation are two samples of the same cosine.  A candidate
    goes when the cosine it would still need is too far above the one seen so far.
    """
    spread = CONFIDENCE * np.sqrt(1 / read + 1 / (width - read))
    return product + (product / np.maximum(seen, 1e-12) + spread) * unread >= floor - 1e-9


def best_of_part(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of each query's ``k`` best vectors other than itself."""
    turn = rotation(vectors.shape[1])
    x = vectors @ turn
    x_tail = _tails(x)
    found = [_best_of_few(queries[i:i + QUERIES], query_ids[i:i + QUERIES], vectors, ids, k, turn, x, x_tail) for i in range(0, len(queries), QUERIES)]
    return tuple(np.concatenate(column) for column in zip(*found))


def _best_of_few(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, turn: np.ndarray, x: np.ndarray,
                 x_tail: np.ndarray) -> tuple[np.ndarray, ...]:
    """``best_of_part`` for at most ``QUERIES`` queries; ``x`` are the vectors rotated by ``turn``."""
    q, width = queries @ turn, x.shape[1]
    q_tail, read = _tails(q), min(COLUMNS, width)
    product = q[:, :read] @ x[:, :read].T
    alive = query_ids[:, None] != ids
    # The k-th best of a few promising candidates is a floor that the true k-th best cannot be below.
    few = min(2 * k, len(ids))
    lacking = -product
    lacking[~alive] = np.inf
    tried = np.argpartition(lacking, few - 1, axis=1)[:, :few]
    scores = np.einsum("qd,qcd->qc", queries, vectors[tried])
    scores[query_ids[:, None] == ids[tried]] = -np.inf
    floor = np.sort(scores, axis=1)[:, -k] if few >= k else np.full(len(q), -np.inf)

    def seen(tail: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(tail[:, 0]**2 - tail[:, read]**2, 0))
    # While many candidates are left, a matrix product over all of them is cheaper than to pick them out.
    while read < width and np.count_nonzero(alive) > FEW * alive.size:
        alive &= _in_reach(product, floor[:, None], np.outer(seen(q_tail), seen(x_tail)), np.outer(q_tail[:, read], x_tail[:, read]), read, width)
        end = min(read + COLUMNS, width)
        product += q[:, read:end] @ x[:, read:end].T
        read = end
    if read == width and few >= k:
        # Rotated and exact products differ by rounding only, so the k-th best is close to a floor as well.
        product[~alive] = -np.inf
        rounding = 1e-9 * np.maximum(1, q_tail[:, 0] * x_tail[:, 0].max())
        floor = np.maximum(floor, np.partition(product, -k, axis=1)[:, -k] - rounding)
        alive &= product >= floor[:, None] - 1e-9
    rows, columns = np.nonzero(alive)
    product = product[rows, columns]
    while read < width:
        near = _in_reach(product, floor[rows], seen(q_tail)[rows] * seen(x_tail)[columns], q_tail[rows, read] * x_tail[columns, read], read, width)
        rows, columns, product = rows[near], columns[near], product[near]
        end = min(read + COLUMNS, width)
        product = product + np.einsum("cd,cd->c", q[rows, read:end], x[columns, read:end])
        read = end
    near = product >= floor[rows] - 1e-9
    rows, columns = rows[near], columns[near]
    exact = np.einsum("cd,cd->c", queries[rows], vectors[columns])
    order = np.lexsort((ids[columns], -exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    first = np.searchsorted(rows, rows)
    top = np.arange(len(rows)) - first < k
    return query_ids[rows[top]], ids[columns[top]], exact[top]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = 0.96) -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product: query_id, rank, ``id_col``, score.

    Enough lists are probed to find about ``recall`` of the true neighbours.
    ``is_query`` marks the rows that are searched for; every row is a candidate.  Ties go to the
    smaller id.  Vectors that are null, zero or not finite take no part.  All vectors must have
    the same number of components.
    """
    clean = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    sample = clean.select("vector", F.xxhash64("id").alias("h"), "id").orderBy("h", "id").limit(SAMPLE).select("vector").toArrow()
    empty = f"query_id long, rank int, `{id_col}` long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], empty)
    n = clean.count()
    sample = _matrix(sample.column(0))
    centroids = fit_centroids(sample, int(min(len(sample), 1024, max(1, n ** 0.5 / 2))))
    probed = probes_needed(sample, centroids, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fit = _matrix(batch.column(1)) @ centroids.T
                lists = np.argpartition(-fit, probed - 1, axis=1)[:, :probed]
                asks = batch.column(2).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(fit.argmax(axis=1).astype(np.int32)),
                     pa.array([row.tolist() if ask else [] for row, ask in zip(lists, asks)], pa.list_(pa.int32()))],
                    ["id", "vector", "is_query", "list", "probes"])
    placed = stored(clean.mapInArrow(place, "id long, vector array<double>, is_query boolean, list int, probes array<int>"), "placed")

    # How many parts each list and its queries are cut into: at most 1024 rows.
    lists = placed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    asked = placed.select(F.explode("probes").alias("list"), "id", "vector")
    asking = asked.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("query_parts"))
    sizes = F.broadcast(stored(lists.join(asking, "list"), "lists"))

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    keys = ["list", "part", "query_part"]
    held = (placed.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
            .withColumn("query_part", each("query_parts")).select(*keys, "id", "vector"))
    asked = (asked.join(sizes, "list").withColumn("query_part", F.pmod(F.xxhash64("id"), "query_parts").cast("int"))
             .withColumn("part", each("parts")).select(*keys, "id", "vector").toDF(*keys, "query_id", "query"))

    def search(queries: pa.Table, part: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(queries) and len(part):
            q, x = _matrix(queries["query"]), _matrix(part["vector"])
            q_ids, ids = queries["query_id"].to_numpy(), part["id"].to_numpy()
            out = best_of_part(q, q_ids, x, ids, k)
        return pa.table([pa.array(c) for c in out], ["query_id", "id", "score"])
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
