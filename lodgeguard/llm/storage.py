"""Joins between whole texts and small tables, and reading texts in small pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodgeguard.sources.intermediate import stored

# Largest table that is sent to every executor, measured as text.
BROADCAST_BYTES = 32 * 2**20
# Texts that a Python worker takes apart at a time; their words take many times the memory of the text.
TEXTS = 256


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS`` rows.

    Python workers live on after their task, so they hand back the memory of each batch.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)
        del batch
        pa.default_memory_pool().release_unused()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its measured size allows it.

    A join with whole texts then reads them where they are.  Beyond ``BROADCAST_BYTES`` the join
    is an ordinary shuffle.  Pass stored tables: measuring reads all rows.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with an integer that no two rows share, and the name of that column: the id where it is unique.

    Rows whose id is null or repeated get numbers above all ids.  Only these rows are stored, so
    that their numbers stay the same when a lost task runs again.
    """
    row_col = free_name(docs, "__row")
    counts = docs.groupBy(F.col(id_col).alias("__id")).count()
    shared = stored(counts.where("__id is null or count > 1").select("__id"), "shared_ids")
    if shared.isEmpty():
        return docs.withColumn(row_col, F.col(id_col).cast("long")), row_col
    known = broadcast_if_small(shared.where("__id is not null"))
    highest = docs.agg(F.max(F.col(id_col).cast("long"))).first()[0] or 0
    same = docs[id_col] == known["__id"]
    unclear = docs.where(F.col(id_col).isNull()).unionByName(docs.join(known, same, "left_semi"))
    unclear = stored(unclear.withColumn(row_col, F.monotonically_increasing_id() + F.lit(max(highest, 0) + 1)), "shared_rows")
    clear = docs.where(F.col(id_col).isNotNull()).join(known, same, "left_anti").withColumn(row_col, F.col(id_col).cast("long"))
    return clear.unionByName(unclear), row_col
