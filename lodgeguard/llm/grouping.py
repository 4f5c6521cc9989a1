"""Finding similar items by shared signatures, without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lodgeguard.llm.components import connected_components
from lodgeguard.llm.storage import broadcast_if_small
from lodgeguard.sources.intermediate import stored

# Members of one block of a group, on average; outlines are small, so more of them are compared at a time.
BLOCK, OUTLINED = 256, 1024
# How often the members of large groups are dealt anew to join near copies.
ROUNDS = 3
# Signatures may tell their kind, a number below this, in their last bits.
KINDS = 64

Links = tuple[np.ndarray, np.ndarray]
Members = tuple[np.ndarray, pa.Array]


def forest(linked: np.ndarray, ids: np.ndarray) -> Links:
    """A spanning forest of a symmetric link matrix: ids, and the smallest id each is connected to."""
    label = ids.copy()
    while True:
        near = np.where(linked, label[None, :], label[:, None]).min(axis=1)
        if (near == label).all():
            break
        label = near
    moved = label != ids
    return ids[moved], label[moved]


def _without_spare(shared: DataFrame, spare: DataFrame) -> DataFrame:
    """``shared`` without each item's most frequent signatures, as many of a kind as it can spare."""
    kind = F.col("signature").bitwiseAND(KINDS - 1)
    frequent = Window.partitionBy("id", "kind").orderBy(F.desc("n"), "signature")
    ranked = shared.withColumn("kind", kind).withColumn("rank", F.row_number().over(frequent))
    spared = F.exists("spare", lambda s: (s.bitwiseAND(KINDS - 1) == F.col("kind")) & (F.col("rank") <= F.shiftright(s, 6)))
    return ranked.join(spare, "id").where(~spared)


def _rows_compared(rows: DataFrame, compare: Callable[[Members, Members | None], Links]) -> DataFrame:
    """What ``compare`` finds in rows of centre, first and members: within the block ``first``, or between it and the other one."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column(2)[row].values
                in_first = members.field("block").to_numpy() == batch.column(1)[row].as_py()
                left, right = ((part.field("id").to_numpy(), part.field("value")) for part in (pa.concat_arrays([members.filter(pa.array(mask))]) for mask in (in_first, ~in_first)))
                if len(left[0]):
                    a, b = compare(left, right if len(right[0]) else None)
                    centre = np.full(len(a), batch.column(0)[row].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(centre, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["centre", "a", "b"])
                del members, left, right
            del batch
            pa.default_memory_pool().release_unused()
    return rows.mapInArrow(compared, "centre long, a long, b long")


def _joined_in_blocks(grouped: DataFrame, values: Callable[[DataFrame], DataFrame], compare: Callable[[Members, Members | None], Links]) -> DataFrame | None:
    """(id, component) of items in groups of more than one block, as far as single blocks show it; None without such groups.

    In a large group of near copies almost any block is connected.  So each item is first compared within one
    block only, and within others, dealt anew, in further rounds; only what this leaves apart is compared with all.
    """
    large = stored(grouped.groupBy("centre").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("centre"), "large_groups")
    if large.isEmpty():
        return None
    own = stored(grouped.join(large, "centre", "left_semi").groupBy("id").agg(F.min("centre").alias("centre")), "members")
    sizes = own.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    held = stored(values(broadcast_if_small(own.select("id"))), "values")
    dealt = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda turn: F.struct(turn.alias("turn"), F.pmod(F.xxhash64("id", turn), "n_blocks").alias("block"))))
    rows = (own.join(sizes, "centre").select("centre", "id", dealt.alias("at")).select("centre", "id", "at.*").join(held, "id")
            .groupBy("centre", "turn", F.col("block").alias("first")).agg(F.collect_list(F.struct("block", "id", "value")).alias("members")))
    links = stored(_rows_compared(rows.select("centre", "first", "members"), compare).select("a", "b"), "joined")
    return connected_components(links).withColumnRenamed("node", "id")


def _compared(grouped: DataFrame, values: Callable[[DataFrame], DataFrame], compare: Callable[[Members, Members | None], Links],
              labels: DataFrame | None, block_size: int) -> DataFrame:
    """What ``compare`` finds in the groups (centre, id), as rows of centre, a and b.

    A group of any size is cut into blocks of bounded size, and each pair of blocks is a row of its own, so
    no task holds a whole group.  Items known to be connected, by ``labels``, are not compared again: of a large group, only
    those outside its main component are, with all others.
    """
    own = grouped.withColumn("component", F.col("id")) if labels is None else (
        grouped.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
    main = F.max(F.struct("n", "component"))
    sizes = stored(own.groupBy("centre", "component").agg(F.count("*").alias("n")).groupBy("centre").agg(F.sum("n").alias("n"), main.alias("main"))
                   .where("main.n < n").select("centre", F.col("main.component").alias("main"), (F.col("n") <= block_size).alias("whole"),
                                               F.ceil(F.col("main.n") / block_size).alias("main_blocks"), F.ceil((F.col("n") - F.col("main.n")) / block_size).alias("other_blocks")), "sizes")
    members = grouped.join(sizes, "centre", "left_semi").select("id").distinct()
    held = stored(values(broadcast_if_small(stored(members, "members"))), "values")
    in_main, at = F.col("component") == F.col("main"), F.xxhash64("id")
    zero = F.lit(0).cast("long")
    block = F.when(F.col("whole"), zero).when(in_main, F.pmod(at, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(at, "other_blocks"))
    others = F.sequence(F.when(in_main & ~F.col("whole"), F.col("main_blocks")).otherwise(zero),
                        F.when(F.col("whole"), zero).otherwise(F.col("main_blocks") + F.col("other_blocks") - 1))
    rows = (own.join(sizes, "centre").select("centre", "id", block.alias("block"), F.explode(others).alias("other"))
            .join(held, "id").groupBy("centre", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
            .agg(F.collect_list(F.struct("block", "id", "value")).alias("members")).select("centre", "first", "members"))
    return _rows_compared(rows, compare)


def links_in_groups(signed: DataFrame, values: Callable[[DataFrame], DataFrame],
                    compare: Callable[[Members, Members | None], Links], spare: DataFrame | None = None,
                    outlines: Callable[[DataFrame], DataFrame] | None = None,
                    may_link: Callable[[Members, Members | None], Links] | None = None) -> DataFrame:
    """Links (a, b) that connect all similar items.

    ``signed`` has id and signatures; any two similar items share a signature.  Items sharing one
    form a group, named by its smallest id.  ``values`` gives (id, value) for a table of ids, and
    ``compare`` finds spanning links within a block of (ids, values) or between two blocks.
    ``spare`` (id, spare) may tell how many signatures of a kind an item can do without, as an array of
    that number times ``KINDS`` plus the kind.  If ``values`` are large, ``outlines`` may give smaller
    ones and ``may_link`` the items (twice) that could have a link by them; only these are then compared.
    """
    sharing = Window.partitionBy("signature")
    shared = (signed.select("id", F.explode("signatures").alias("signature"))
              .select("id", "signature", F.min("id").over(sharing).alias("centre"), F.max("id").over(sharing).alias("last"),
                      F.count("*").over(sharing).alias("n")).where("centre < last"))
    if spare is not None:
        shared = _without_spare(shared, spare)
    grouped = stored(shared.select("centre", "id").distinct(), "groups")
    labels = _joined_in_blocks(grouped, values, compare)
    if outlines is not None:
        grouped = stored(_compared(grouped, outlines, may_link, labels, OUTLINED).select("centre", F.col("a").alias("id")).distinct(), "open_groups")
    links = _compared(grouped, values, compare, labels, BLOCK).select("a", "b")
    return stored(links if labels is None else links.union(labels.where("id != component")), "links")
