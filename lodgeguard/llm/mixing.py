"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a token budget from its weight.  A budget beyond the source's size is filled by
complete epochs first; the rest is taken in the order of Efraimidis-Spirakis keys, exponential
variates divided by document quality, so better documents tend to come first.  The prefix sum
that finds where the budget ends runs over key ranges, and only the range in which a source's
budget ends is sorted, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeguard.llm.storage import free_name
from lodgeguard.sources.intermediate import stored

# Key ranges per level of the prefix sum; two levels split a source into RANGES ** 2 ranges.
RANGES = 1000
WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sizes`` with ``weight``: the given weights in turn, sources by code point, null last."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*map(F.lit, weights))
    # One row per source: the window runs over the list of sources, not over documents.
    return sizes.withColumn("weight", values[(F.row_number().over(ordered) - 1) % len(weights)])


def source_targets(sizes: DataFrame, total: float, max_epochs: int = 3) -> DataFrame:
    """Share ``total`` words over sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has source, source_size and weight.  What a full source cannot take is shared
    again by weight among the others.  With sources ordered by how soon they fill up, those
    that fill up are a prefix; the highest level that its own source can take is the one wanted.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    fills = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(total) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(rest)
    everywhere = Window.partitionBy()
    return (sizes.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everywhere))
            .withColumn("target", F.coalesce(F.least(cap.cast("double"), F.col("level") * F.col("weight")), cap.cast("double")))
            .drop("level"))


def _budget_ranges(rows: DataFrame, key: str, before: Column) -> DataFrame:
    """Per source and range of ``key``: the words of the source's earlier ranges."""
    earlier = Window.partitionBy("source_id").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("source_id", key).agg(F.sum("size").alias("words"), F.first(before).alias("start"))
            .withColumn("start", F.col("start") + F.coalesce(F.sum("words").over(earlier), F.lit(0))))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          quality: DataFrame | None = None, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
          share: float = 1.0, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id_col``, size (words of the text, null: 0), source_size, target (words the source
    should give) and taken (words taken, repeats counted).  The document at which a budget ends
    is taken in part, so each source meets its target to the word.  ``quality`` may give
    ``id_col`` and a positive ``quality``; documents without one count as 1.  Equal inputs give
    equal results, in any partitioning.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = (sized.agg(F.sum("size")).first()[0] or 0) * share
    targets = stored(source_targets(repeating_weights(sizes, weights), total, max_epochs)
                     .withColumn("source_id", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
                     .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                     .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "targets")

    # u is uniform in (0, 1); -ln(u) / quality is exponential, and 1 - exp(-key) spreads it over (0, 1) again.
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    if quality is None:
        keyed = sized.withColumn("quality", F.lit(1.0))
    else:
        keyed = sized.join(quality.select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("quality")), "id", "left")
    rank = 1 - F.pow(uniform, 1 / F.coalesce("quality", F.lit(1.0)))
    keyed = stored(keyed.withColumn("source_id", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
                   .select("id", "source_id", "size", rank.alias("key"))
                   .withColumn("coarse", F.floor(F.col("key") * RANGES))
                   .withColumn("fine", F.floor(F.col("key") * RANGES * RANGES)), "keyed")

    budgets = targets.select("source_id", "source_size", "target", "epochs", "budget")
    ends = (F.col("start") < F.col("budget")) & (F.col("start") + F.col("words") >= F.col("budget"))
    coarse = _budget_ranges(keyed, "coarse", F.lit(0).cast("long")).join(F.broadcast(budgets), "source_id").where(ends)
    # One range per source holds the end of its budget; only that range is looked at more closely.
    inside = keyed.join(F.broadcast(coarse.select("source_id", "coarse", "start")), ["source_id", "coarse"])
    fine = (_budget_ranges(inside, "fine", F.col("start")).join(F.broadcast(budgets.select("source_id", "budget")), "source_id").where(ends))
    last = keyed.join(F.broadcast(fine.select("source_id", "fine", "start")), ["source_id", "fine"])
    running = Window.partitionBy("source_id").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(last.withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(running), F.lit(0)))
                   .join(F.broadcast(budgets.select("source_id", "budget")), "source_id")
                   .select("source_id", F.col("fine").alias("end"), "id",
                           F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("start"))).alias("part")), "parts")

    where_ends = parts.select("source_id", "end").distinct()
    extra = (F.when(F.col("budget") <= 0, 0).when(F.col("end").isNull() | (F.col("fine") < F.col("end")), F.col("size"))
             .when(F.col("fine") == F.col("end"), F.coalesce("part", F.lit(0))).otherwise(0))
    return (keyed.join(F.broadcast(budgets), "source_id").join(F.broadcast(where_ends), "source_id", "left")
            .join(parts.select("id", "part"), "id", "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken")))


def materialised(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, with its ``epoch``, from 1.

    Documents that are not taken have no row.  A document taken in part keeps the first words.  If
    ``docs`` has a column ``epoch``, the new one is named ``epoch_``.
    """
    own, size, taken, epoch = (free_name(docs, name) for name in ("__id", "__size", "__taken", "epoch"))
    # The mix has a row for each document, so it is never small: the texts are shuffled, but not sorted.
    used = mix.select(F.col(id_col).alias(own), F.col("size").alias(size), F.col("taken").alias(taken)).where(F.col(taken) > 0).hint("shuffle_hash")
    epochs = F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)).cast("int"))
    words = (F.col(taken) - (F.col(epoch) - 1) * F.col(size)).cast("int")
    first_words = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), 1, words), " ")
    return (docs.join(used, F.col(id_col) == F.col(own)).withColumn(epoch, F.explode(epochs))
            .withColumn(text_col, F.when(words >= F.col(size), F.col(text_col)).otherwise(first_words))
            .select(*docs.columns, epoch))
