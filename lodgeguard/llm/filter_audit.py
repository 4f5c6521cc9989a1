"""How text filters interact: what each of them removes, in every order in which they may run.

Each text is reduced to the list of filters that it fails.  Texts failing the same filters fare alike in
every order, so only the counts of such cells are folded over the orders: a handful of rows, however
large the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from lodgeguard.sources.intermediate import stored

# What is counted after each step of an order.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
WORD_BREAK = r"[\x20\x09-\x0D]+"
# Texts are measured against these by ``text_failures``.
TEXT_FILTERS = ("A", "B", "C", "D", "E")


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The filters that each text fails: id, part and ``failed``, an array of names.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2% of the characters are
    A-Z.  D: has one of ``#$%&*|``.  E: a row with a smaller id has the same text.  A null text or part
    counts as empty.  A row without id comes after all others and copies none, so it never fails E.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"),
                       F.filter(F.split(text, WORD_BREAK), lambda w: w != "").alias("words"))
    n_words = F.size("words")
    failures = {"A": n_words < 200, "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
                "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    named = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in failures.items()]))
    judged = stored(read.select("id", "part", named.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "judged")
    # Each text's smallest id, joined by text and id, so that the copies of one text are not a hot key.
    first = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copies = F.col("first").isNull() & F.col("id").isNotNull()
    return (judged.join(first, ["digest", "id"], "left")
            .select("id", "part", F.when(copies, F.array_append("failed", F.lit("E"))).otherwise(F.col("failed")).alias("failed")))


def _steps(order: Column, n_filters: int) -> Column:
    """What one order does to a cell of texts that fail the same filters: an entry for each step."""
    fields = "array<struct<filter_order:string,step:int," + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"

    def step(state: Column, name: Column) -> Column:
        fails, gone = F.array_contains("failed", name), state["gone"]

        def counted(column: str, condition: Column) -> Column:
            return F.when(condition, F.col(column)).otherwise(F.lit(0)).cast("bigint")
        # A text is removed by the first filter that it fails, and each of them is first equally often.
        share = F.lit(factorial(n_filters)) / F.size("failed")
        entry = F.struct(order, F.size(state["steps"]) + 1, counted("n", ~fails & ~gone), counted("n", fails & ~gone), counted("n", fails & gone),
                         counted("n", fails & (F.size("failed") == 1)), counted("good", fails & ~gone), counted("toxic", fails & ~gone),
                         F.when(fails, F.col("n") * F.round(share).cast("bigint")).otherwise(F.lit(0)))
        return F.struct((fails | gone).alias("gone"), F.concat(state["steps"], F.array(entry).cast(fields)).alias("steps"))
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(fields).alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])


def filter_interactions(failures: DataFrame, filters: Sequence[str] = TEXT_FILTERS) -> DataFrame:
    """The effect of every filter at every step of every order, for each part.

    ``failures`` has part, ``failed`` (names of one letter), and the flags good and toxic.  Returns
    part, filter_order, step (from 1; its filter is that letter of the order) and counts: texts kept after
    the step, removed by it, redundant (failing, but removed before), failing this filter only, good and
    toxic ones removed, and ``shapley``, the filter's removals summed over all orders.  An empty table has no parts.
    """
    def marked(flag: str) -> Column:
        return F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias(flag)
    cells = failures.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), marked("good"), marked("toxic"))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    effects = F.flatten(F.transform(orders, lambda order: _steps(order, len(filters))))
    return (cells.select("part", F.inline(effects)).groupBy("part", "filter_order", "step")
            .agg(*[F.sum(name).cast("bigint").alias(name) for name in COUNTS]))
