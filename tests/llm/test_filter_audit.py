"""The audit of filter orders against a plain count over all orders, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from lodgeguard.llm.filter_audit import COUNTS, filter_interactions, text_failures

SCHEMA = "doc_id long, text string, source string, id string, words int"


def rows() -> list[tuple]:
    """Texts that fail filters in many combinations, with copies, nulls, an empty and a long one."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "A B C", "x" * 100_000, "same " * 300]
    for _ in range(60):
        words = [rng.choice(["lorem", "Ipsum", "DOLOR", "a|b", "sit"]) + (str(rng.randrange(500)) if rng.random() < 0.7 else "") for _ in range(rng.choice([5, 250]))]
        texts.append(" ".join(words[:rng.choice([3, 250])]))
    texts += texts[6:16]
    return [(i, text, rng.choice(["s1", "s2", "", None]), "x", i) for i, text in enumerate(texts)]


def failed(text: str, copied: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": re.search("[#$%&*|]", text), "E": copied}
    return {name for name, fails in tests.items() if fails}


def test_every_order_equals_a_plain_count(spark):
    expected, seen = {}, set()
    for i, text, part, *_ in rows():
        text = text or ""
        fails, flags = failed(text, text in seen), (i % 3 == 0, i % 5 == 0)
        seen.add(text)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                counts = expected.setdefault((part or "", "".join(order), step), [0] * 6)
                removed = name in fails and not gone
                for at, hit in enumerate((not gone and name not in fails, removed, gone and name in fails, fails == {name}, removed and flags[0], removed and flags[1])):
                    counts[at] += hit
                gone = gone or name in fails
    totals = {}
    for (part, order, step), counts in expected.items():
        totals[part, order[step - 1]] = totals.get((part, order[step - 1]), 0) + counts[1]
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    found = filter_interactions(text_failures(docs).withColumn("good", F.col("id") % 3 == 0).withColumn("toxic", F.col("id") % 5 == 0))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in found.collect()}
    assert got == {key: (*counts, totals[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_rows_without_id_copy_nothing_and_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([(None, "t", "s", "x", 1), (None, "t", "s", "x", 1), (4, "t", "s", "x", 1), (9, "t", "s", "x", 1)], SCHEMA)
    assert sorted("E" in r["failed"] for r in text_failures(docs).collect()) == [False, False, False, True]
    none = text_failures(docs.limit(0)).withColumn("good", F.lit(None).cast("boolean")).withColumn("toxic", F.lit(True))
    assert filter_interactions(none).count() == 0
