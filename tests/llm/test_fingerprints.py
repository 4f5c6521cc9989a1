"""Fingerprints: order-independent, homomorphic, and alike for texts that share paragraphs (all made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodgeguard.llm.fingerprints import as_text, fingerprint, likeness, with_added, with_removed


def paragraphs(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12)) + "." for _ in range(n)]


def pairs(spark, rows):
    return spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))


def test_equal_for_the_same_paragraphs_in_any_order_only(spark):
    lines = paragraphs(30, 1)
    rows = [("\n".join(lines), "\n".join(reversed(lines))), ("\n".join(lines), "\n".join([*lines, lines[0]])), (None, ""), ("", "\n"), ("x", "x "), ("é" * 50_000, "é" * 50_001)]
    assert [r[0] for r in pairs(spark, rows).select(F.col("a") == F.col("b")).collect()] == [True, False, True, False, False, False]


def test_paragraphs_are_added_and_taken_away(spark):
    first, second = "\n".join(paragraphs(20, 2)), "\n".join(paragraphs(7, 3))
    both = spark.range(1).select(*[fingerprint(F.lit(text)).alias(name) for name, text in (("a", first), ("b", second), ("all", second + "\n" + first))])
    assert both.select(with_added(F.col("a"), F.col("b")) == F.col("all"), with_removed(F.col("all"), F.col("b")) == F.col("a")).first() == (True, True)


def test_likeness_follows_the_shared_share(spark):
    base, other = paragraphs(400, 4), paragraphs(400, 5)
    rows = [("\n".join(base), "\n".join(base[:400 - cut] + other[:cut])) for cut in (0, 40, 200, 400)]
    near = [r[0] for r in pairs(spark, rows).select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and all(abs(value - share) < 0.25 for value, share in zip(near, (1, 0.9, 0.5, 0)))
    assert all(0 <= value <= 1 for value in near)


def test_digits_have_a_fixed_width(spark):
    lengths = spark.createDataFrame([("a",), (None,), ("b\nc",)], "t string").select(F.length(as_text(fingerprint(F.col("t")))))
    assert len({r[0] for r in lengths.collect()}) == 1
