"""Large groups of near copies: all are found, and the work grows with their number, not its square."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lodgeguard.llm import grouping, ngram_join


def copies(n: int) -> list[tuple]:
    """Made-up near copies of one text, some of which are linked only through others, and unrelated texts with its beginning."""
    rng = random.Random(n)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        words = list(base)
        for at in rng.sample(range(300), rng.choice([1, 2, 4])):
            words[at] = f"x{i}y{at}"
        rows.append((i, " ".join(words)))
    return rows + [(n + i, " ".join([*base[:200], *(f"u{i}v{k}" for k in range(150))])) for i in range(10)]


def test_classes_equal_all_pairs_and_comparisons_grow_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BLOCK", 16)
    monkeypatch.setattr(grouping, "OUTLINED", 16)
    dealt = {}
    for n in (150, 600):
        rows = copies(n)
        sets = [ngram_join.shingle_set(text.encode(), 5) for _, text in rows]
        shared = ngram_join._overlaps(sets, sets)
        sizes = np.array([len(s) for s in sets])
        moved, roots = grouping.forest(100 * shared >= 80 * (sizes[:, None] + sizes - shared), np.arange(len(rows)))
        expected = {**{i: i for i, _ in rows}, **dict(zip(moved.tolist(), roots.tolist()))}
        compared = grouping._rows_compared
        counts = dealt.setdefault(n, [])
        with monkeypatch.context() as patch:
            patch.setattr(grouping, "_rows_compared", lambda df, compare: counts.append(df.select(F.sum(F.size("members"))).first()[0] or 0) or compared(df, compare))
            found = ngram_join.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"), width=5, percent=80)
            assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected
    assert sum(dealt[600]) < 8 * sum(dealt[150])
