"""Single rows and extra columns that must not harm a job (all texts are made up)."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeguard.llm import chat, secret_scan
from lodgeguard.sources.intermediate import stored

EXTRA = ["__id", "__row", "epoch", "__hit_words", "__lines", "__size", "__taken", "id"]


@pytest.mark.parametrize("role", ["r" * 1_000_000, "\\" * 200_000 + "\n<|", "a\\n\nb\\", "\\|<\\|"])
def test_any_role_is_read_back(spark, role):
    rows = chat.chat_segments(spark.createDataFrame([(1, 0, role, "x\\n\n")], "conv_id long, turn int, role string, text string"))
    assert [tuple(t) for t in rows.select(chat.read_turns(chat.formatted_text(F.col("segments")))).first()[0]] == [(role, "x\\n\n")]


def test_long_text_that_looks_compressed_everywhere():
    start = time.monotonic()
    assert secret_scan.find_secrets("eJw_" * 500_000) == []
    assert time.monotonic() - start < 30


def test_extra_columns_pass_through_every_stage(spark, tmp_path):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) + "\nSubscribe to our newsletter and read the terms." for i in range(12)] + [None, ""]
    rows = [(i, text, f"s{i % 2}", *[f"{name} of {i}" for name in EXTRA]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in EXTRA))
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", texts[3].split("\n")[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        found = docs.collect()
        assert found and all(row[column] == f"{column} of {row['doc_id']}" for row in found for column in EXTRA)
    assert docs.columns == ["doc_id", "text", "source", *EXTRA, "epoch_"]
