"""The corpus pipeline: raw documents to a clean, deduplicated and mixed training corpus.

Rows count as documents of their own even if they share an id or have none; equal texts among
them are settled as near duplicates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodgeguard.llm.decontamination import decontaminated
from lodgeguard.llm.line_dedup import repeated_lines, without_lines
from lodgeguard.llm.mixing import materialised, mixed
from lodgeguard.llm.ngram_join import similarity_classes
from lodgeguard.llm.queries import label_quality
from lodgeguard.llm.storage import broadcast_if_small, with_row_ids
from lodgeguard.sources.intermediate import stored
from lodgeguard.llm.toxicity import train_on_labels, without_toxic
from lodgeguard.sources.tables import TableSet

# Share of common 5-word shingles from which documents are near duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return without_toxic(docs, train_on_labels(docs, TableSet(spark, data_dir).table("labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that recur across the corpus; near copies stay alike, to be dropped as such."""
    rows, row = with_row_ids(docs)
    repeated = stored(repeated_lines(rows, id_col=row, copy_percent=NEAR_PERCENT), "repeated")
    return without_lines(rows, repeated, id_col=row).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    rows, row = with_row_ids(docs)
    kept = similarity_classes(rows, id_col=row, width=5, percent=NEAR_PERCENT).where(F.col("component_id") == F.col(row)).select(row)
    return rows.join(broadcast_if_small(stored(kept, "kept")), row, "left_semi").select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of test items; those that mostly consist of them are dropped."""
    return decontaminated(docs, TableSet(spark, data_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, with its epoch."""
    rows, row = with_row_ids(docs)
    quality = label_quality(spark, data_dir).withColumnRenamed("doc_id", row)
    mix = mixed(rows, id_col=row, quality=quality)
    return materialised(rows, stored(mix, "mix"), id_col=row).drop(row)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = TableSet(spark, data_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
