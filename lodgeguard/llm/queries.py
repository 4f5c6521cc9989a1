"""Ready-made corpus queries over a folder of ``<table>.parquet``, each over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodgeguard.llm.decontamination import benchmark_hits
from lodgeguard.llm.filter_audit import filter_interactions, text_failures
from lodgeguard.llm.line_dedup import repeated_lines, without_lines
from lodgeguard.llm.mixing import mixed
from lodgeguard.llm.ngram_join import similarity_classes
from lodgeguard.llm.secret_scan import secret_spans
from lodgeguard.sources.intermediate import stored
from lodgeguard.llm.suffix_dedup import repeated_passages
from lodgeguard.llm.toxicity import TOXIC, toxicity_scores, train_on_labels
from lodgeguard.llm.url_filter import judged_urls
from lodgeguard.llm.vector_search import nearest_vectors
from lodgeguard.sources.tables import TableSet

# Hosts and paths with a settled verdict; the longest rule that fits a page wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 90% of their 3-word shingles."""
    return similarity_classes(TableSet(spark, data_dir).table("documents"), width=3, percent=90)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, and a digest of the items they come from."""
    tables = TableSet(spark, data_dir)
    hits = benchmark_hits(tables.table("documents"), tables.table("benchmark"))
    return hits.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       _sha256(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    tables = TableSet(spark, data_dir)
    docs = tables.table("documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_on_labels(docs, tables.table("labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling quality of labelled documents: good ones count double."""
    return TableSet(spark, data_dir).table("labels").where("quality is not null").select("doc_id", (1 + F.col("quality")).alias("quality"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed by weights 1, 2, 3 in turn."""
    return mixed(TableSet(spark, data_dir).table("documents"), quality=label_quality(spark, data_dir))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and digest of secrets in plain text, and all spans with decoded ones."""
    found = secret_spans(TableSet(spark, data_dir).table("documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), _sha256(joined("plain")).alias("base_sha256"), joined("spans").alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages whose labels are toxic or of low quality teach the mined rules."""
    tables = TableSet(spark, data_dir)
    labels = tables.table("labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judged_urls(tables.table("pages"), labels, URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(TableSet(spark, data_dir).table("embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without bytes in passages of 200 bytes that repeat anywhere in the corpus."""
    docs = TableSet(spark, data_dir).table("documents")
    cut = stored(repeated_passages(docs).select("doc_id", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256")), "cut")
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), _sha256(text).alias("whole"))
    return (whole.join(cut, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("kept_sha256", "whole").alias("kept_sha256")))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removal of boilerplate lines: lines removed and a digest of what is left."""
    docs = TableSet(spark, data_dir).table("documents")
    found = stored(repeated_lines(docs), "repeated")
    removed = found.select("doc_id", F.size("lines").cast("long").alias("n_removed"))
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = without_lines(docs, found).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), _sha256(text).alias("kept_sha256"))
    return digests.join(removed, "doc_id", "left").select("doc_id", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "n_bytes", "kept_sha256")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they may run."""
    tables = TableSet(spark, data_dir)
    labels = (tables.table("labels").groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return filter_interactions(text_failures(tables.table("documents")).join(labels, "id", "left"))
