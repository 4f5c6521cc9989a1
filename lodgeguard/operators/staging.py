"""Staging folders that stopped runs left in a storage, found from a listing of its paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# OUTPUT.staging-RUN, where RUN is ASCII letters and digits.
STAGING_PATH = r"(?s)\A(.+)\.staging-[A-Za-z0-9]+\z"


def stale_staging_folders(listing: DataFrame) -> DataFrame:
    """Per staging folder: its output, files, bytes, last change and age when the listing was made.

    ``listing`` has path, is_folder, bytes, modified and listed_at.  Each row names the staging
    folders above it by its own path, so contents are summed in one aggregation without a join.
    A run that is still writing is listed too, with a small age.  Nothing in the storage changes.
    """
    folder, path = F.coalesce("is_folder", F.lit(False)), F.col("path")
    parts = F.split(path, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = F.when(F.size(parts) > 1, F.filter(above, lambda p: p.rlike(STAGING_PATH)))
    itself = listing.where(folder & path.rlike(STAGING_PATH)).select(
        path.alias("staging_path"), "modified", F.lit(True).alias("listed"), F.lit(0).alias("files"), F.lit(0).cast("bigint").alias("size"))
    content = listing.select(
        F.explode(above).alias("staging_path"), "modified", F.lit(False).alias("listed"), F.when(folder, 0).otherwise(1).alias("files"),
        F.when(folder, 0).otherwise(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("size"))
    found = itself.union(content).groupBy("staging_path").agg(
        F.max("listed").alias("listed"), F.sum("files").alias("file_count"), F.sum("size").alias("total_bytes"), F.max("modified").alias("last_modified"))

    def micros(column: str) -> F.Column:
        return F.unix_micros(F.col(column).cast("timestamp"))
    listed_at = listing.agg(F.max(micros("listed_at"))).first()[0]
    return found.where("listed").select(
        "staging_path", F.regexp_extract("staging_path", STAGING_PATH, 1).alias("output_path"), "file_count", "total_bytes", "last_modified",
        ((F.lit(listed_at).cast("bigint") - micros("last_modified")) / 3_600_000_000).alias("age_hours"))
