"""Booking files in and partitioned output files out.

Avro is read and written through Spark's built-in Avro file format.  Its short
name ``avro`` is registered only when the Avro module is deployed as a package,
so the format is addressed by its class name, which works whenever the module's
classes are on the class path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeguard.sources import fs

# Spark's Avro file format, by class name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
# What follows an output's name, before the name of the run, in the name of a staging folder.
STAGING = ".staging-"


def avro_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a folder of Avro files with their embedded schema (or ``schema`` when given)."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_bookings(spark: SparkSession, path: str, file_format: str = AVRO, schema: StructType | None = None) -> DataFrame:
    """Read the booking export in ``file_format`` (Avro by default, Parquet or any Spark source)."""
    if file_format in ("avro", AVRO):
        return avro_scan(spark, path, schema)
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def partitioned_sink(df: DataFrame, path: str, by: str = "check_in_year", mode: str = "errorifexists",
                     file_format: str = AVRO) -> None:
    """Write ``df`` as one folder per value of ``by``; null values go to Spark's default partition.

    Each task writes the partitions it holds, so a year is spread over many
    writers rather than funnelled through one.
    """
    df.write.mode(mode).partitionBy(by).format(file_format).save(path)


class OutputExistsError(RuntimeError):
    """The target folder already holds a completed output."""


class IncompleteOutputError(RuntimeError):
    """The target folder exists but holds no completed output."""


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise when ``path`` exists, whether or not it holds a completed output."""
    if fs.exists(spark, path):
        if fs.is_complete(spark, path):
            raise OutputExistsError(f"output already exists: {path}")
        raise IncompleteOutputError(f"{path} exists without a completed output; it was not written by an atomic publish")


def publish_atomically(df: DataFrame, path: str, by: str = "check_in_year", file_format: str = AVRO) -> str:
    """Write ``df`` partitioned by ``by`` so that ``path`` appears only when complete.

    The rows are written to a staging folder beside the target and moved into
    place with one rename after Spark has committed every task, so readers never
    see a partial output.  A completed earlier output is never overwritten.  A
    run that stopped part-way leaves only its own staging folder, never the
    target, so a rerun simply writes again.  The staging folder of this run is
    removed if this run fails.
    """
    target = path.rstrip("/")
    spark = df.sparkSession
    refuse_existing(spark, target)
    staging = f"{target}{STAGING}{uuid.uuid4().hex[:12]}"
    fs.make_parent(spark, target)
    try:
        partitioned_sink(df, staging, by=by, mode="errorifexists", file_format=file_format)
        if not fs.rename(spark, staging, target):
            raise OutputExistsError(f"could not move the finished output into place: {target}")
    except BaseException:
        fs.remove_own(spark, staging)
        raise
    return target


def stale_staging_folders(spark: SparkSession, path: str) -> list[str]:
    """Staging folders left beside ``path`` by runs that stopped before publishing."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    prefix = f"{name}{STAGING}"
    return [f"{parent}/{n}" for n in fs.list_names(spark, parent) if n.startswith(prefix)]
