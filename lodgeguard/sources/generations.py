"""A stored table whose partitions are replaced one by one, without touching the others.

Every write adds a *generation*: a folder of its own with the partitions that it brings.  A small log then
names, for each partition, the generation that holds it.  The log entry is written last and in one file,
so a reader sees all of an update or nothing of it, and a run that stops part-way leaves the table as it was.
Earlier generations stay in place for readers that already opened them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from lodgeguard.sources import fs

LOG_SCHEMA = "partition string, version bigint, generation string"
# The name of the folder for rows without a value in the partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class GenerationTable:
    """The table in folder ``path``, partitioned by the column ``by`` (whole numbers or null), with rows of ``schema``."""

    spark: SparkSession
    path: str
    by: str
    schema: StructType

    def _folder(self, value: int | None) -> str:
        return f"{self.by}={NO_VALUE if value is None else value}"

    def current(self) -> dict[str, tuple[int, str]]:
        """For every partition folder, the version that last wrote it and its generation (empty if it has no rows)."""
        if not fs.exists(self.spark, f"{self.path}/log"):
            return {}
        latest = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").groupBy("partition").agg(
            F.max(F.struct("version", "generation")).alias("last"))
        return {row["partition"]: tuple(row["last"]) for row in latest.collect()}

    def read(self, values: Iterable[int | None] | None = None) -> DataFrame:
        """The rows of the table, or of the partitions named by ``values`` only."""
        wanted = None if values is None else {self._folder(value) for value in values}
        paths = [f"{self.path}/data/generation={generation}/{folder}" for folder, (_, generation) in self.current().items()
                 if generation and (wanted is None or folder in wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths).select(*self.schema.names)

    def replace(self, rows: DataFrame, values: Iterable[int | None]) -> None:
        """Make ``rows`` the whole content of the partitions ``values``; those without rows become empty."""
        folders = {self._folder(value) for value in values}
        if not folders:
            return
        before, generation = self.current(), uuid.uuid4().hex
        target = f"{self.path}/data/generation={generation}"
        rows.select(*self.schema.names).write.partitionBy(self.by).parquet(target)
        written = {name for name in fs.list_names(self.spark, target) if name.startswith(f"{self.by}=")}
        if not written <= folders:
            raise ValueError(f"rows outside the partitions to replace: {sorted(written - folders)}")
        version = 1 + max((version for version, _ in before.values()), default=0)
        entries = [(folder, version, generation if folder in written else "") for folder in sorted(folders)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
