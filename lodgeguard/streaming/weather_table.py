"""A table of daily temperatures per place, kept current while the weather topic arrives.

Readings can arrive weeks late, and producers send some of them again after any time, so no watermark could say
when a day is complete.  The job therefore stores the readings themselves, by month.  Every micro-batch adds
its readings and works out the months again that it touched.  Repeats count once because readings are
compared by content, which also makes it harmless if a batch runs again after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgeguard.operators.weather import daily_temperatures, temperature_readings
from lodgeguard.sources.generations import GenerationTable
from lodgeguard.sources.intermediate import stored
from lodgeguard.streaming.runner import start_query

DAILY_SCHEMA = ("lat double, lng double, weather_date date, reading_count bigint, mean_tmpr_c double, min_tmpr_c double, max_tmpr_c double, month int")
READING_SCHEMA = "lat double, lng double, weather_date date, avg_tmpr_c double, month int"


@dataclass(frozen=True)
class WeatherTable:
    """The daily table, its readings and the progress of the stream, all in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def table(self) -> GenerationTable:
        return GenerationTable(self.spark, f"{self.folder}/daily", "month", StructType.fromDDL(DAILY_SCHEMA))

    def _add(self, messages: DataFrame, _batch_id: int) -> None:
        month = (F.year("weather_date") * 100 + F.month("weather_date")).cast("int")
        arrived = stored(temperature_readings(messages).withColumn("month", month), "readings")
        months = [row[0] for row in arrived.select("month").distinct().collect()]
        if not months:
            return
        arrived.write.mode("append").partitionBy("month").parquet(f"{self.folder}/readings")
        known = self.spark.read.schema(READING_SCHEMA).parquet(f"{self.folder}/readings").where(F.col("month").isin(months))
        self.table.replace(daily_temperatures(known).withColumn("month", month), months)

    def start(self, messages: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Take in the stream ``messages`` from where the last run stopped."""
        return start_query(messages.writeStream.foreachBatch(self._add), None, f"{self.folder}/checkpoint", available_now)

    def read(self) -> DataFrame:
        """lat, lng, weather_date, reading_count, and mean, least and greatest temperature."""
        return self.table.read().drop("month")
