"""Per-batch extremes over device and vehicle readings ``vehicle_readings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_readings")


def _least(row: Column, value: Column) -> Column:
    """The ``row`` with the least ``value``, ties to the smallest ``reading_id``; nulls skipped."""
    return F.min_by(row, F.when(value.isNotNull(), F.struct(value, F.col("reading_id"))))


def _greatest(row: Column, value: Column) -> Column:
    """The ``row`` with the greatest ``value``, ties to the smallest ``reading_id``; nulls skipped."""
    return F.max_by(row, F.when(value.isNotNull(), F.struct(value, -F.col("reading_id"))))


def device_extremes(df: DataFrame) -> DataFrame:
    """Per batch, the readings with the least and the greatest ``count``."""
    row = F.struct("reading_id", "device_id", "count")
    agg = (df.groupBy("batch_id")
           .agg(_least(row, F.col("count")).alias("lo"), _greatest(row, F.col("count")).alias("hi")))
    return agg.select("batch_id",
                      F.col("lo.reading_id").alias("min_reading_id"),
                      F.col("lo.device_id").alias("min_device_id"),
                      F.col("lo.count").alias("min_count"),
                      F.col("hi.reading_id").alias("max_reading_id"),
                      F.col("hi.device_id").alias("max_device_id"),
                      F.col("hi.count").alias("max_count"))


def min_max_devices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_extremes(readings(spark, data_dir))


def vehicle_extremes(df: DataFrame) -> DataFrame:
    """Per batch, the slowest, fastest, least and most efficient vehicle (reading ids)."""
    rid = F.col("reading_id")
    speed = F.col("vehicle.max_speed")
    eff = F.col("vehicle.efficiency")
    return (df.groupBy("batch_id")
            .agg(_least(rid, speed).alias("slowest"), _greatest(rid, speed).alias("fastest"),
                 _least(rid, eff).alias("least_efficient"),
                 _greatest(rid, eff).alias("most_efficient")))


def min_max_vehicles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_extremes(readings(spark, data_dir))


# -- DuckDB statements of what the queries return (tables are views by name) ----

MIN_MAX_DEVICES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count, reading_id) AS lo,
            row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, reading_id) AS hi
  FROM vehicle_readings)
SELECT a.batch_id, a.reading_id AS min_reading_id, a.device_id AS min_device_id,
       a.count AS min_count, b.reading_id AS max_reading_id, b.device_id AS max_device_id,
       b.count AS max_count
FROM r a JOIN r b ON a.batch_id = b.batch_id AND a.lo = 1 AND b.hi = 1
"""


def _pick_sql(field: str, direction: str) -> str:
    return (f"(SELECT reading_id FROM vehicle_readings v WHERE v.batch_id = b.batch_id "
            f"AND v.vehicle.{field} IS NOT NULL "
            f"ORDER BY v.vehicle.{field} {direction}, reading_id LIMIT 1)")


MIN_MAX_VEHICLES_SQL = f"""
SELECT batch_id, {_pick_sql('max_speed', 'ASC')} AS slowest,
       {_pick_sql('max_speed', 'DESC')} AS fastest,
       {_pick_sql('efficiency', 'ASC')} AS least_efficient,
       {_pick_sql('efficiency', 'DESC')} AS most_efficient
FROM (SELECT DISTINCT batch_id FROM vehicle_readings) b
"""

ORACLES = {
    "min_max_devices": MIN_MAX_DEVICES_SQL,
    "min_max_vehicles": MIN_MAX_VEHICLES_SQL,
}
