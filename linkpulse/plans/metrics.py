"""Jobs over periodic worker counter reports ``worker_metrics``.

Reports with the same ``report_id`` are repeated deliveries of one report and
are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.aggregates import latest_value, weighted_mean
from linkpulse.operators.ordered import running_aggregates
from linkpulse.sources.tables import read_table


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "worker_metrics").dropDuplicates(["report_id"])


def counter_rates(df: DataFrame) -> DataFrame:
    """``(report_id, worker, component, delta, rate)`` of a cumulative counter.

    Each report is compared with the previous one of its worker and component
    (by ``reported_at``, then ``report_id``); the first report, and one whose
    uptime did not grow (a restart), is compared with zero. The rate is null
    when the uptime difference is 0.

    The previous report is found with a keyed parallel prefix scan (the
    exclusive "last value"), so a worker with a large share of the reports is
    split over tasks.
    """
    scanned = running_aggregates(
        df.select("report_id", "worker", "component", "reported_at", "uptime", "total"),
        ["reported_at", "report_id"],
        [("_prev_total", "total", "last", True), ("_prev_up", "uptime", "last", True)],
        keys=["worker", "component"])
    prev_total, prev_up = F.col("_prev_total"), F.col("_prev_up")
    fresh = prev_up.isNull() | (F.col("uptime") <= prev_up)
    delta = F.when(fresh, F.col("total")).otherwise(F.col("total") - prev_total)
    span = F.when(fresh, F.col("uptime")).otherwise(F.col("uptime") - prev_up)
    return scanned.select("report_id", "worker", "component", delta.cast("long").alias("delta"),
                          F.try_divide(delta.cast("double"), span.cast("double")).alias("rate"))


def counter_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return counter_rates(reports(spark, data_dir))


def throughput_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return (reports(spark, data_dir).groupBy("component")
            .agg(F.sum("acked").cast("long").alias("acked"),
                 F.sum("failed").cast("long").alias("failed"),
                 weighted_mean("avg_latency", "acked").alias("avg_latency")))


def merge_partial_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_value(reports(spark, data_dir), ["component", "worker"], "total",
                          ["reported_at", "report_id"])
    return latest.groupBy("component").agg(F.sum("total").cast("long").alias("total"))


# -- DuckDB statements of what the queries return (tables are views by name) ----

_REPORTS = """rep AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id) AS rn FROM worker_metrics) WHERE rn = 1)"""

COUNTER_RATE_SQL = f"""
WITH {_REPORTS},
l AS (
  SELECT report_id, worker, component, uptime, total,
         lag(uptime) OVER w AS pu, lag(total) OVER w AS pt
  FROM rep WINDOW w AS (PARTITION BY worker, component ORDER BY reported_at, report_id)),
d AS (
  SELECT report_id, worker, component,
         CASE WHEN pu IS NULL OR uptime <= pu THEN total ELSE total - pt END AS delta,
         CASE WHEN pu IS NULL OR uptime <= pu THEN uptime ELSE uptime - pu END AS span
  FROM l)
SELECT report_id, worker, component, CAST(delta AS BIGINT) AS delta,
       CASE WHEN span = 0 THEN NULL ELSE delta::DOUBLE / span END AS rate
FROM d
"""

THROUGHPUT_SUMMARY_SQL = f"""
WITH {_REPORTS}
SELECT component, CAST(sum(acked) AS BIGINT) AS acked, CAST(sum(failed) AS BIGINT) AS failed,
       CASE WHEN sum(acked) FILTER (WHERE avg_latency IS NOT NULL) = 0 THEN NULL
            ELSE sum(avg_latency * acked) FILTER (WHERE avg_latency IS NOT NULL)
                 / sum(acked) FILTER (WHERE avg_latency IS NOT NULL) END AS avg_latency
FROM rep GROUP BY component
"""

MERGE_PARTIAL_COUNTS_SQL = f"""
WITH {_REPORTS},
latest AS (
  SELECT component, worker, total,
         row_number() OVER (PARTITION BY component, worker
                            ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM rep)
SELECT component, CAST(sum(total) AS BIGINT) AS total FROM latest WHERE rn = 1 GROUP BY component
"""

ORACLES = {
    "counter_rate": COUNTER_RATE_SQL,
    "throughput_summary": THROUGHPUT_SUMMARY_SQL,
    "merge_partial_counts": MERGE_PARTIAL_COUNTS_SQL,
}
