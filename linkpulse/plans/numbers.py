"""Jobs over the numeric tuple stream ``number_stream``.

Arrival order is ``(received_at, msgid)``; copies of a repeated row tie on it
and are identical, so which copy takes which ordinal does not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.aggregates import exact_rank_values
from linkpulse.operators.ordered import (block_windows, count_blocks, count_windows, running_aggregates,
                                         with_ordinal)
from linkpulse.operators.sequences import sequence_violations
from linkpulse.operators.windows import to_micros, window_counts, window_starts_micros
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table, stream_table
from linkpulse.streaming.batches import Step, fold_batches, run_to_end, state_dir
from linkpulse.streaming.snapshots import batch_rows, latest_snapshot

ARRIVAL = ["received_at", "msgid"]


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_stream")


def running_sum(df: DataFrame) -> DataFrame:
    """``(ordinal, msgid, value, running_sum)`` in arrival order; nulls add 0."""
    out = running_aggregates(df.select(*ARRIVAL, "value"), ARRIVAL,
                             [("ordinal", None, "count"), ("running_sum", "value", "sum")])
    return out.select("ordinal", "msgid", "value", "running_sum")


def sliding_count_sums(df: DataFrame, size: int = 30, slide: int = 10) -> DataFrame:
    ordered = with_ordinal(df.select(*ARRIVAL, "value"), ARRIVAL)
    return count_windows(ordered, "value", size, slide)


def tumbling_count_sums(df: DataFrame, size: int = 1000) -> DataFrame:
    """``(block_no, count, sum)`` of each full block of ``size`` rows in arrival order."""
    ordered = with_ordinal(df.select(*ARRIVAL, "value"), ARRIVAL)
    return (count_windows(ordered, "value", size, size)
            .select(F.col("window_no").alias("block_no"), F.col("rows").alias("count"), "sum"))


def count_window_step(size: int, slide: int) -> Step:
    """Fires the count windows that a batch completes: ``(window_no, rows, window_sum, total)``.

    The state is one row: how many rows came so far, the total of all windows fired, and
    the sums of the blocks that later windows still need (at most ``size`` rows' worth).
    """
    def step(batch: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        spark = batch.sparkSession
        before = state.first() if state is not None else None
        seen, total, kept = (before["seen"], before["total"], before["kept"]) if before else (0, 0, [])
        ordered = with_ordinal(batch.select(*ARRIVAL, "value"), ARRIVAL).withColumn("ordinal", F.col("ordinal") + seen)
        blocks = count_blocks(ordered, "value", size, slide).unionByName(
            spark.createDataFrame(kept, "_b long, _rows long, _sum long"))
        blocks = materialize(blocks.groupBy("_b").agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum")), "blocks")
        came = blocks.agg(F.sum("_rows")).first()[0] or 0
        now = seen + came - sum(b["_rows"] for b in kept)
        windows = block_windows(blocks, size, slide, now // slide, seen // slide + 1)
        fired = materialize(running_aggregates(windows.withColumnRenamed("sum", "window_sum"), ["window_no"],
                                               [("total", "window_sum", "sum")]), "fired")
        added = fired.agg(F.sum("window_sum")).first()[0] or 0
        needed = F.col("_b") * math.gcd(size, slide) > (now // slide + 1) * slide - size
        state = (blocks.where(needed).agg(F.collect_list(F.struct("_b", "_rows", "_sum")).alias("kept"))
                 .select(F.lit(now).cast("long").alias("seen"), F.lit(total + added).cast("long").alias("total"), "kept"))
        return fired.select("window_no", "rows", "window_sum", (F.col("total") + total).alias("total")), state

    return step


COUNT_WINDOWS = "window_no long, rows long, window_sum long, total long"


def count_windows_stream(rows: DataFrame, size: int, slide: int, out_dir: str, checkpoint: str,
                         available_now: bool = False, every: str = "10 seconds"):
    """Every ``slide`` rows, the sum of the last ``size`` values and the total of all such sums so far.

    An unfinished window goes on in the next batch, also after a restart, so the
    result doesn't depend on how the stream is cut into batches. Batches must follow
    the arrival order.
    """
    return fold_batches(rows, count_window_step(size, slide), out_dir, checkpoint, available_now, every)


def _streamed_count_windows(spark: SparkSession, data_dir: str, name: str, size: int, slide: int) -> DataFrame:
    rows = stream_table(spark, data_dir, "number_stream")
    out = run_to_end(spark, name, lambda out, ck: count_windows_stream(rows, size, slide, out, ck, available_now=True))
    return batch_rows(spark, out, COUNT_WINDOWS)


def tumbling_count_window_sum_query(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    windows = _streamed_count_windows(spark, data_dir, "tumbling_count_window_sum", size, size)
    return windows.select(F.col("window_no").alias("block_no"), F.col("rows").alias("count"), F.col("window_sum").alias("sum"))


TUMBLING_COUNT_WINDOW_SUM_SQL = """
WITH numbered AS (SELECT value, row_number() OVER (ORDER BY received_at, msgid) AS o FROM number_stream)
SELECT (o - 1) // 1000 + 1 AS block_no, count(*) AS count, CAST(coalesce(sum(value), 0) AS BIGINT) AS sum
FROM numbered GROUP BY 1 HAVING count(*) = 1000
"""


def tumbling_count_average(window_sums: DataFrame, block: int = 3) -> DataFrame:
    """``(block_no, avg)``: integer average (toward zero) of each full block of windows."""
    blocks = (window_sums
              .groupBy(F.expr(f"(window_no - 1) div {block} + 1").alias("block_no"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("sum").alias("_t")))
    return (blocks.where(F.col("_n") == block)
            .select("block_no", F.expr(f"_t div {block}").cast("long").alias("avg")))


def cumulative_window_sums(df: DataFrame, size: int = 5, slide: int = 3) -> DataFrame:
    windows = sliding_count_sums(df, size, slide)
    out = running_aggregates(windows.select("window_no", F.col("sum").alias("window_sum")),
                             ["window_no"], [("total", "window_sum", "sum")])
    return out.select("window_no", "window_sum", "total")


def watermarked_sums(df: DataFrame, length: str = "5 seconds", slide: str = "3 seconds",
                     lag: str = "5 seconds") -> DataFrame:
    """Sliding event-time sums that accept a row only while its window is open.

    For each row in arrival order, the watermark is the greatest ``ts`` among
    rows that arrived before it, minus ``lag``. A row counts in a window that
    holds its ``ts`` only if the window ends after that watermark, so a window
    once closed is never revised. The running maximum is a parallel prefix scan.
    """
    return _accepted_sums(df, to_micros(length), to_micros(slide), to_micros(lag))


def _accepted_sums(df: DataFrame, length_us: int, slide_us: int, lag_us: int, greatest: int | None = None) -> DataFrame:
    """``watermarked_sums`` of rows that follow others whose greatest time was ``greatest`` (microseconds)."""
    scanned = running_aggregates(df.select(*ARRIVAL, "ts", "value"), ARRIVAL,
                                 [("_seen", "ts", "max", True)])
    starts = window_starts_micros(F.col("ts"), length_us, slide_us)
    rows = (scanned.where(F.col("value").isNotNull())
            .select("ts", "value", "_seen", F.explode(starts).alias("_start")))
    seen = F.greatest(F.unix_micros("_seen"), F.lit(greatest).cast("long"))  # nulls are skipped
    open_ = seen.isNull() | ((F.col("_start") + F.lit(length_us)) > seen - F.lit(lag_us))
    return (rows.where(open_).groupBy("_start").agg(F.sum("value").cast("long").alias("sum"))
            .select(F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + F.lit(length_us)).alias("window_end"),
                    "sum"))


WINDOW_SUMS = "window_start timestamp, window_end timestamp, sum long"


def watermarked_sum_stream(rows: DataFrame, out_dir: str, checkpoint: str, length: str = "5 seconds",
                           slide: str = "3 seconds", lag: str = "5 seconds",
                           available_now: bool = False, every: str = "10 seconds"):
    """``watermarked_sums`` of a stream, each window written once, when the watermark passes its end.

    The greatest time so far goes from batch to batch and is applied row by row, so the
    result is the same however the stream is cut. ``open_window_sums`` has the windows
    that are still open.
    """
    length_us, slide_us, lag_us = map(to_micros, (length, slide, lag))

    def step(batch: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        greatest = state.first()["greatest"] if state is not None else None
        sums = _accepted_sums(batch, length_us, slide_us, lag_us, greatest)
        if state is not None:
            sums = (sums.unionByName(state.where("sum is not null").drop("greatest"))
                    .groupBy("window_start", "window_end").agg(F.sum("sum").alias("sum")))
        sums = materialize(sums, "window_sums")
        latest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        greatest = max((t for t in (greatest, latest) if t is not None), default=None)
        closed = F.coalesce(F.unix_micros("window_end") <= F.lit(greatest).cast("long") - lag_us, F.lit(False))
        # one row without a window keeps the greatest time when no window is open
        mark = batch.sparkSession.createDataFrame([(None, None, None)], WINDOW_SUMS)
        state = sums.where(~closed).unionByName(mark).withColumn("greatest", F.lit(greatest).cast("long"))
        return sums.where(closed), state

    return fold_batches(rows, step, out_dir, checkpoint, available_now, every)


def open_window_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sums so far of the windows that ``watermarked_sum_stream`` has not closed yet."""
    state = latest_snapshot(spark, state_dir(out_dir))
    return (spark.createDataFrame([], WINDOW_SUMS) if state is None
            else state.where("sum is not null").drop("greatest"))


def stateful_running_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_sum(numbers(spark, data_dir))


def sliding_count_window_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_count_sums(numbers(spark, data_dir))


def tumbling_count_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumbling_count_average(sliding_count_sums(numbers(spark, data_dir)))


def cumulative_window_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_count_windows(spark, data_dir, "cumulative_window_sum", 5, 3).drop("rows")


def watermarked_window_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sums of a finished stream: windows that were closed, and those open at its end."""
    rows = stream_table(spark, data_dir, "number_stream")
    out = run_to_end(spark, "watermarked_window_sum",
                     lambda out, ck: watermarked_sum_stream(rows, out, ck, available_now=True))
    return batch_rows(spark, out, WINDOW_SUMS).unionByName(open_window_sums(spark, out))


def duration_window_count_query(spark: SparkSession, data_dir: str, length: str = "6 seconds",
                                slide: str = "3 seconds") -> DataFrame:
    out = window_counts(numbers(spark, data_dir), "ts", [], length,
                        None if to_micros(length) == to_micros(slide) else slide)
    return out.select("window_start", "window_end", "count")


def sequence_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_violations(numbers(spark, data_dir), "source_id", "seq", ARRIVAL, "msgid")


def latency_stats(df: DataFrame, length: str = "30 seconds", exact: bool = True) -> DataFrame:
    """Per window: n, p99, p99.9, min, max, mean and population deviation of ``latency``.

    Exact percentiles are the ``ceil(p n)``-th smallest values, found from
    counts per distinct latency; the approximate form uses
    ``percentile_approx`` and also runs on streams.
    """
    win = F.window("ts", f"{to_micros(length)} microseconds")
    vals = df.where(F.col("latency").isNotNull())
    if df.isStreaming:
        vals = vals.withWatermark("ts", f"{to_micros(length)} microseconds")
    base = vals.groupBy(win.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("latency").alias("min"), F.max("latency").alias("max"),
        F.avg("latency").alias("mean"), F.stddev_pop("latency").alias("stddev"),
        *([] if exact else [F.percentile_approx("latency", [0.99, 0.999], 100000).alias("_p")]))
    base = base.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "n", "min", "max", "mean", "stddev", *([] if exact else ["_p"]))
    if not exact:
        return base.select("window_start", "window_end", "n",
                           F.col("_p")[0].alias("p99"), F.col("_p")[1].alias("p999"),
                           "min", "max", "mean", "stddev")
    ranks = exact_rank_values(
        vals.select(win.start.alias("window_start"), "latency"), ["window_start"], "latency",
        {"p99": F.expr("(n * 99 + 99) div 100"), "p999": F.expr("(n * 999 + 999) div 1000")})
    return (base.join(ranks, "window_start")
            .select("window_start", "window_end", "n", "p99", "p999", "min", "max", "mean", "stddev"))


def latency_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_stats(read_table(spark, data_dir, "latency_samples"))


def latency_summary_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_stats(read_table(spark, data_dir, "latency_samples"), exact=False)


# -- DuckDB statements of what the queries return (tables are views by name) ----

_ORD = """ord AS (
  SELECT row_number() OVER (ORDER BY received_at, msgid) AS ordinal, msgid, value, ts, received_at
  FROM number_stream)"""

STATEFUL_RUNNING_SUM_SQL = f"""
WITH {_ORD}
SELECT ordinal, msgid, value,
       CAST(sum(coalesce(value, 0)) OVER (ORDER BY ordinal ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_sum
FROM ord
"""


def _count_windows_sql(size: int, slide: int) -> str:
    return f"""
WITH {_ORD},
ks AS (SELECT unnest(range(1, (SELECT count(*) FROM ord) // {slide} + 1)) AS k)
SELECT CAST(k AS BIGINT) AS window_no, count(*) AS rows,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS sum
FROM ks JOIN ord ON ordinal BETWEEN greatest(1, k * {slide} - {size - 1}) AND k * {slide}
GROUP BY k
"""


SLIDING_COUNT_WINDOW_SUM_SQL = _count_windows_sql(30, 10)

TUMBLING_COUNT_AVERAGE_SQL = f"""
WITH w AS ({SLIDING_COUNT_WINDOW_SUM_SQL}),
b AS (SELECT (window_no - 1) // 3 + 1 AS block_no, count(*) AS n, sum(sum) AS t FROM w GROUP BY 1)
SELECT CAST(block_no AS BIGINT) AS block_no,
       CAST(CASE WHEN t >= 0 THEN t // 3 ELSE -((-t) // 3) END AS BIGINT) AS avg
FROM b WHERE n = 3
"""

CUMULATIVE_WINDOW_SUM_SQL = f"""
WITH w AS ({_count_windows_sql(5, 3)})
SELECT window_no, sum AS window_sum,
       CAST(sum(sum) OVER (ORDER BY window_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM w
"""

WATERMARKED_WINDOW_SUM_SQL = """
WITH o AS (
  SELECT ts, value, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY received_at, msgid
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM number_stream),
w AS (
  SELECT value, seen, (t // 3000000) * 3000000 AS s, t FROM o WHERE value IS NOT NULL
  UNION ALL
  SELECT value, seen, (t // 3000000) * 3000000 - 3000000 AS s, t FROM o WHERE value IS NOT NULL)
SELECT to_timestamp((s) / 1000000) AS window_start, to_timestamp((s + 5000000) / 1000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS sum
FROM w WHERE t < s + 5000000 AND (seen IS NULL OR s + 5000000 > seen - 5000000)
GROUP BY s
"""

DURATION_WINDOW_COUNT_SQL = """
WITH b AS (SELECT (epoch_us(ts) // 3000000) * 3000000 AS s FROM number_stream WHERE ts IS NOT NULL),
w AS (SELECT s FROM b UNION ALL SELECT s - 3000000 FROM b)
SELECT to_timestamp((s) / 1000000) AS window_start, to_timestamp((s + 6000000) / 1000000) AS window_end,
       count(*) AS count
FROM w GROUP BY s
"""

SEQUENCE_CHECK_SQL = """
WITH RECURSIVE o AS (
  SELECT source_id, msgid, seq,
         row_number() OVER (PARTITION BY source_id ORDER BY received_at, msgid) AS rn
  FROM number_stream),
r(source_id, rn, msgid, seq, expected) AS (
  SELECT source_id, rn, msgid, seq, CAST(0 AS BIGINT) FROM o WHERE rn = 1
  UNION ALL
  SELECT o.source_id, o.rn, o.msgid, o.seq,
         CASE WHEN r.seq = r.expected THEN r.expected + 1 ELSE r.expected END
  FROM r JOIN o ON o.source_id = r.source_id AND o.rn = r.rn + 1)
SELECT source_id, msgid, seq, expected FROM r WHERE seq <> expected
"""

LATENCY_SUMMARY_SQL = """
WITH v AS (
  SELECT (epoch_us(ts) // 30000000) * 30000000 AS s, latency FROM latency_samples
  WHERE latency IS NOT NULL),
r AS (
  SELECT s, latency, row_number() OVER (PARTITION BY s ORDER BY latency) AS rn,
         count(*) OVER (PARTITION BY s) AS n
  FROM v)
SELECT to_timestamp((s) / 1000000) AS window_start, to_timestamp((s + 30000000) / 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS n,
       min(latency) FILTER (WHERE rn * 100 >= n * 99) AS p99,
       min(latency) FILTER (WHERE rn * 1000 >= n * 999) AS p999,
       min(latency) AS min, max(latency) AS max, avg(latency) AS mean,
       stddev_pop(latency) AS stddev
FROM r GROUP BY s
"""

ORACLES = {
    "tumbling_count_window_sum": TUMBLING_COUNT_WINDOW_SUM_SQL,
    "stateful_running_sum": STATEFUL_RUNNING_SUM_SQL,
    "sliding_count_window_sum": SLIDING_COUNT_WINDOW_SUM_SQL,
    "tumbling_count_average": TUMBLING_COUNT_AVERAGE_SQL,
    "cumulative_window_sum": CUMULATIVE_WINDOW_SUM_SQL,
    "watermarked_window_sum": WATERMARKED_WINDOW_SUM_SQL,
    "duration_window_count": DURATION_WINDOW_COUNT_SQL,
    "sequence_check": SEQUENCE_CHECK_SQL,
    "latency_summary": LATENCY_SUMMARY_SQL,
}
