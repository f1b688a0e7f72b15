"""Event-time windows.

Windows are Spark's: ``[start, start + length)`` with starts aligned to the
epoch in UTC, every ``slide``. Each function takes the timestamp column as a
parameter; callers who want processing time add ``current_timestamp()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = {"us": 1, "ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000}


def to_micros(duration: str | int) -> int:
    """``'30 seconds'``, ``'1 hour'``, ``'5s'`` or a number of microseconds."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    for unit, factor in (("microsecond", 1), ("millisecond", 1_000), ("second", 1_000_000),
                         ("minute", 60_000_000), ("hour", 3_600_000_000), ("day", 86_400_000_000)):
        if unit in text:
            return int(float(text.split()[0]) * factor)
    for suffix in ("ms", "us", "s", "m", "h"):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * MICROS[suffix])
    raise ValueError(f"cannot read duration {duration!r}")


def interval(duration: str | int) -> str:
    """The duration as a Spark interval string in microseconds."""
    return f"{to_micros(duration)} microseconds"


def window_counts(df: DataFrame, ts: str, keys: Sequence[str], length: str | int,
                  slide: str | int | None = None, count_col: str = "count") -> DataFrame:
    """``(window_start, window_end, *keys, count)`` for windows with at least one row.

    Rows with a null timestamp fall in no window. Keys are grouped as stored,
    nulls forming their own group. Works on batch and streaming DataFrames.
    """
    win = (F.window(F.col(ts), interval(length), interval(slide)) if slide
           else F.window(F.col(ts), interval(length)))
    return (df.where(F.col(ts).isNotNull())
            .groupBy(win.alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), *keys, count_col))


def window_starts_micros(ts: Column, length_us: int, slide_us: int) -> Column:
    """Array of the start times (epoch microseconds) of every window holding ``ts``."""
    t = F.unix_micros(ts)
    last = F.floor(t / F.lit(slide_us)) * F.lit(slide_us)
    first = F.floor((t - F.lit(length_us)) / F.lit(slide_us)) * F.lit(slide_us) + F.lit(slide_us)
    return F.sequence(first.cast("long"), last.cast("long"), F.lit(slide_us).cast("long"))


def sliding_sums(df: DataFrame, ts: str, keys: Sequence[str], length: str | int,
                 slide: str | int, value: str | None = None, out_col: str = "count",
                 tasks: int | None = None) -> DataFrame:
    """Per window end and key, the count (or sum of ``value``) of rows in ``[end - length, end)``.

    Rows are first totalled per ``slide``-long bucket and key, so a row is read
    once no matter how many windows cover it; each bucket is then copied into
    the ``length / slide`` windows that hold it. The copies are dealt out before they
    are added up: hardly any two of a window meet earlier, so totals in front of the
    shuffle would only fill memory. ``tasks`` sets how many tasks add up. ``length`` is rounded down to a whole number of
    slides. Output: ``(window_end, *keys, out_col)`` for the windows with at least one row.
    """
    slide_us = to_micros(slide)
    n_slides = to_micros(length) // slide_us
    if n_slides < 1:
        raise ValueError("length must be at least one slide")
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    bucket = (F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us))).cast("long")
    per_bucket = (df.where(F.col(ts).isNotNull())
                  .groupBy(bucket.alias("_bucket"), *keys).agg(measure.alias("_n")))
    ends = F.sequence(F.col("_bucket") + 1, F.col("_bucket") + F.lit(n_slides))
    return (per_bucket.select(F.explode(ends).alias("_end"), *keys, "_n")
            .repartition(*([tasks] if tasks else []), "_end", *keys)
            .groupBy("_end", *keys).agg(F.sum("_n").cast("long").alias(out_col))
            .select(F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
                    *keys, out_col))


def tumbling_key_counts(df: DataFrame, ts: str, key: str, report_every: str | int = "30 seconds",
                        reset_every: str | int | None = None) -> DataFrame:
    """Counts per key reported every ``report_every``, reset every ``reset_every``.

    With the two periods equal (the default) each report counts its own
    window; with a longer reset period each report is cumulative since the
    last reset. Output: ``(window_start, window_end, key, count)``.
    """
    from pyspark.sql import Window

    report_us = to_micros(report_every)
    reset_us = to_micros(reset_every) if reset_every else report_us
    if reset_us % report_us:
        raise ValueError("the reset period must be a whole number of report periods")
    counts = window_counts(df, ts, [key], report_us)
    if reset_us == report_us:
        return counts
    period = F.floor(F.unix_micros("window_start") / F.lit(reset_us))
    w = (Window.partitionBy(key, period).orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("count", F.sum("count").over(w).cast("long"))
