"""Joins: as-of lookups of control settings, one-to-one joins and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.windows import to_micros


def asof_lookup(events: DataFrame, event_ts: str, changes: DataFrame, change_ts: str,
                change_id: str, value: Column, out_col: str, default: Column,
                bucket: str | int | None = None, per_bucket: int = 32) -> DataFrame:
    """Attach to each event the ``value`` of the latest change with ``change_ts <= event_ts``.

    Ties on time go to the greater ``change_id``; changes whose value is null
    are ignored; before the first change an event gets ``default``. No event
    ever sees a later change.

    Plan: time is cut into buckets (by default sized so that a bucket holds
    about ``per_bucket`` changes on average). For each bucket between the
    first and last change (plus one on each side) one row holds the change in
    force when the bucket opens and the sorted changes made inside it. Events
    join that table on their (clamped) bucket and pick the last in-bucket
    change at or before their time, else the one in force at the bucket's
    start. The table has one row per bucket plus one entry per change, so its
    size does not depend on the events; Spark broadcasts it if it is small.
    """
    spark = events.sparkSession
    ch = (changes.select(F.col(change_ts).alias("_t"), F.col(change_id).alias("_id"),
                         value.alias("_v"))
          .where(F.col("_v").isNotNull() & F.col("_t").isNotNull()))
    stats = ch.agg(F.min(F.unix_micros("_t")).alias("lo"), F.max(F.unix_micros("_t")).alias("hi"),
                   F.count(F.lit(1)).alias("n")).collect()[0]
    if not stats["n"]:
        return events.withColumn(out_col, default)
    n = int(stats["n"])
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    if bucket is not None:
        b_us = to_micros(bucket)
    else:
        b_us = max(1_000_000, -(-span * per_bucket // n), -(-span // 1_000_000))
    ch = ch.withColumn("_b", F.floor(F.unix_micros("_t") / F.lit(b_us)).cast("long"))
    lo = int(stats["lo"]) // b_us - 1
    hi = int(stats["hi"]) // b_us + 1
    entry = F.struct(F.col("_t"), F.col("_id"), F.col("_v"))
    in_bucket = ch.groupBy("_b").agg(
        F.array_sort(F.collect_list(entry)).alias("_changes"),
        F.max(entry).alias("_last"))
    # One row per bucket of the changes' span (bounded by that span, not by the
    # events), so carrying the last change forward is a small single-task window.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    table = (spark.range(lo, hi + 1).select(F.col("id").alias("_b"))
             .join(in_bucket, "_b", "left")
             .withColumn("_open", F.max("_last").over(before))
             .select("_b", "_changes", "_open"))
    ev_bucket = F.floor(F.unix_micros(F.col(event_ts)) / F.lit(b_us)).cast("long")
    clamped = F.least(F.greatest(ev_bucket, F.lit(lo)), F.lit(hi))
    joined = events.withColumn("_b", clamped).join(table, "_b", "left")
    ts = F.col(event_ts)
    seen = F.filter(F.col("_changes"), lambda c: c["_t"] <= ts)
    last_seen = F.try_element_at(seen, F.lit(-1))
    chosen = F.coalesce(F.when(F.size(seen) > 0, last_seen["_v"]), F.col("_open")["_v"], default)
    return joined.withColumn(out_col, chosen).drop("_b", "_changes", "_open")


def one_to_one_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``(key, side, n)`` for keys with more than one row on a side."""
    l = left.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    r = right.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (l.select(key, F.lit("left").alias("side"), "n")
            .unionByName(r.select(key, F.lit("right").alias("side"), "n")))


def _unique_side(df: DataFrame, key: str) -> DataFrame:
    """Rows of keys that occur exactly once on this side."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(counts.where(F.col("_n") == 1).select(key), key, "left_semi")


def one_to_one_join(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str],
                    timeout: str | int = "30 seconds", ts: str = "ts") -> DataFrame:
    """Join two sides on ``key`` when each has exactly one row for it and the two
    ``ts`` values lie within ``timeout`` (inclusive). Output ``(key, *fields)``.

    Keys with several rows on a side are left out (see ``one_to_one_keys``).
    Asking for a field that neither side has is an error.
    """
    missing = [f for f in fields if f not in left.columns and f not in right.columns]
    if missing:
        raise ValueError(f"unknown output fields: {missing}")
    t_us = to_micros(timeout)
    l = _unique_side(left, key).withColumnRenamed(ts, "_lts")
    r = _unique_side(right, key).withColumnRenamed(ts, "_rts")
    cond = F.abs(F.unix_micros("_lts") - F.unix_micros("_rts")) <= F.lit(t_us)
    joined = l.join(r, key).where(cond)
    return joined.select(key, *fields)


def one_to_one_expired(left: DataFrame, right: DataFrame, key: str,
                       timeout: str | int = "30 seconds", ts: str = "ts") -> DataFrame:
    """``(key, side)`` for side rows of keys with at most one row per side that
    found no partner within ``timeout``."""
    t_us = to_micros(timeout)
    broken = one_to_one_keys(left, right, key).select(key)
    l = left.join(broken, key, "left_anti").select(key, F.col(ts).alias("_lts"))
    r = right.join(broken, key, "left_anti").select(key, F.col(ts).alias("_rts"))
    both = l.join(r, key, "full_outer")
    matched = (F.col("_lts").isNotNull() & F.col("_rts").isNotNull()
               & (F.abs(F.unix_micros("_lts") - F.unix_micros("_rts")) <= F.lit(t_us)))
    unmatched = both.where(~matched)
    return (unmatched.where(F.col("_lts").isNotNull()).select(key, F.lit("left").alias("side"))
            .unionByName(unmatched.where(F.col("_rts").isNotNull())
                         .select(key, F.lit("right").alias("side"))))


def key_sessions(frames: Sequence[DataFrame], keys: Sequence[str], gap: str | int, ts: str,
                 marks: Sequence[DataFrame] = ()) -> DataFrame:
    """Rows of each key with no pause longer than ``gap``, as one row: ``_i_rows`` and a row ``_i`` of input i.

    A session is complete once the watermark (``gap`` behind the latest row of the slowest
    input) has passed it; then its state is dropped. ``marks`` are streams ``(_ts)``, one
    for each input, that move the watermark without adding a row.
    """
    us = to_micros(gap)
    rows = None
    for i, df in enumerate(frames):
        side = df.dropna(subset=list(keys)).select(*keys, F.col(ts).alias("_ts"), F.struct(*df.columns).alias(f"_{i}"))
        if marks:
            # any value does as the key: the mark's own session is never complete
            side = side.unionByName(marks[i].select(*[F.lit(0).cast(df.schema[k].dataType).alias(k) for k in keys], "_ts"),
                                    allowMissingColumns=True)
        side = side.withWatermark("_ts", f"{us} microseconds")
        rows = side if rows is None else rows.unionByName(side, allowMissingColumns=True)
    names = [f"_{i}" for i in range(len(frames))]
    # a session ends before its gap is over
    return rows.groupBy(F.session_window("_ts", f"{us + 1} microseconds"), *keys).agg(
        *[F.count(n).alias(f"{n}_rows") for n in names], *[F.first(n, ignorenulls=True).alias(n) for n in names])


def joined_sessions(frames: Sequence[DataFrame], timeout: str | int, ts: str) -> Column:
    """Whether a session holds exactly one row of each input, all within ``timeout``."""
    names = [f"_{i}" for i in range(len(frames))]
    times = [F.unix_micros(F.col(n)[ts]) for n in names]
    complete = F.greatest(*times) - F.least(*times) <= to_micros(timeout)
    for n in names:
        complete &= F.col(f"{n}_rows") == 1
    return F.coalesce(complete, F.lit(False))


def _stream_join(frames: Sequence[DataFrame], keys: Sequence[str], fields: Sequence[str],
                 timeout: str | int, ts: str) -> DataFrame:
    """One-to-one join of streams on ``keys``, reported once a key's rows are complete."""
    source = {f: f"_{i}" for i, df in reversed(list(enumerate(frames))) for f in df.columns}
    return (key_sessions(frames, keys, timeout, ts).where(joined_sessions(frames, timeout, ts))
            .select(*keys, *[F.col(source[f])[f].alias(f) for f in fields]))


def stream_one_to_one_join(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str],
                           timeout: str | int = "30 seconds", ts: str = "ts") -> DataFrame:
    """Stream-to-stream form of ``one_to_one_join``."""
    return _stream_join([left, right], [key], fields, timeout, ts)


def stream_natural_join(frames: Sequence[DataFrame], fields: Sequence[str],
                        timeout: str | int = "30 seconds", ts: str = "ts") -> DataFrame:
    """Stream form of ``natural_one_to_one_join``: any number of streams, joined on all fields they share."""
    return _stream_join(frames, shared_fields(frames, fields, ts), fields, timeout, ts)


def anti_join(df: DataFrame, table: DataFrame, col: str, table_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not in ``table``."""
    table_col = table_col or col
    return df.join(table.select(F.col(table_col).alias(col)), col, "left_anti")


def shared_fields(frames: Sequence[DataFrame], fields: Sequence[str], ts: str) -> list[str]:
    """Fields that all inputs have, ``ts`` excepted; an error if there are none or if no input has an output field."""
    shared = set(frames[0].columns)
    for f in frames[1:]:
        shared &= set(f.columns)
    keys = sorted(shared - {ts})
    if not keys:
        raise ValueError("the inputs share no field to join on")
    available = set().union(*[set(f.columns) for f in frames])
    missing = [f for f in fields if f not in available]
    if missing:
        raise ValueError(f"unknown output fields: {missing}")
    return keys


def natural_one_to_one_join(frames: Sequence[DataFrame], fields: Sequence[str],
                            timeout: str | int = "30 seconds", ts: str = "ts") -> DataFrame:
    """One-to-one join of several inputs on every field they all share (``ts`` excepted).

    A key joins when it has exactly one row in every input and all their times
    lie within ``timeout`` of each other. Output: the key fields and ``fields``.
    """
    keys = shared_fields(frames, fields, ts)
    t_us = to_micros(timeout)
    joined = None
    for i, f in enumerate(frames):
        counts = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
        side = f.join(counts.select(*keys), keys, "left_semi")
        side = side.select(*keys, *[F.col(c).alias(f"_{i}_{c}") for c in f.columns if c not in keys])
        joined = side if joined is None else joined.join(side, keys)
    times = [F.unix_micros(F.col(f"_{i}_{ts}")) for i in range(len(frames))]
    within = (F.greatest(*times) - F.least(*times)) <= F.lit(t_us)
    out = []
    for name in fields:
        for i, f in enumerate(frames):
            if name in f.columns and name not in keys:
                out.append(F.col(f"_{i}_{name}").alias(name))
                break
    return joined.where(within).select(*keys, *out)
