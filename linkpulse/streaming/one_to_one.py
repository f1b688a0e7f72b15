"""One-to-one joins of streams that also say which rows found no partner, and why."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.joins import joined_sessions, key_sessions
from linkpulse.streaming.batches import start
from linkpulse.streaming.snapshots import write_batch

LAST = datetime.datetime(9999, 1, 1)


def _ends(spark: SparkSession, out_dir: str) -> str:
    path = f"{out_dir.rstrip('/')}/_ends"
    spark.createDataFrame([], "_ts timestamp").write.mode("ignore").parquet(path)
    return path


def join_stream(frames: Sequence[DataFrame], keys: Sequence[str], fields: Sequence[str], out_dir: str, checkpoint: str,
                timeout: str = "30 seconds", remember: str | None = None, ts: str = "ts",
                names: Sequence[str] = ("left", "right"), available_now: bool = False, every: str = "5 seconds"):
    """Join streams one to one on ``keys``; every row ends up in one of three outputs, once.

    * ``joined``: ``(*keys, *fields)`` of keys with one row in every stream, all within ``timeout``;
    * ``expired``: ``(*keys, side)`` of rows whose partners did not come in time;
    * ``repeated``: ``(*keys, side, n)`` of keys with more than one row in a stream; such keys don't join.

    A key is decided and forgotten once event time is ``remember`` (at least ``timeout``)
    past its last row; its rows count together until then. ``end_streams`` decides those
    that are still open. Rows with a null key are left out.
    """
    spark = frames[0].sparkSession
    ends = _ends(spark, out_dir)
    marks = [spark.readStream.schema("_ts timestamp").parquet(ends) for _ in frames]
    sessions = key_sessions(frames, keys, remember or timeout, ts, marks)
    counts = [F.col(f"_{i}_rows") for i in range(len(frames))]
    sides = F.array(*[F.struct(F.lit(name).alias("side"), n.alias("n")) for name, n in zip(names, counts)])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            joined = joined_sessions(frames, timeout, ts)
            write_batch(batch.where(joined).select(*keys, *_fields(frames, fields)), f"{out_dir}/joined", batch_id)
            each = batch.select(*keys, joined.alias("joined"), (F.greatest(*counts) > 1).alias("repeats"), F.inline(sides))
            write_batch(each.where("not joined and not repeats and n = 1").select(*keys, "side"), f"{out_dir}/expired", batch_id)
            write_batch(each.where("n > 1").select(*keys, "side", "n"), f"{out_dir}/repeated", batch_id)
        finally:
            batch.unpersist()

    return start(sessions.writeStream.outputMode("append").foreachBatch(on_batch), checkpoint, available_now, every)


def _fields(frames: Sequence[DataFrame], fields: Sequence[str]) -> list:
    source = {f: i for i, df in reversed(list(enumerate(frames))) for f in df.columns}
    missing = [f for f in fields if f not in source]
    if missing:
        raise ValueError(f"unknown output fields: {missing}")
    return [F.col(f"_{source[f]}")[f].alias(f) for f in fields]


def end_streams(spark: SparkSession, out_dir: str) -> None:
    """Say that no more rows will come: the next run of ``join_stream`` decides all open keys."""
    spark.createDataFrame([(LAST,)], "_ts timestamp").coalesce(1).write.mode("append").parquet(_ends(spark, out_dir))
