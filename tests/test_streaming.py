"""Streaming jobs give the batch result, continue after a restart and are safe on replay.

Inputs are small made-up tables written as files in a fresh folder per test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

EPOCH = dt.datetime(2026, 3, 2)
NUMBER_SCHEMA = T.StructType([
    T.StructField("msgid", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.IntegerType()), T.StructField("source_id", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType())])


def _numbers_rows(n=120):
    rows = []
    for i in range(n):
        source = i % 3
        seq = i // 3
        if i == 40:
            seq = 99  # a gap for one source
        value = None if i % 17 == 0 else (i * 7) % 50 - 5
        rows.append((i + 1, EPOCH + dt.timedelta(seconds=i), value, source, seq,
                     EPOCH + dt.timedelta(seconds=i, milliseconds=5)))
    return rows


def _land_parquet(spark, rows, schema, folder, files):
    """Write rows as ``files`` Parquet files in order, one file per slice."""
    size = (len(rows) + files - 1) // files
    for k in range(files):
        part = rows[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(folder, f"slice={k:03d}"))


def _number_stream(spark, folder):
    return (spark.readStream.schema(NUMBER_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _posts_rows():
    texts = ["the cat sat", "The cat, the hat", "a\tb  the", "cat cat cat", ""]
    rows = []
    for i in range(30):
        t = EPOCH + dt.timedelta(seconds=i)
        rows.append((1000 + i, t, t, 7, "en" if i % 2 else "fr", texts[i % 5], ["x"], [], 10))
        if i % 7 == 0:  # a redelivered copy lands right after the original
            rows.append(rows[-1])
    return rows


def test_text_ingest_resumes_without_rereading(spark, scratch):
    from linkpulse.streaming.ingest import archive_last_batch, start_text_ingest
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    dirs = {k: os.path.join(scratch, k) for k in ("archive", "bad", "out", "ckpt")}

    def write(name, data):
        with open(os.path.join(land, name), "wb") as fh:
            fh.write(data)

    def run():
        start_text_ingest(spark, land, dirs["archive"], dirs["bad"], dirs["out"], dirs["ckpt"],
                          available_now=True, max_files_per_trigger=1).awaitTermination()
        archive_last_batch(spark, land, dirs["archive"], dirs["out"])

    write("a.txt", "one\n\ntwo  \n".encode())
    write("b.txt", b"made-up invalid bytes \xff\xfe\n")
    run()
    write("c.txt", "three\n".encode())
    run()
    lines = sorted(r.line for r in spark.read.parquet(dirs["out"]).collect())
    assert lines == ["", "one", "three", "two  "]
    assert [f for f in os.listdir(dirs["bad"]) if not f.startswith(".")] == ["b.txt"]
    assert sorted(f for f in os.listdir(dirs["archive"]) if not f.startswith(".")) == ["a.txt", "c.txt"]
    assert not [f for f in os.listdir(land) if not f.startswith(".")]
