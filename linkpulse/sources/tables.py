"""Reading the Parquet tables that the jobs start from."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` over all cores when its scan yields fewer partitions.

    A file with one row group is read by one task; when the next step is heavy
    per-row work (regular expressions, tokenising) a round-robin shuffle of the
    raw rows lets every core take part. Inputs that already have at least one
    partition per core (any large input) are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(df: DataFrame, columns: Sequence[str], most: int) -> DataFrame:
    """Deal rows out by ``columns`` so that a task gets about ``most`` of them, however large the files are.

    For steps that keep something in memory for nearly every row of a task. Counting
    the rows of a Parquet table reads no more than the ends of its files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(df.count() / most)), *columns)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream of its files: a batch takes what has landed since the last, or ``max_files`` of it."""
    path = table_path(data_dir, name)
    source = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        source = source.option("maxFilesPerTrigger", str(max_files))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return source.parquet(path)
    return source.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)     # streams read folders only


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """One table of a data folder; Catalyst prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df
