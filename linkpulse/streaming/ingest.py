"""Landing-folder ingestion on Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.streaming.snapshots import latest_snapshot, previous_snapshot, write_batch


def _move(spark: SparkSession, files: DataFrame | None, landing_dir: str, target_dir: str) -> None:
    """Move the files named in ``files`` (one trigger's) to the same places below ``target_dir``.

    Files that an earlier attempt has moved are skipped.
    """
    if files is None:
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(landing_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landing = fs.makeQualified(path(landing_dir)).toUri()
    for row in files.select("path").collect():
        source = path(row["path"])
        if fs.exists(source):
            target = path(target_dir, landing.relativize(source.toUri()).getPath())
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target):
                raise OSError(f"cannot move {source} to {target}")


def start_text_ingest(spark: SparkSession, landing_dir: str, archive_dir: str, bad_dir: str,
                      output_dir: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Stream text files from ``landing_dir`` line by line into Parquet at ``output_dir``.

    * large files are split over tasks; lines are kept as they are, empty ones too;
    * each micro-batch writes its lines under ``output_dir/batch_id=<id>``,
      replacing that folder, so a replayed batch never duplicates lines;
    * files with a line that is not valid UTF-8 are moved to ``bad_dir`` and give no lines;
    * other files are moved to ``archive_dir`` when the next batch starts, since their own
      is committed by then; ``archive_last_batch`` does so for the last one;
    * the checkpoint keeps a restart from reading a file twice.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("ignoreMissingFiles", "true").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing_dir).select("value", F.col("_metadata.file_path").alias("path"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        record = f"{output_dir}/_files"
        _move(spark, previous_snapshot(spark, record, batch_id), landing_dir, archive_dir)
        files = batch.groupBy("path").agg(F.bool_and(F.is_valid_utf8("value")).alias("valid")).persist()
        bad = files.where("not valid")
        write_batch(batch.join(bad, "path", "left_anti").select(F.col("value").alias("line")), output_dir, batch_id)
        write_batch(files.where("valid").select("path"), record, batch_id)
        _move(spark, bad, landing_dir, bad_dir)
        files.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def archive_last_batch(spark: SparkSession, landing_dir: str, archive_dir: str, output_dir: str) -> None:
    """Archive the files of the last batch, once the query has ended without an error."""
    _move(spark, latest_snapshot(spark, f"{output_dir}/_files"), landing_dir, archive_dir)
