"""Rankings that several counters report in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.ranking import latest_entries, top_n
from linkpulse.sources.tables import read_table, stream_table
from linkpulse.streaming.batches import run_to_end, start
from linkpulse.streaming.snapshots import latest_snapshot, write_batch


def latest_counts(reports: DataFrame) -> DataFrame:
    """``(word, count)``: each word's latest entry over all reports of all counters.

    Null and empty lists, and entries without a word or a valid count, are ignored.
    Neither the order of the reports nor copies of them matter. Also runs on streams.
    """
    entries = reports.select("reported_at", "report_id", F.posexplode("ranking").alias("place", "entry"))
    valid = entries.where("entry.word is not null and entry.count >= 0").select(
        F.col("entry.word").alias("word"), F.col("entry.count").alias("count"),
        F.struct("reported_at", "report_id", "place").alias("seq"))
    return latest_entries(valid, "word", "count", "seq")


def ranked_counts(latest: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, word, count)``: the n words with the highest counts; a count of 0 drops a word."""
    return top_n(latest.where("count > 0"), [F.desc("count"), F.asc("word")], n).select("rank", "word", "count")


def merged_rankings(reports: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, word, count)``: the n words with the highest latest counts."""
    return ranked_counts(latest_counts(reports), n)


def merged_rankings_stream(reports: DataFrame, out_dir: str, checkpoint: str, n: int = 10,
                           available_now: bool = False, every: str = "2 seconds"):
    """The merged ranking after each batch of reports, written under its batch id.

    The latest entry of every word is kept in the stream's state, so it lasts over a
    restart; a report that comes late replaces only what is older.
    """
    if n < 1:
        raise ValueError("n must be >= 1")

    def on_batch(latest: DataFrame, batch_id: int) -> None:
        write_batch(ranked_counts(latest, n), out_dir, batch_id)

    writer = latest_counts(reports).writeStream.outputMode("complete").foreachBatch(on_batch)
    return start(writer, checkpoint, available_now, every)


def merged_rankings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking in force once all reports have been read as a stream."""
    reports = stream_table(spark, data_dir, "rank_reports")
    out = run_to_end(spark, "merged_rankings", lambda out, ck: merged_rankings_stream(reports, out, ck, available_now=True))
    final = latest_snapshot(spark, out)
    return merged_rankings(read_table(spark, data_dir, "rank_reports")) if final is None else final


MERGED_RANKINGS_SQL = """
WITH entries AS (
    SELECT reported_at, report_id, unnest(ranking) AS e, generate_subscripts(ranking, 1) AS place FROM rank_reports),
latest AS (
    SELECT e.word AS word, e.count AS n,
           row_number() OVER (PARTITION BY e.word ORDER BY reported_at DESC, report_id DESC, place DESC) AS age
    FROM entries WHERE e.word IS NOT NULL AND e.count >= 0)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n AS count
FROM latest WHERE age = 1 AND n > 0 ORDER BY rank LIMIT 10
"""

ORACLES = {"merged_rankings": MERGED_RANKINGS_SQL}
