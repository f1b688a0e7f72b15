"""Jobs over the numbered word batches ``word_batches``.

A batch may be delivered twice; the second attempt repeats the first row for
row. Every job applies each batch once, taking its earliest attempt, so a
replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.aggregates import count_by_key, count_histogram
from linkpulse.operators.ordered import running_aggregates
from linkpulse.sources.tables import read_table

BUCKET_SIZE = 10


def applied_batches(df: DataFrame) -> DataFrame:
    """Rows of each batch's first delivery attempt only."""
    first = df.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(first, ["batch_id", "attempt"], "left_semi")


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return applied_batches(read_table(spark, data_dir, "word_batches"))


def word_changelog(df: DataFrame) -> DataFrame:
    """``(batch_id, word, count, prev_count)`` for the words of each batch.

    ``count`` is the word's total up to and including the batch and
    ``prev_count`` its total before it (null when it had none). Words are
    counted per batch first; the running sum over batches is a keyed parallel
    prefix scan, so a word present in every batch is split over tasks.
    """
    per_batch = count_by_key(df.where(F.col("word").isNotNull()), ["batch_id", "word"], "_n")
    running = running_aggregates(per_batch, ["batch_id"], [("count", "_n", "sum")], keys=["word"])
    prev = F.col("count") - F.col("_n")
    return running.select("batch_id", "word", "count",
                          F.when(prev > 0, prev).cast("long").alias("prev_count"))


def bucket_deltas(changelog: DataFrame, size: int = BUCKET_SIZE) -> DataFrame:
    """``(batch_id, bucket, delta)``: words entering (+1) and leaving (-1) count buckets."""
    new_b = F.expr(f"count div {size}")
    old_b = F.expr(f"prev_count div {size}")
    events = F.when(F.col("prev_count").isNull(),
                    F.array(F.struct(new_b.alias("bucket"), F.lit(1).alias("d")))
                    ).when(new_b != old_b,
                           F.array(F.struct(new_b.alias("bucket"), F.lit(1).alias("d")),
                                   F.struct(old_b.alias("bucket"), F.lit(-1).alias("d")))
                           ).otherwise(F.array().cast("array<struct<bucket:bigint,d:int>>"))
    return (changelog.select("batch_id", F.inline(events))
            .groupBy("batch_id", F.col("bucket").cast("long").alias("bucket"))
            .agg(F.sum("d").cast("long").alias("delta")))


def running_histogram(deltas: DataFrame) -> DataFrame:
    """``(batch_id, bucket, count)`` for the buckets each batch touched; emptied buckets show 0."""
    out = running_aggregates(deltas, ["batch_id"], [("count", "delta", "sum")], keys=["bucket"])
    return out.select("batch_id", "bucket", "count")


def transactional_word_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_changelog(batches(spark, data_dir))


def transactional_bucket_deltas_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_deltas(word_changelog(batches(spark, data_dir)))


def transactional_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_histogram(bucket_deltas(word_changelog(batches(spark, data_dir))))


def batch_totals(df: DataFrame) -> DataFrame:
    """``(batch_id, total)``: rows in all applied batches up to and including each one."""
    per_batch = count_by_key(df, ["batch_id"], "_n")
    out = running_aggregates(per_batch, ["batch_id"], [("total", "_n", "sum")])
    return out.select("batch_id", "total")


def transactional_global_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_totals(batches(spark, data_dir))


def batch_word_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(batches(spark, data_dir).where(F.col("word").isNotNull()), ["word"])


def word_count_histogram_query(spark: SparkSession, data_dir: str,
                               size: int = BUCKET_SIZE) -> DataFrame:
    return count_histogram(batch_word_totals_query(spark, data_dir), "count", size)


# -- DuckDB statements of what the queries return (tables are views by name) ----

_APPLIED = """applied AS (
  SELECT * FROM word_batches w
  WHERE attempt = (SELECT min(attempt) FROM word_batches x WHERE x.batch_id = w.batch_id))"""

_CHANGELOG = f"""{_APPLIED},
per AS (SELECT batch_id, word, count(*) AS n FROM applied WHERE word IS NOT NULL GROUP BY 1, 2),
cl AS (
  SELECT batch_id, word, n,
         CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS count
  FROM per)"""

TRANSACTIONAL_WORD_COUNTS_SQL = f"""
WITH {_CHANGELOG}
SELECT batch_id, word, count, CAST(CASE WHEN count - n > 0 THEN count - n END AS BIGINT) AS prev_count
FROM cl
"""

_DELTAS = f"""{_CHANGELOG},
ev AS (
  SELECT batch_id, count // 10 AS bucket, 1 AS d FROM cl WHERE count - n = 0
  UNION ALL
  SELECT batch_id, count // 10, 1 FROM cl WHERE count - n > 0 AND count // 10 <> (count - n) // 10
  UNION ALL
  SELECT batch_id, (count - n) // 10, -1 FROM cl
  WHERE count - n > 0 AND count // 10 <> (count - n) // 10),
deltas AS (SELECT batch_id, CAST(bucket AS BIGINT) AS bucket, CAST(sum(d) AS BIGINT) AS delta
           FROM ev GROUP BY 1, 2)"""

TRANSACTIONAL_BUCKET_DELTAS_SQL = f"""
WITH {_DELTAS}
SELECT batch_id, bucket, delta FROM deltas
"""

TRANSACTIONAL_HISTOGRAM_SQL = f"""
WITH {_DELTAS}
SELECT batch_id, bucket,
       CAST(sum(delta) OVER (PARTITION BY bucket ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS count
FROM deltas
"""

TRANSACTIONAL_GLOBAL_COUNT_SQL = f"""
WITH {_APPLIED},
per AS (SELECT batch_id, count(*) AS n FROM applied GROUP BY batch_id)
SELECT batch_id, CAST(sum(n) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM per
"""

BATCH_WORD_TOTALS_SQL = f"""
WITH {_APPLIED}
SELECT word, count(*) AS count FROM applied WHERE word IS NOT NULL GROUP BY word
"""

WORD_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(count // 10 AS BIGINT) AS bucket, count(*) AS n_keys
FROM ({BATCH_WORD_TOTALS_SQL}) GROUP BY 1
"""

ORACLES = {
    "transactional_word_counts": TRANSACTIONAL_WORD_COUNTS_SQL,
    "transactional_bucket_deltas": TRANSACTIONAL_BUCKET_DELTAS_SQL,
    "transactional_histogram": TRANSACTIONAL_HISTOGRAM_SQL,
    "transactional_global_count": TRANSACTIONAL_GLOBAL_COUNT_SQL,
    "batch_word_totals": BATCH_WORD_TOTALS_SQL,
    "word_count_histogram": WORD_COUNT_HISTOGRAM_SQL,
}
