"""Grouped aggregates.

All use Spark's two-phase aggregation (a partial aggregate in every task
before the shuffle), so a hot key costs one partial row per task, not one row
per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str], out_col: str = "count") -> DataFrame:
    """``(*keys, count)``; null keys form their own group. Batch or streaming."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def skewed_count(df: DataFrame, key: str, salts: int = 8, salt_cols: Sequence[str] | None = None,
                 out_col: str = "count") -> DataFrame:
    """``(key, count)`` with each key spread over ``salts`` reducers first.

    The salt is a hash of the row (or of ``salt_cols``), so it is the same when
    a task is retried. The first aggregation runs per ``(key, salt)``, which
    splits a hot key over up to ``salts`` tasks; the second merges at most
    ``salts`` partial counts per key. Same result as ``count_by_key``.
    """
    cols = list(salt_cols) if salt_cols else df.columns
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts))
    partial = df.groupBy(F.col(key), salt.alias("_salt")).agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("long").alias(out_col))


def latest_value(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                 out_col: str | None = None) -> DataFrame:
    """Per key, ``value`` of the row that is greatest by ``order``."""
    return df.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(out_col or value))


def count_histogram(counts: DataFrame, count_col: str, size: int = 10,
                    bucket_col: str = "bucket", out_col: str = "n_keys") -> DataFrame:
    """``(bucket, n_keys)`` with ``bucket = count div size``."""
    return (counts.groupBy(F.expr(f"`{count_col}` div {int(size)}").alias(bucket_col))
            .agg(F.count(F.lit(1)).alias(out_col)))


def exact_rank_values(df: DataFrame, group: Sequence[str], value: str,
                      ranks: dict[str, Column]) -> DataFrame:
    """Per group, the k-th smallest ``value`` for each named rank expression ``k``.

    ``ranks`` maps output names to expressions over ``n`` (non-null values in
    the group), e.g. ``ceil(0.99 n)``. Values are first counted per distinct
    value, so a group never has to be held as a list: the cumulative count per
    distinct value is enough to find each rank.
    """
    vals = df.where(F.col(value).isNotNull())
    per_value = vals.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group)
    cum = (per_value.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("n", F.sum("_c").over(total)))
    aggs = []
    for name, k in ranks.items():
        aggs.append(F.min(F.when(F.col("_cum") >= k, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def weighted_mean(value: str, weight: str) -> Column:
    """``sum(value * weight) / sum(weight)`` over rows with a value; null when the weights sum to 0."""
    has = F.col(value).isNotNull()
    num = F.sum(F.when(has, F.col(value) * F.col(weight)))
    den = F.sum(F.when(has, F.col(weight)))
    return F.when(den != 0, num / den)
