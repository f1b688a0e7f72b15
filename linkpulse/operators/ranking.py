"""Top-k and rank-style operators.

Rankings order by an explicit list of sort keys that ends in a tie-breaker, so
results never depend on arrival order. A global top-k uses ``orderBy().limit``
(planned as ``TakeOrderedAndProject``: each task keeps only its own best ``n``);
a top-k per group uses ``row_number() <= n`` over a group window, which Spark
plans with a per-task ``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.ordered import running_aggregates
from linkpulse.session import materialize


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in ``rank_col``."""
    if n < 1:
        raise ValueError("n must be >= 1")
    best = df.orderBy(*order).limit(n)
    # At most n rows reach this window, so numbering them in one task is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` within each group, numbered 1..n."""
    if n < 1:
        raise ValueError("n must be >= 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def rank_fraction(df: DataFrame, group: Sequence[str], count: str, tie: str,
                  fraction: float = 0.5, rank_col: str = "rank") -> DataFrame:
    """Top ``floor(rows * fraction)`` per group by ``count`` desc, ``tie`` asc, numbered from 1.

    A row's rank is the number of rows of its group with a greater count plus
    its position among the rows tied on its count (by ``tie``). The first part
    is a running sum over the small ``(group, count)`` table; the second a
    keyed prefix count over ``(group, count)`` ordered by ``tie``. Both are
    parallel prefix scans, so a group with a large share of the rows is split
    over many tasks.
    """
    group = list(group)
    df = materialize(df, "rank_fraction_input")  # read twice below
    per_count = df.groupBy(*group, count).agg(F.count(F.lit(1)).alias("_same"))
    higher = running_aggregates(per_count.withColumn("_desc", -F.col(count)), ["_desc"],
                                [("_higher", "_same", "sum", True)], keys=group)
    sizes = per_count.groupBy(*group).agg(F.sum("_same").alias("_d"))
    within = running_aggregates(df, [tie], [("_pos", None, "count")], keys=[*group, count])
    ranked = (within.join(higher.select(*group, count, "_higher"), [*group, count])
              .join(sizes, group)
              .withColumn(rank_col, (F.col("_higher") + F.col("_pos")).cast("int")))
    return (ranked.where(F.col(rank_col) <= F.floor(F.col("_d") * F.lit(fraction)))
            .select(*df.columns, rank_col))


def one_per_count_per_group(df: DataFrame, group: Sequence[str], key: str, count: str,
                            fraction: float = 0.5, rank_col: str = "rank") -> DataFrame:
    """Per group, one row for each of the highest distinct ``count`` values.

    The number of count values kept is ``floor(distinct keys * fraction)``; for
    each kept value the least ``key`` is reported. Rank 1 is the highest count.
    Rows are folded per ``(group, count)`` first (partial aggregation), and the
    group sizes come from the same small table, so only one row per distinct
    count of a group is ever ranked in one task.
    """
    per_value = df.groupBy(*group, count).agg(F.min(key).alias(key),
                                              F.count(F.lit(1)).alias("_same"))
    sizes = per_value.groupBy(*group).agg(F.sum("_same").alias("_d"))
    w = Window.partitionBy(*group).orderBy(F.desc(count))
    return (per_value.join(sizes, list(group)).drop("_same")
            .withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= F.floor(F.col("_d") * F.lit(fraction)))
            .drop("_d"))


def latest_entries(entries: DataFrame, key: str, count: str, seq: str) -> DataFrame:
    """``(key, count)``: for each key the entry with the greatest ``seq``."""
    return entries.groupBy(key).agg(F.max_by(F.col(count), F.col(seq)).alias(count))


def merge_rankings(rankings: Sequence[DataFrame], key: str, count: str, seq: str, n: int = 10,
                   rank_col: str = "rank") -> DataFrame:
    """Merge partial rankings ``(key, count, seq)``: for each key the entry with
    the greatest ``seq`` replaces earlier ones, zero counts are dropped, and the
    top ``n`` by count (ties by key) are numbered."""
    merged = rankings[0]
    for r in rankings[1:]:
        merged = merged.unionByName(r)
    latest = latest_entries(merged, key, count, seq)
    return top_n(latest.where(F.col(count) > 0), [F.desc(count), F.asc(key)], n, rank_col)
