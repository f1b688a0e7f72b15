"""Graph ranking over edge tables ``(src, dst)``.

The PageRank variant here is deliberately not the textbook one:

* round 0 gives rank 1.0 to every node that has an out-link, and no other node;
* each round every edge passes ``rank(src) / out_degree(src)`` to its target, and
  a node's new rank is ``0.15 + 0.85 * (sum received)``;
* a node that receives nothing loses its rank and stops contributing;
* a node without out-links keeps the rank it received but passes nothing on;
* nothing is normalised, and repeated edges and self-loops all count.

Edges are kept flat (never grouped into adjacency arrays), so a page with a
huge in- or out-degree never becomes one giant row. Repeated edges are folded
into one weighted link up front, which shrinks the per-round join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.session import materialize, temporary_scratch

DAMPING = 0.85
BASE_RANK = 0.15


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``: number of edges per source, repeats and self-loops included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, neighbors, out_degree)`` with targets sorted by code point, repeats kept."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count(F.lit(1)).alias("out_degree"))


def first_round_contributions(edges: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: one row per edge, ``1.0 / out_degree(src)``.

    The out-degrees are a grouped count joined back by source, which adaptive
    execution can split when one source holds many edges.
    """
    return (edges.join(out_degrees(edges), "src")
            .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("contribution")))


def hot_sources(edges: DataFrame, num_partitions: int, min_edges: int = 100_000) -> list:
    """Sources with more than ``max(min_edges, edges / (2 * num_partitions))`` edges.

    At most ``2 * num_partitions`` sources can pass that bar, so the list that
    comes back to the driver has a proven bound.
    """
    deg = out_degrees(edges)
    total = deg.agg(F.sum("out_degree").alias("t")).first()["t"] or 0
    bar = max(min_edges, total // (2 * num_partitions))
    return [r["src"] for r in deg.where(F.col("out_degree") > bar).select("src").collect()]


def weighted_links(edges: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``(src, dst, weight)``, one row per distinct link, ``weight = copies / out_degree``.

    The edges are hash-partitioned by ``src`` once (into ``num_partitions``,
    default the session's shuffle partitions); the multiplicity and out-degree
    aggregations then run inside those partitions without another exchange,
    and the result keeps that partitioning for the joins of every round.
    """
    n = num_partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.repartition(n, "src")
    copies = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    degree = F.sum("copies").over(Window.partitionBy("src"))
    return copies.select("src", "dst", (F.col("copies") / degree).alias("weight"))


def salted_links(edges: DataFrame, hot: list, salts: int, num_partitions: int) -> DataFrame:
    """Weighted links keyed by ``(src, salt)``: a hot source's links are spread
    over ``salts`` partitions by a hash of the target, every other source keeps
    salt 0. Out-degrees come from a grouped count joined back, not a window,
    so no source has to sit in one task."""
    deg = out_degrees(edges)
    copies = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    salt = F.when(F.col("src").isin(hot), F.pmod(F.xxhash64("dst"), F.lit(salts))).otherwise(F.lit(0))
    return (copies.join(deg, "src")
            .select("src", salt.cast("int").alias("salt"), "dst",
                    (F.col("copies") / F.col("out_degree")).alias("weight"))
            .repartition(num_partitions, "src", "salt"))


def pagerank(edges: DataFrame, rounds: int = 10, num_partitions: int | None = None,
             checkpoint_every: int = 5, cache_links: bool = True, salt_hot: bool = True,
             salts: int = 8) -> DataFrame:
    """Ranks ``(node, rank)`` after ``rounds`` rounds; see the module notes for the rule.

    Sources with a large share of all edges (see ``hot_sources``) have their
    links split over ``salts`` partitions so that no task holds them all;
    without such sources links and ranks stay co-partitioned by node.

    The loop is driven from the driver but moves no data through it: each round
    is one join of the (persisted) links with the current ranks and one
    aggregation by target. Every ``checkpoint_every`` rounds, and at the end,
    the ranks are written to the session's checkpoint folder and read back,
    which cuts the lineage so that plans do not grow and a lost executor does
    not replay earlier rounds.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    conf = edges.sparkSession.conf
    saved = conf.get("spark.sql.shuffle.partitions")
    if num_partitions:
        # the per-round aggregation by target then lands in the links' partitioning,
        # so the next join reads both sides in place instead of re-shuffling ranks
        conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    try:
        n = num_partitions or int(saved)
        hot = hot_sources(edges, n) if salt_hot else []
        if hot:
            links = salted_links(edges, hot, salts, n)
        else:
            links = weighted_links(edges, num_partitions)
        if cache_links:
            links = links.persist()
        ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
        # the ranks written between rounds are removed once the final ranks are written
        with temporary_scratch(edges.sparkSession):
            for i in range(1, rounds + 1):
                if hot:
                    # a hot node's rank row is copied once per salt to meet its split links
                    spread = F.when(F.col("node").isin(hot), F.sequence(F.lit(0), F.lit(salts - 1)))
                    keyed = ranks.select("node", "rank", F.explode(
                        F.coalesce(spread, F.array(F.lit(0)))).alias("_salt"))
                    joined = links.join(keyed, (links.src == keyed.node)
                                        & (links.salt == keyed._salt))
                else:
                    joined = links.join(ranks, links.src == ranks.node)
                contributions = joined.select(F.col("dst"),
                                              (F.col("rank") * F.col("weight")).alias("c"))
                ranks = (contributions.groupBy("dst")
                         .agg((F.lit(BASE_RANK) + F.lit(DAMPING) * F.sum("c")).alias("rank"))
                         .withColumnRenamed("dst", "node"))
                if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
                    ranks = materialize(ranks, "pagerank_rounds")
            ranks = materialize(ranks, "pagerank_ranks", keep=True)
        if cache_links:
            links.unpersist()
    finally:
        conf.set("spark.sql.shuffle.partitions", saved)
    return ranks


def rank_report_lines(ranks: DataFrame) -> DataFrame:
    """One ``'<node> has rank: <rank>.'`` text line per node."""
    return ranks.select(F.format_string("%s has rank: %s.", F.col("node").cast("string"),
                                        F.col("rank").cast("string")).alias("value"))


def connected_components(links: DataFrame) -> DataFrame:
    """Connected groups of the links (a, b): (id, group), the group being its least id.

    The least node itself has no row. Alternates two steps until nothing changes:
    link all greater neighbours of a node, then all smaller ones, to the least
    neighbour. Takes about log2 of the longest chain; no group is gathered in one task.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(small.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group"))
        before = state
