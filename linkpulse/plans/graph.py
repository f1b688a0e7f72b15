"""Link-graph jobs: parse a crawled link list, rank pages and report.

Each ``*_query(spark, data_dir)`` reads the tables of ``data_dir`` and returns
a DataFrame. The jobs that write files (rank report, quarantine) write under a
fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import graph
from linkpulse.operators.ranking import top_n
from linkpulse.session import materialize, scratch_dir
from linkpulse.sinks.files import write_text_lines
from linkpulse.sources.links import bad_link_lines, classify_link_lines, parse_link_lines
from linkpulse.sources.tables import read_table

DEFAULT_ROUNDS = 10


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_links", spread_rows=True)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_link_lines(link_lines(spark, data_dir))


def pagerank_job(lines: DataFrame, out_dir: str, rounds: int = DEFAULT_ROUNDS,
                 num_partitions: int | None = None) -> DataFrame:
    """Rank the pages of a link list and write the report.

    Writes ``out_dir/bad_lines`` (one-token lines, as stored) and
    ``out_dir/ranks`` (one ``'<node> has rank: <rank>.'`` line per node), and
    returns the ranks ``(node, rank)``. Lines are parsed once; the parsed lines
    are kept (memory, then disk) only while the job runs.
    """
    classified = classify_link_lines(lines).persist()
    write_text_lines(classified.where(F.col("kind") == "bad").select("line"), f"{out_dir}/bad_lines")
    edges = classified.where(F.col("kind") == "edge").select("src", "dst")
    ranks = graph.pagerank(edges, rounds=rounds, num_partitions=num_partitions)
    write_text_lines(graph.rank_report_lines(ranks), f"{out_dir}/ranks")
    classified.unpersist()
    return ranks


def pagerank_query(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """PageRank of the crawled pages, with the rank report written alongside."""
    return pagerank_job(link_lines(spark, data_dir), scratch_dir(spark, "pagerank"), rounds=rounds)


def pagerank_partitioned_query(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS,
                               num_partitions: int = 50) -> DataFrame:
    """The same PageRank with links hash-partitioned by source once and reused each round."""
    return pagerank_job(link_lines(spark, data_dir), scratch_dir(spark, "pagerank_partitioned"),
                        rounds=rounds, num_partitions=num_partitions)


def page_out_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source page with its sorted targets (repeats kept) and out-degree."""
    return graph.adjacency_lists(link_edges(spark, data_dir))


def bad_link_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines that hold content but cannot be read as an edge, set aside in a folder of their own."""
    return materialize(bad_link_lines(read_table(spark, data_dir, "web_links")), "bad_link_lines")


def rank_contributions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each link passes to its target in the first round."""
    return graph.first_round_contributions(link_edges(spark, data_dir))


def mention_edges(interactions: DataFrame) -> DataFrame:
    """Mention graph: one ``user1 -> user2`` edge per ``MT`` row with both users present."""
    return (interactions
            .where((F.col("interaction") == "MT") & F.col("user1").isNotNull()
                   & F.col("user2").isNotNull())
            .select(F.col("user1").alias("src"), F.col("user2").alias("dst")))


def mention_rank_query(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """PageRank of users over the mention graph."""
    edges = mention_edges(read_table(spark, data_dir, "interactions"))
    return graph.pagerank(edges, rounds=rounds).select(
        F.col("node").alias("user_id"), "rank")


def pagerank_top_pages_query(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS,
                             n: int = 10) -> DataFrame:
    """The ``n`` highest-ranked pages, ties by node."""
    ranks = graph.pagerank(link_edges(spark, data_dir), rounds=rounds)
    return top_n(ranks, [F.desc("rank"), F.asc("node")], n, rank_col="rank_no").select(
        "rank_no", "node", "rank")


# -- DuckDB statements of what the queries return (tables are views by name) ----

_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
LINK_EDGES_SQL = rf"""
parsed AS (
  SELECT line, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM web_links),
toks AS (
  SELECT line, t, regexp_split_to_array(t, '{_WS}+') AS a FROM parsed
  WHERE t <> '' AND NOT starts_with(t, '#')),
edges AS (SELECT a[1] AS src, a[2] AS dst FROM toks WHERE len(a) >= 2)"""

PAGE_OUT_LINKS_SQL = f"""
WITH {LINK_EDGES_SQL}
SELECT src, list_sort(list(dst)) AS neighbors, count(*) AS out_degree FROM edges GROUP BY src
"""

BAD_LINK_LINES_SQL = f"""
WITH {LINK_EDGES_SQL}
SELECT line FROM toks WHERE len(a) < 2
"""

RANK_CONTRIBUTIONS_SQL = f"""
WITH {LINK_EDGES_SQL}
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS contribution FROM edges
"""


def _pagerank_sql(edges_cte: str, rounds: int, node_alias: str = "node") -> str:
    """Unrolled rounds: each one joins the previous ranks to the edges."""
    parts = [edges_cte,
             "deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)",
             "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM edges)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / deg.d) AS rank "
            f"FROM edges e JOIN deg ON e.src = deg.src JOIN r{i - 1} r ON e.src = r.node "
            f"GROUP BY e.dst)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node AS {node_alias}, rank FROM r{rounds}\n"


PAGERANK_SQL = _pagerank_sql(LINK_EDGES_SQL.strip(), DEFAULT_ROUNDS)

MENTION_RANK_SQL = _pagerank_sql(
    "edges AS (SELECT user1 AS src, user2 AS dst FROM interactions "
    "WHERE interaction = 'MT' AND user1 IS NOT NULL AND user2 IS NOT NULL)",
    DEFAULT_ROUNDS, "user_id")

PAGERANK_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS rank_no, node, rank
FROM ({PAGERANK_SQL}) ORDER BY rank DESC, node LIMIT 10
"""

ORACLES = {
    "pagerank": PAGERANK_SQL,
    "pagerank_partitioned": PAGERANK_SQL,
    "page_out_links": PAGE_OUT_LINKS_SQL,
    "bad_link_lines": BAD_LINK_LINES_SQL,
    "rank_contributions": RANK_CONTRIBUTIONS_SQL,
    "mention_rank": MENTION_RANK_SQL,
    "pagerank_top_pages": PAGERANK_TOP_PAGES_SQL,
}
