"""What each hashtag campaign reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.operators.audience import audience_sizes
from linkpulse.operators.joins import asof_lookup
from linkpulse.plans.tweets import _SETTINGS, controls, posts, selected_posts
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table


def campaign_audience(df: DataFrame, ctl: DataFrame, followers: DataFrame) -> DataFrame:
    """Per period of a hashtag set: selected posts, their authors, and the authors' distinct followers.

    A period lasts from its control row to the next one; of rows set at the same
    time only the last has a period. Periods without posts are reported with zeros.
    """
    sets = ctl.where((F.col("source") == "hashtags") & F.col("tags").isNotNull())
    # The settings table is small and doesn't grow with posts or users.
    periods = sets.select("control_id", F.col("set_at").alias("started_at"),
                          F.lead("set_at").over(Window.orderBy("set_at", "control_id")).alias("ended_at"))
    picked = selected_posts(df, ctl).select("id", "user_id", "created_at")
    placed = asof_lookup(picked, "created_at", sets, "set_at", "control_id", F.col("control_id"), "period", F.lit(None).cast("long"))
    placed = materialize(placed.where(F.col("period").isNotNull()).select("period", "id", "user_id").distinct(), "campaign_posts")
    post_counts = placed.select("period", "id").distinct().groupBy("period").agg(F.count(F.lit(1)).alias("posts"))
    authors = placed.select("period", "user_id").distinct()
    author_counts = authors.groupBy("period").agg(F.count(F.lit(1)).alias("authors"))
    reached = audience_sizes(authors, "period", followers, "audience")
    out = periods.withColumnRenamed("control_id", "period")
    for part in (post_counts, author_counts, reached):
        out = out.join(part, "period", "left")
    return out.fillna(0, ["posts", "authors", "audience"]).withColumnRenamed("period", "control_id")


def campaign_audience_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_audience(posts(spark, data_dir), controls(spark, data_dir), read_table(spark, data_dir, "followers"))


CAMPAIGN_AUDIENCE_SQL = f"""
WITH {_SETTINGS},
periods AS (SELECT control_id, set_at AS started_at, lead(set_at) OVER (ORDER BY set_at, control_id) AS ended_at
            FROM controls WHERE source = 'hashtags' AND tags IS NOT NULL),
hits AS (SELECT p.control_id, s.id, s.user_id FROM periods p
         JOIN selected s ON s.created_at >= p.started_at AND (p.ended_at IS NULL OR s.created_at < p.ended_at)),
reach AS (SELECT control_id, count(DISTINCT f) AS audience
          FROM (SELECT DISTINCT h.control_id, unnest(followers) AS f FROM hits h JOIN followers USING (user_id))
          GROUP BY control_id)
SELECT p.*, count(DISTINCT h.id) AS posts, count(DISTINCT h.user_id) AS authors, coalesce(any_value(r.audience), 0) AS audience
FROM periods p LEFT JOIN hits h USING (control_id) LEFT JOIN reach r USING (control_id) GROUP BY ALL
"""

ORACLES = {"campaign_audience": CAMPAIGN_AUDIENCE_SQL}
