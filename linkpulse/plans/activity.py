"""What users do together: daily activity, reply times and groups that talk.

All jobs read the interaction log ``interactions(user1, user2, ts, interaction,
arrived_at)``, in which rows may come late or more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.aggregates import exact_rank_values
from linkpulse.operators.graph import connected_components
from linkpulse.operators.ordered import running_aggregates
from linkpulse.plans.interactions import INTERACTION_COLUMNS, VALID_KINDS, interactions
from linkpulse.session import materialize, scratch_dir
from linkpulse.sources.keys import path_exists
from linkpulse.sources.tables import deal

DAILY_COUNTS = {"mentions": "MT", "retweets": "RT", "replies": "RE"}
EVENT = ["user1", "user2", "ts", "interaction"]
TASK_EVENTS = 500_000  # interactions that one task compares or counts by pair of users
ACTIVITY_SCHEMA = ("day date, user_id long, mentions_made long, retweets_made long, replies_made long, "
                   "mentions_received long, retweets_received long, replies_received long, contacts long")


# -- daily activity --------------------------------------------------------------

def daily_activity(events: DataFrame) -> DataFrame:
    """One row per day and user of distinct, readable interactions."""
    def side(user: str, other: str, role: str) -> Column:
        return F.struct(F.col(user).alias("user_id"), F.col(other).alias("other"), F.lit(role).alias("role"))

    sides = events.select(F.to_date("ts").alias("day"), "interaction", F.inline(F.array(side("user1", "user2", "made"), side("user2", "user1", "received"))))
    names = [(f"{what}_{role}", kind, role) for role in ("made", "received") for what, kind in DAILY_COUNTS.items()]
    # First per pair of users, so that a busy account is counted by many tasks.
    pairs = deal(sides, ["day", "user_id", "other"], TASK_EVENTS).groupBy("day", "user_id", "other").agg(
        *[F.count_if((F.col("interaction") == kind) & (F.col("role") == role)).alias(name) for name, kind, role in names])
    return pairs.groupBy("day", "user_id").agg(
        *[F.sum(name).alias(name) for name, _, _ in names], F.count_if(F.col("other") != F.col("user_id")).alias("contacts"))


def _add_to_days(rows: DataFrame, day: str, folder: str) -> DataFrame:
    """Add distinct rows to the days they belong to; returns all rows of these days."""
    spark = rows.sparkSession
    if path_exists(spark, folder):
        kept = spark.read.schema(rows.schema).parquet(folder)
        rows = rows.unionByName(kept.join(rows.select(day).distinct(), day, "left_semi"))
    rows = materialize(deal(rows, rows.columns, TASK_EVENTS).distinct(), "days")  # complete before the folder is written
    _replace_days(rows, day, folder)
    return rows


def _replace_days(rows: DataFrame, day: str, folder: str) -> None:
    """Write the days in ``rows`` anew and leave the others alone."""
    (rows.repartitionByRange(*rows.columns[:3]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(folder))


def update_daily_activity(landed: DataFrame, folder: str) -> None:
    """Take newly landed interactions into the daily table below ``folder``.

    ``events`` keeps each readable interaction once, ``bad`` the other rows by
    landing day, ``activity`` the daily table. Only days with landed rows are
    written. Taking the same rows in again, also after a run that broke off,
    gives the same table.
    """
    good = F.coalesce(F.col("user1").isNotNull() & F.col("user2").isNotNull() & F.col("ts").isNotNull()
                      & F.col("interaction").isin(*VALID_KINDS), F.lit(False))
    _add_to_days(landed.where(~good).select(F.to_date("arrived_at").alias("landed_on"), *INTERACTION_COLUMNS),
                 "landed_on", f"{folder}/bad")
    events = _add_to_days(landed.where(good).select(F.to_date("ts").alias("day"), *EVENT), "day", f"{folder}/events")
    _replace_days(daily_activity(events), "day", f"{folder}/activity")


def read_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    table = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{folder}/activity")
    return table.select("day", *[c for c in table.columns if c != "day"])


def daily_user_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity of each user: rows that landed on their day first, late ones in a second run."""
    folder = scratch_dir(spark, "daily_user_activity")
    landed = interactions(spark, data_dir)
    on_time = F.coalesce(F.to_date("arrived_at") == F.to_date("ts"), F.lit(False))
    for part in (landed.where(on_time), landed.where(~on_time)):
        update_daily_activity(part, folder)
    return read_daily_activity(spark, folder)


# -- reply times -----------------------------------------------------------------

def mention_reply_times(df: DataFrame) -> DataFrame:
    """Per mentioned user: mentions, how many were answered, and the median wait in seconds.

    A mention is answered by the first later reply of the mentioned user to its
    author. Events of a pair of users are scanned from the latest to the earliest.
    """
    reply = F.col("interaction") == "RE"
    events = (df.where(F.col("interaction").isin("MT", "RE") & (F.col("user1") != F.col("user2")) & F.col("ts").isNotNull())
              .select(*EVENT).distinct()
              .select(F.when(reply, F.col("user2")).otherwise(F.col("user1")).alias("author"),
                      F.when(reply, F.col("user1")).otherwise(F.col("user2")).alias("user_id"),
                      (-F.unix_micros("ts")).alias("back"), reply.alias("is_reply"))
              .withColumn("reply_back", F.when(F.col("is_reply"), F.col("back"))))
    # At equal times the mention comes first in the scan, so that it doesn't see the reply.
    seen = running_aggregates(events, ["back", "is_reply"], [("next_reply", "reply_back", "max")], keys=["author", "user_id"])
    waits = materialize(seen.where(~F.col("is_reply")).select("user_id", (F.col("back") - F.col("next_reply")).alias("wait")), "waits")
    counts = waits.groupBy("user_id").agg(F.count(F.lit(1)).alias("mentions"), F.count("wait").alias("answered"))
    medians = exact_rank_values(waits, ["user_id"], "wait", {"median": F.ceil(F.col("n") / 2)})
    return counts.join(medians, "user_id", "left").select(
        "user_id", "mentions", "answered", (F.col("median") / 1e6).alias("median_wait"))


def mention_reply_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_reply_times(interactions(spark, data_dir))


# -- groups ----------------------------------------------------------------------

def mention_groups(df: DataFrame) -> DataFrame:
    """``(user_id, group_id, members)``: users linked by mentions in both directions, over any number of links."""
    forth = F.col("user1") < F.col("user2")
    links = (df.where((F.col("interaction") == "MT") & (F.col("user1") != F.col("user2")))
             .groupBy(F.least("user1", "user2").alias("a"), F.greatest("user1", "user2").alias("b"))
             .agg(F.bool_or(forth).alias("forth"), F.bool_or(~forth).alias("back"))
             .where("forth and back").select("a", "b"))
    others = connected_components(links)
    sizes = others.groupBy("group").agg((F.count(F.lit(1)) + 1).alias("members"))
    users = others.unionByName(sizes.select(F.col("group").alias("id"), "group"))
    return users.join(sizes, "group").select(F.col("id").alias("user_id"), F.col("group").alias("group_id"), "members")


def mention_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_groups(interactions(spark, data_dir))


# -- DuckDB statements of what the queries return (tables are views by name) ----

DAILY_USER_ACTIVITY_SQL = """
WITH good AS (SELECT DISTINCT user1, user2, ts, interaction FROM interactions
              WHERE user1 IS NOT NULL AND user2 IS NOT NULL AND ts IS NOT NULL AND interaction IN ('MT', 'RT', 'RE')),
sides AS (SELECT CAST(ts AS DATE) AS day, user1 AS user_id, user2 AS other, interaction AS k, 1 AS made FROM good
          UNION ALL SELECT CAST(ts AS DATE), user2, user1, interaction, 0 FROM good)
SELECT day, user_id,
       count(*) FILTER (k = 'MT' AND made = 1) AS mentions_made, count(*) FILTER (k = 'RT' AND made = 1) AS retweets_made,
       count(*) FILTER (k = 'RE' AND made = 1) AS replies_made, count(*) FILTER (k = 'MT' AND made = 0) AS mentions_received,
       count(*) FILTER (k = 'RT' AND made = 0) AS retweets_received, count(*) FILTER (k = 'RE' AND made = 0) AS replies_received,
       count(DISTINCT other) FILTER (other <> user_id) AS contacts
FROM sides GROUP BY day, user_id
"""

MENTION_REPLY_TIMES_SQL = """
WITH e AS (SELECT DISTINCT user1, user2, ts, interaction FROM interactions
           WHERE user1 <> user2 AND ts IS NOT NULL AND interaction IN ('MT', 'RE')),
waits AS (SELECT m.user2 AS user_id, m.user1, m.ts, min(epoch_us(r.ts) - epoch_us(m.ts)) AS wait
          FROM e m LEFT JOIN e r ON r.interaction = 'RE' AND r.user1 = m.user2 AND r.user2 = m.user1 AND r.ts > m.ts
          WHERE m.interaction = 'MT' GROUP BY ALL)
SELECT user_id, count(*) AS mentions, count(wait) AS answered, quantile_disc(wait, 0.5) / 1e6 AS median_wait
FROM waits GROUP BY user_id
"""

MENTION_GROUPS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT user1 AS a, user2 AS b FROM interactions WHERE interaction = 'MT' AND user1 <> user2),
links AS (SELECT m.a, m.b FROM m JOIN m r ON r.a = m.b AND r.b = m.a),
reached AS (SELECT a AS user_id, a AS other FROM links
            UNION SELECT reached.user_id, links.b FROM reached JOIN links ON links.a = reached.other)
SELECT user_id, min(other) AS group_id, count(*) AS members FROM reached GROUP BY user_id
"""

ORACLES = {
    "daily_user_activity": DAILY_USER_ACTIVITY_SQL,
    "mention_reply_times": MENTION_REPLY_TIMES_SQL,
    "mention_groups": MENTION_GROUPS_SQL,
}
