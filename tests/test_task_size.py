"""Rows per task follow a limit, not the size of the files, on made-up posts and interactions."""

import pytest

from linkpulse.plans import activity, tweets


@pytest.mark.parametrize("query", [tweets.trending_words_query, tweets.skewed_trending_words_query])
def test_words_by_time_are_counted_in_small_tasks(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(tweets, "TASK_POSTS", 10)
    (spark.range(400).selectExpr("id", "timestamp_seconds(1772409600 + id div 40) AS created_at", "concat('tide w', id) AS text")
     .coalesce(1).write.parquet(f"{scratch}/tweets.parquet"))
    top = query(spark, scratch)
    assert "hashpartitioning(id" in (plan := top._jdf.queryExecution().executedPlan().toString()) and ", 40)" in plan
    rows = top.where("rank = 1").orderBy("window_end").collect()
    assert [(r.word, r["count"]) for r in rows] == [("tide", n) for n in (120, 240, 360, 280, 160, 40)]


def test_daily_activity_is_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(activity, "TASK_EVENTS", 10)
    events = spark.range(300).selectExpr("1L AS user1", "id % 3 AS user2", "timestamp_seconds(1772409600 + id) AS ts", "'MT' AS interaction")
    table = activity.daily_activity(events.coalesce(1))
    assert "hashpartitioning(day" in (plan := table._jdf.queryExecution().executedPlan().toString()) and ", 60)" in plan
    got = {r.user_id: (r.mentions_made, r.mentions_received, r.contacts) for r in table.collect()}
    assert got == {0: (0, 100, 1), 1: (300, 100, 2), 2: (0, 100, 1)}
