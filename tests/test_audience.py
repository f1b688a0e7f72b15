"""Audience sizes against sets, on made-up users and followers."""

import random

import pytest

from linkpulse.operators.audience import audience_sizes
from linkpulse.plans.requests import top_reach_urls_query


@pytest.mark.parametrize("tile_rows", [50, 1_000_000])
def test_audience_sizes_match_sets(spark, tile_rows):
    rng = random.Random(3)
    lists = {u: [rng.choice([None, *range(400)]) for _ in range(rng.choice([0, 1, 5, 300]))] for u in range(60)}
    lists[7] = None
    members = sorted({(f"link{rng.randint(0, 30)}", rng.randint(0, 80)) for _ in range(300)}) + [("alone", 99)]
    want = {}
    for key, user in members:
        want.setdefault(key, set()).update(x for x in lists.get(user) or [] if x is not None)
    got = audience_sizes(spark.createDataFrame(members, "url string, user_id long"), "url",
                         spark.createDataFrame(list(lists.items()), "user_id long, followers array<long>"), "reach", tile_rows)
    assert {r.url: r.reach for r in got.collect()} == {k: len(v) for k, v in want.items() if v}


def test_pairs_of_key_and_follower_are_no_rows(spark):
    """300 links by the same 40 users with 2000 shared followers have 24 million such pairs."""
    members = spark.range(12_000).selectExpr("concat('link', id % 300) AS url", "id div 300 AS user_id")
    followers = spark.range(40).selectExpr("id AS user_id", "sequence(1L, 2000L) AS followers")
    sizes = audience_sizes(members, "url", followers, "reach")
    assert {r.reach for r in sizes.collect()} == {2000}
    assert "cogroup" in sizes._jdf.queryExecution().executedPlan().toString().lower()


def test_top_reach_urls_of_shared_audiences(spark, scratch):
    """Links by users with the same followers: ties go to the lesser link, and no pair is a row."""
    (spark.range(600).selectExpr("concat('link', id % 30) AS url", "id div 30 AS user_id")
     .selectExpr("user_id", "array(url, null) AS urls").write.parquet(f"{scratch}/tweets.parquet"))
    spark.range(20).selectExpr("id AS user_id", "sequence(1L, 500L) AS followers").write.parquet(f"{scratch}/followers.parquet")
    top = top_reach_urls_query(spark, scratch)
    assert [(r.rank, r.url, r.reach) for r in top.orderBy("rank").collect()] == [
        (i + 1, url, 500) for i, url in enumerate(sorted(f"link{k}" for k in range(30))[:10])]
    assert "cogroup" in top._jdf.queryExecution().executedPlan().toString().lower()
