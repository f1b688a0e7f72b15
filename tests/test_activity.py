"""Hand-worked cases for user activity, reply times, groups and campaigns."""

import datetime as dt

from linkpulse.plans import activity, campaigns

SCHEMA = "user1 long, user2 long, ts timestamp, interaction string, arrived_at timestamp"


def at(second, day=2):
    return dt.datetime(2026, 3, day) + dt.timedelta(seconds=second)


def log(spark, *rows):
    return spark.createDataFrame([(*r, at(0, 9)) for r in rows], SCHEMA)


def test_daily_table_corrects_days_and_ignores_repeats(spark, scratch):
    first = log(spark, (1, 2, at(5), "MT"), (1, 2, at(5), "MT"), (2, 2, at(6), "RT"), (1, None, at(7), "MT"), (3, 1, at(1, 3), "RE"))
    late = log(spark, (3, 1, at(9), "RE"), (1, 2, at(5), "MT"), (1, 2, at(5), "mt"))

    def table():
        return sorted((r.day.day, *r[1:]) for r in activity.read_daily_activity(spark, scratch).collect())

    activity.update_daily_activity(first, scratch)
    third = [(3, 1, 0, 0, 0, 0, 0, 1, 1), (3, 3, 0, 0, 1, 0, 0, 0, 1)]
    assert table() == [(2, 1, 1, 0, 0, 0, 0, 0, 1), (2, 2, 0, 1, 0, 1, 1, 0, 1), *third]
    for landed in (late, late, first):
        activity.update_daily_activity(landed, scratch)
        assert table() == [(2, 1, 1, 0, 0, 0, 0, 1, 2), (2, 2, 0, 1, 0, 1, 1, 0, 1), (2, 3, 0, 0, 1, 0, 0, 0, 1), *third]
    assert spark.read.parquet(f"{scratch}/bad").count() == 2


def test_reply_times_take_the_first_strictly_later_reply(spark):
    df = log(spark, (1, 2, at(0), "MT"), (1, 2, at(10), "MT"), (1, 2, at(30), "MT"), (3, 2, at(0), "MT"),
             (2, 1, at(10), "RE"), (2, 1, at(14), "RE"), (2, 1, at(14), "RE"), (2, 2, at(1), "MT"), (4, 5, at(1), "RE"))
    # Waits: 10 s, 4 s (the reply at the same second doesn't count), none, none.
    assert [tuple(r) for r in activity.mention_reply_times(df).collect()] == [(2, 4, 2, 4.0)]


def test_groups_follow_long_chains_of_mutual_mentions(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    rows = [(a, b, None, "MT") for a, b in chain + [(b, a) for a, b in chain] + [(5, 10), (7, 7), (1, 2), (2, 1)]]
    got = {r.user_id: (r.group_id, r.members) for r in activity.mention_groups(log(spark, *rows)).collect()}
    assert got == {i: (10, 51) for i in range(10, 61)} | {1: (1, 2), 2: (1, 2)}
    assert activity.mention_groups(log(spark, *rows).limit(0)).count() == 0


def test_campaigns_end_with_the_next_one(spark):
    posts = spark.createDataFrame(
        [(1, at(10), 7, ["a"], 1), (1, at(10), 7, ["a"], 1), (2, at(20), 8, ["b"], 1), (3, at(20), 8, ["a"], 1), (4, at(5), 7, ["a"], 1)],
        "id long, created_at timestamp, user_id long, hashtags array<string>, friends_count int")
    controls = spark.createDataFrame(
        [(1, at(10), "hashtags", "#a", None), (2, at(20), "hashtags", "#c", None), (3, at(20), "hashtags", "#b", None)],
        "control_id long, set_at timestamp, source string, tags string, fcount int")
    followers = spark.createDataFrame([(7, [1, 1, None, 2]), (8, None)], "user_id long, followers array<long>")
    got = sorted(tuple(r) for r in campaigns.campaign_audience(posts, controls, followers).collect())
    assert got == [(1, at(10), at(20), 1, 1, 2), (2, at(20), at(20), 0, 0, 0), (3, at(20), None, 1, 1, 0)]
