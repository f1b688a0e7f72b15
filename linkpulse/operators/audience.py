"""Exact audience sizes without a row for every pair of a key and a follower."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 4_000_000  # followers, and also members, that one task counts at a time


def _sizes(members: pa.Table, pairs: pa.Table) -> pa.Table:
    """``(key, n)``: distinct followers in ``pairs`` of each key's users in ``members``."""
    encoded = members["key"].combine_chunks().dictionary_encode()
    users, user = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    people, follower = np.unique(pairs["follower"].to_numpy(), return_inverse=True)
    once = np.unique(user * len(people) + follower)  # lists may name a follower twice
    ends = np.searchsorted(once, np.arange(len(users) + 1) * len(people))
    follower = once % max(len(people), 1)

    member, key = members["user_id"].to_numpy(), encoded.indices.to_numpy()
    at = np.searchsorted(users, member)
    known = at < len(users)
    known[known] = users[at[known]] == member[known]
    key, at = key[known], at[known]
    order = np.argsort(key, kind="stable")
    at = at[order]
    cuts = np.searchsorted(key[order], np.arange(len(encoded.dictionary) + 1))
    sizes = np.zeros(len(encoded.dictionary), np.int64)
    reached = np.zeros(len(people), bool)
    for k in np.flatnonzero(np.diff(cuts)):
        lists = [follower[ends[u]:ends[u + 1]] for u in at[cuts[k]:cuts[k + 1]]]
        if len(lists) == 1:
            sizes[k] = len(lists[0])
        elif sum(map(len, lists)) < len(people) // 16:
            sizes[k] = len(np.unique(np.concatenate(lists)))
        else:
            reached[:] = False
            for one in lists:
                reached[one] = True
            sizes[k] = np.count_nonzero(reached)
    return pa.table({"key": encoded.dictionary, "n": sizes})


def audience_sizes(members: DataFrame, key: str, followers: DataFrame, out_col: str,
                   tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(key, out_col)``: distinct followers of the users of each key; keys without any are left out.

    ``members`` holds ``(key, user_id)``. A popular key with popular users has far more
    pairs of user and follower than there are rows, so these pairs are never rows:
    followers are dealt into parts, each of which marks them in an array, key by key,
    and the counts of the parts add up. A member goes only to parts with followers of its user.
    """
    cores = members.sparkSession.sparkContext.defaultParallelism
    rows = followers.agg(F.sum(F.greatest(F.size("followers"), F.lit(0)))).first()[0] or 0
    parts, key_parts = max(cores, rows // tile_rows), members.count() // tile_rows + 1
    pairs = (followers.select("user_id", F.explode("followers").alias("follower")).where(F.col("follower").isNotNull())
             .withColumn("part", F.pmod(F.xxhash64("follower"), F.lit(parts)).cast("int")))
    places = pairs.groupBy("user_id").agg(F.collect_set("part").alias("parts"))
    sent = (members.select(F.col(key).alias("key"), "user_id").join(places, "user_id")
            .select("key", "user_id", F.explode("parts").alias("part"))
            .withColumn("key_part", F.pmod(F.xxhash64("key"), F.lit(key_parts)).cast("int")))
    wanted = pairs.join(members.select("user_id").distinct(), "user_id", "left_semi")
    copies = wanted.withColumn("key_part", F.explode(F.sequence(F.lit(0), F.lit(key_parts - 1))))
    tile = ["part", "key_part"]
    counted = sent.groupBy(*tile).cogroup(copies.groupBy(*tile)).applyInArrow(
        _sizes, f"key {dict(members.dtypes)[key]}, n long")
    return counted.groupBy(F.col("key").alias(key)).agg(F.sum("n").alias(out_col)).where(F.col(out_col) > 0)
