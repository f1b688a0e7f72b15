"""Jobs over landed posts ``tweets`` and the selection ``controls`` stream.

Two notions of "word" are used, as the jobs require:

* tokens (``functions.text.tokenize``): ASCII punctuation to spaces, line
  breaks deleted, lower-cased, split on single spaces;
* raw words (``functions.text.split_whitespace``): split on runs of white
  space with no other change, so case and punctuation stay.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.text import (ENGLISH_STOP_WORDS, escape_line, split_spaces,
                                      split_whitespace, tag_set, tokenize)
from linkpulse.operators.aggregates import count_by_key
from linkpulse.operators.filters import keyword_filter, stable_sample
from linkpulse.operators.joins import anti_join, asof_lookup
from linkpulse.operators.ordered import running_aggregates, with_ordinal
from linkpulse.operators.ranking import (one_per_count_per_group, rank_fraction, top_n,
                                         top_n_per_group)
from linkpulse.operators.windows import interval, sliding_sums, to_micros, window_counts
from linkpulse.session import scratch_dir
from linkpulse.sources.tables import deal, read_table, stream_table, table_path
from linkpulse.streaming.batches import run_to_end

DEFAULT_FRIEND_LIMIT = 300_000
REPORT_WINDOW = "30 seconds"
# Phrases that the registered collection looks for: posts with a refusal.
REFUSALS = ("don't", "can't", "won't")
MAX_COLLECTED = 499_999
TASK_POSTS = 50_000  # posts whose words one task counts by time


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets", spread_rows=True)


def dealt_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts for counts per short time and word, of which a task holds nearly one for each word it reads."""
    return deal(read_table(spark, data_dir, "tweets"), ["id"], TASK_POSTS)


def window_tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks that add up words by window: more than for posts, as each word is in several windows."""
    rows = read_table(spark, data_dir, "tweets").count()
    return max(spark.sparkContext.defaultParallelism, math.ceil(3 * rows / TASK_POSTS))


def controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "controls")


# -- tokens and words --------------------------------------------------------

def post_tokens(df: DataFrame, min_len: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """``(id, pos, word, *keep)``: one row per normalised token, ``pos`` from 0."""
    return (df.select("id", *keep, F.posexplode(tokenize("text", min_len)).alias("pos", "word"))
            .select("id", F.col("pos").cast("int").alias("pos"), "word", *keep))


def raw_words(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, word)``: white-space separated words, unchanged."""
    return df.select(*keep, F.explode(split_whitespace("text")).alias("word"))


def word_counts(df: DataFrame) -> DataFrame:
    """``(word, count)`` over raw words of every post row (repeats count)."""
    return count_by_key(raw_words(df), ["word"])


# -- control settings ----------------------------------------------------------

def control_tag_sets(ctl: DataFrame) -> DataFrame:
    return (ctl.where((F.col("source") == "hashtags") & F.col("tags").isNotNull())
            .select("control_id", "set_at", tag_set("tags").alias("tags")))


def with_control_settings(df: DataFrame, ctl: DataFrame, ts: str = "created_at") -> DataFrame:
    """Attach ``tags`` and ``friend_limit`` in force at each post's time (as of)."""
    tags = ctl.where(F.col("source") == "hashtags")
    limits = ctl.where(F.col("source") == "friendscount")
    out = asof_lookup(df, ts, tags, "set_at", "control_id", tag_set("tags"), "tags",
                      F.array().cast("array<string>"))
    return asof_lookup(out, ts, limits, "set_at", "control_id", F.col("fcount"), "friend_limit",
                       F.lit(DEFAULT_FRIEND_LIMIT))


def select_posts(with_settings: DataFrame) -> DataFrame:
    """Posts carrying a selected tag (exact case) whose author is under the friend limit."""
    tagged = F.exists(F.col("hashtags"), lambda h: F.array_contains(F.col("tags"), h))
    under = F.col("friends_count").isNotNull() & (F.col("friends_count") < F.col("friend_limit"))
    return with_settings.where(F.coalesce(tagged, F.lit(False)) & under)


def selected_posts(df: DataFrame, ctl: DataFrame) -> DataFrame:
    return select_posts(with_control_settings(df, ctl))


# -- windowed reports ----------------------------------------------------------

def window_distinct_posts(df: DataFrame, length: str = REPORT_WINDOW) -> DataFrame:
    """``(window_start, id, text)``: each post id once per tumbling window of ``created_at``."""
    start = F.window("created_at", interval(length)).start
    return (df.groupBy(start.alias("window_start"), "id")
            .agg(F.min_by("text", "received_at").alias("text")))


def report_words(window_posts: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """``(window_start, id, text, words)``: surviving tokens of each post in its window."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    words = F.filter(tokenize("text"), lambda t: ~F.array_contains(stop, t))
    return window_posts.withColumn("words", words)


def window_word_counts(posts_with_words: DataFrame) -> DataFrame:
    return count_by_key(posts_with_words.select("window_start", F.explode("words").alias("word")),
                        ["window_start", "word"])


def top_half_words(counts: DataFrame, one_per_count: bool = False) -> DataFrame:
    """Per window the top ``floor(d / 2)`` words, ``d`` = distinct words in the window."""
    if one_per_count:
        out = one_per_count_per_group(counts, ["window_start"], "word", "count", 0.5)
    else:
        out = rank_fraction(counts, ["window_start"], "count", "word", 0.5)
    return out.select("window_start", "rank", "word", "count")


def hashtag_reports(df: DataFrame, ctl: DataFrame, one_per_count: bool = False):
    """``(window_tweets, top_words)`` for the posts selected by the controls."""
    words = report_words(window_distinct_posts(selected_posts(df, ctl)))
    kept = words.where(F.size("words") > 0)
    window_tweets = kept.select("window_start", "id", "text")
    top = top_half_words(window_word_counts(kept), one_per_count)
    return window_tweets, top


def write_window_reports(window_tweets: DataFrame, top_words: DataFrame, path: str) -> None:
    """Per window, a report ``posts`` with one line per post and a report ``words`` with ``word:count`` lines.

    Both are written in one job with dynamic partition overwrite, so a window that
    is written again has both reports replaced together. A window without top
    words gets a words report that holds one blank line.
    """
    posts_lines = window_tweets.select("window_start", F.lit("posts").alias("report"), escape_line("text").alias("value"))
    words_lines = top_words.select("window_start", F.lit("words").alias("report"),
                                   F.concat_ws(":", "word", F.col("count").cast("string")).alias("value"))
    wordless = (window_tweets.select("window_start").distinct().join(top_words, "window_start", "left_anti")
                .select("window_start", F.lit("words").alias("report"), F.lit("").alias("value")))
    (posts_lines.unionByName(words_lines).unionByName(wordless)
     .repartitionByRange("window_start", "report", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_start", "report").text(path))


def read_window_reports(spark: SparkSession, path: str) -> DataFrame:
    """``(window_start, report, line)`` of all reports below ``path``."""
    lines = spark.read.schema("value string, window_start timestamp, report string").text(path)
    return lines.where(F.col("value") != "").select("window_start", "report", F.col("value").alias("line"))


# -- sliding word and tag counts -------------------------------------------------

def trending(items: DataFrame, key: str, length: str, every: str, n: int,
             salts: int = 0, tasks: int | None = None) -> DataFrame:
    """Top ``n`` keys per report time over the last ``length``, every ``every``.

    With ``salts > 0`` each key's first aggregation is split over ``salts``
    sub-keys, so one very frequent key is counted by several tasks; the result
    is the same. The parts are added up before they are copied into their windows.
    """
    value = None
    if salts:
        step = F.lit(to_micros(every))
        salt = F.pmod(F.xxhash64(*items.columns), F.lit(salts)).alias("_salt")
        items = (items.groupBy(F.timestamp_micros(F.floor(F.unix_micros("created_at") / step) * step).alias("created_at"), key, salt)
                 .agg(F.count(F.lit(1)).alias("_part")))
        value = "_part"
    counts = sliding_sums(items, "created_at", [key], length, every, value, tasks=tasks)
    ranked = top_n_per_group(counts, ["window_end"], [F.desc("count"), F.asc(key)], n)
    return ranked.select("window_end", "rank", key, "count")


def post_hashtags(df: DataFrame) -> DataFrame:
    """``(created_at, tag)``: one row per element of each post row's hashtags."""
    return (df.select("created_at", F.explode("hashtags").alias("tag"))
            .where(F.col("tag").isNotNull()))


def rolling_counts(items: DataFrame, key: str, length: str = "300 seconds",
                   every: str = "60 seconds", origin_us: int | None = None) -> DataFrame:
    """``(window_end, key, count, actual_seconds)`` every ``every`` over the last ``length``.

    A key is reported while its count is positive and once more, at 0, at the
    first report after it drops out. ``actual_seconds`` is how much of the
    window lies after ``origin`` (default: the earliest time floored to
    ``every``, in epoch microseconds), capped at the window length.
    """
    every_us = to_micros(every)
    length_us = (to_micros(length) // every_us) * every_us
    positive = sliding_sums(items, "created_at", [key], length_us, every_us)
    nxt = positive.select((F.col("window_end") + F.expr(f"INTERVAL {every_us} microseconds"))
                          .alias("window_end"), key)
    dropped = (nxt.join(positive.select("window_end", key), ["window_end", key], "left_anti")
               .withColumn("count", F.lit(0).cast("long")))
    out = positive.unionByName(dropped)
    if origin_us is None:
        origin_us = earliest_micros(items, "created_at", every_us)
    if origin_us is None:
        return out.withColumn("actual_seconds", F.lit(None).cast("long"))
    since = (F.unix_micros("window_end") - F.lit(origin_us)) / F.lit(1_000_000)
    actual = F.least(F.lit(length_us // 1_000_000), since.cast("long"))
    return out.withColumn("actual_seconds", actual.cast("long"))


def earliest_micros(df: DataFrame, ts: str, floor_us: int) -> int | None:
    """The earliest ``ts`` in epoch microseconds, floored to ``floor_us`` (one scalar)."""
    first = df.agg(F.min(F.unix_micros(F.col(ts))).alias("t")).collect()[0]["t"]
    return None if first is None else (int(first) // floor_us) * floor_us


def running_word_occurrences(df: DataFrame) -> DataFrame:
    """``(id, pos, word, count)``: each raw word occurrence with its count so far.

    Order: post rows by ``(received_at, id)``, each copy of a repeated row in
    full, then word position. The count per word is a parallel prefix count
    keyed by word, so a very common word is split over several tasks.
    """
    copies = (df.groupBy("id", "received_at", "text").agg(F.count(F.lit(1)).alias("_k"))
              .select("id", "received_at", "text",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("_copy")))
    occ = copies.select("id", "received_at", "_copy",
                        F.posexplode(split_whitespace("text")).alias("pos", "word"))
    counted = running_aggregates(occ, ["received_at", "id", "_copy", "pos"],
                                 [("count", None, "count")], keys=["word"])
    return counted.select("id", F.col("pos").cast("int").alias("pos"), "word", "count")


# -- queries -------------------------------------------------------------------

def tweet_tokens_query(spark: SparkSession, data_dir: str, min_len: int = 1) -> DataFrame:
    return post_tokens(posts(spark, data_dir), min_len)


def control_tag_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_tag_sets(controls(spark, data_dir))


def tweet_control_settings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_control_settings(posts(spark, data_dir), controls(spark, data_dir))
    return out.select("id", "created_at", "tags", F.col("friend_limit").cast("int").alias("friend_limit"))


def selected_tweets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return selected_posts(posts(spark, data_dir), controls(spark, data_dir)).select("id", "text")


def hashtag_top_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, top = hashtag_reports(posts(spark, data_dir), controls(spark, data_dir))
    return top


def hashtag_top_words_one_per_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, top = hashtag_reports(posts(spark, data_dir), controls(spark, data_dir), one_per_count=True)
    return top


def hashtag_window_tweets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, _ = hashtag_reports(posts(spark, data_dir), controls(spark, data_dir))
    return tweets


def hashtag_window_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports of every window and return their lines."""
    from linkpulse.streaming.jobs import hashtag_reports_stream

    tweets = stream_table(spark, data_dir, "tweets")
    out = run_to_end(spark, "hashtag_window_reports", lambda out, ck: hashtag_reports_stream(
        tweets, table_path(data_dir, "controls"), out, ck, available_now=True))
    return read_window_reports(spark, f"{out}/reports")


def tweet_window_dedup_query(spark: SparkSession, data_dir: str,
                             length: str = REPORT_WINDOW) -> DataFrame:
    start = F.window("created_at", interval(length)).start
    first = F.min_by(F.struct("created_at", "user_id", "text"), "received_at")
    return (posts(spark, data_dir).groupBy(start.alias("window_start"), "id")
            .agg(first.alias("_r"))
            .select("window_start", "id", "_r.created_at", "_r.user_id", "_r.text"))


def language_sample_query(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          lang: str | None = None) -> DataFrame:
    df = posts(spark, data_dir)
    if lang is not None:
        df = df.where(F.col("lang") == lang)
    return stable_sample(df, "id", fraction).select("id", "lang", "text")


def top_hashtags_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    tags = (posts(spark, data_dir)
            .select("id", F.explode(F.array_distinct("hashtags")).alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())
    counts = count_by_key(tags, ["tag"], "posts")
    return top_n(counts, [F.desc("posts"), F.asc("tag")], n).select("rank", "tag", "posts")


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(posts(spark, data_dir))


def word_count_upper_filtered_query(spark: SparkSession, data_dir: str,
                                    word: str = "THE") -> DataFrame:
    pieces = posts(spark, data_dir).select(F.explode(split_spaces("text")).alias("piece"))
    upper = pieces.select(F.upper("piece").alias("word")).where(F.col("word") == F.lit(word))
    return count_by_key(upper, ["word"])


def word_count_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = word_counts(posts(spark, data_dir))
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def running_word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_word_occurrences(posts(spark, data_dir))


def trending_words_query(spark: SparkSession, data_dir: str, length: str = "9 seconds",
                         every: str = "3 seconds", n: int = 5) -> DataFrame:
    tokens = post_tokens(dealt_posts(spark, data_dir), keep=["created_at"]).select("created_at", "word")
    return trending(tokens, "word", length, every, n, tasks=window_tasks(spark, data_dir))


def skewed_trending_words_query(spark: SparkSession, data_dir: str, length: str = "9 seconds",
                                every: str = "3 seconds", n: int = 5, salts: int = 4) -> DataFrame:
    tokens = post_tokens(dealt_posts(spark, data_dir), keep=["created_at"]).select(
        "created_at", "word", "id", "pos")
    return trending(tokens, "word", length, every, n, salts=salts, tasks=window_tasks(spark, data_dir)).select(
        "window_end", "rank", "word", "count")


def rolling_hashtag_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = dealt_posts(spark, data_dir)
    origin = earliest_micros(df, "created_at", to_micros("60 seconds"))
    out = rolling_counts(post_hashtags(df), "tag", origin_us=origin)
    return out.select("window_end", "tag", "count", "actual_seconds")


def trending_hashtags_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return trending(post_hashtags(dealt_posts(spark, data_dir)), "tag", "300 seconds", "60 seconds", n)


def tumbling_word_counts_query(spark: SparkSession, data_dir: str,
                               length: str = REPORT_WINDOW) -> DataFrame:
    tokens = post_tokens(dealt_posts(spark, data_dir), keep=["created_at"])
    return window_counts(tokens, "created_at", ["word"], length)


def cumulative_tumbling_word_counts_query(spark: SparkSession, data_dir: str,
                                          report_every: str = REPORT_WINDOW,
                                          reset_every: str = "300 seconds") -> DataFrame:
    """Word counts per 30-second report, cumulative since the last 5-minute reset."""
    from linkpulse.operators.windows import tumbling_key_counts

    tokens = post_tokens(dealt_posts(spark, data_dir), keep=["created_at"])
    return tumbling_key_counts(tokens, "created_at", "word", report_every, reset_every)


def keyword_collection(df: DataFrame, keywords: Sequence[str],
                       max_rows: int = MAX_COLLECTED) -> DataFrame:
    """The first ``max_rows`` matching English posts in landing order, one escaped line each.

    The matching posts are numbered in landing order with the parallel prefix
    scan and cut at ``max_rows``.
    """
    kept = keyword_filter(df, keywords, "en").select("received_at", "id", "text")
    first = with_ordinal(kept, ["received_at", "id"]).where(F.col("ordinal") <= max_rows)
    return first.select(escape_line("text").alias("line"))


def keyword_collector_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_collection(posts(spark, data_dir), REFUSALS)


def blacklist_word_counts(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Raw word counts without the words of ``blacklist(word)``."""
    return anti_join(word_counts(df), blacklist, "word")


def peek_posts(df: DataFrame):
    """Posts unchanged, with ``rows`` and ``null_lang`` observed per run."""
    from linkpulse.operators.filters import peek_metrics

    return peek_metrics(df, "posts", [F.count(F.lit(1)).alias("rows"),
                                      F.count(F.when(F.col("lang").isNull(), 1)).alias("null_lang")])


def publish_peek(df: DataFrame, folder: str) -> None:
    """Append the posts to ``folder``/posts and the run's counts, one JSON line, to ``folder``/metrics."""
    observed, metrics = peek_posts(df)
    observed.write.mode("append").parquet(f"{folder}/posts")
    counts = metrics.get
    df.sparkSession.range(1).select(F.current_timestamp().alias("at"), *[F.lit(v).alias(k) for k, v in counts.items()]
                                    ).write.mode("append").json(f"{folder}/metrics")


def peek_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the posts, publish the observed counts beside them, and return the copy."""
    folder = scratch_dir(spark, "peek_metrics")
    publish_peek(posts(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/posts")


# -- DuckDB statements of what the queries return (tables are views by name) ----

_TOKENS_EXPR = ("list_filter(string_split(lower(regexp_replace(regexp_replace(text, "
                "'[!-/:-@\\[-`{-~]', ' ', 'g'), '[\\r\\n]', '', 'g')), ' '), lambda x: length(x) >= 1)")
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_RAW_WORDS_EXPR = f"list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '')"
_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS) + "]"

TWEET_TOKENS_SQL = f"""
WITH t AS (SELECT id, {_TOKENS_EXPR} AS l FROM tweets)
SELECT id, CAST(i - 1 AS INTEGER) AS pos, l[i] AS word
FROM t, LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i)
"""

_TAG_LIST = "list_filter(string_split(tags, '#'), lambda x: x <> '')"
CONTROL_TAG_SETS_SQL = f"""
WITH c AS (SELECT control_id, set_at, {_TAG_LIST} AS l FROM controls
           WHERE source = 'hashtags' AND tags IS NOT NULL)
SELECT control_id, set_at, list_filter(l, lambda x, i: list_position(l, x) = i) AS tags FROM c
"""

_SETTINGS = f"""
tc AS (SELECT set_at, control_id, {_TAG_LIST} AS l FROM controls
       WHERE source = 'hashtags' AND tags IS NOT NULL),
hc AS (SELECT set_at, control_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS tags FROM tc),
fc AS (SELECT set_at, control_id, fcount FROM controls
       WHERE source = 'friendscount' AND fcount IS NOT NULL),
settings AS (
  SELECT t.*,
    coalesce((SELECT arg_max(hc.tags, epoch_us(hc.set_at)::HUGEINT * 1000000000 + hc.control_id)
              FROM hc WHERE hc.set_at <= t.created_at), []::VARCHAR[]) AS cur_tags,
    coalesce((SELECT arg_max(fc.fcount, epoch_us(fc.set_at)::HUGEINT * 1000000000 + fc.control_id)
              FROM fc WHERE fc.set_at <= t.created_at), 300000) AS friend_limit
  FROM tweets t),
selected AS (
  SELECT * FROM settings
  WHERE len(list_filter(hashtags, lambda h: list_contains(cur_tags, h))) > 0
    AND friends_count IS NOT NULL AND friends_count < friend_limit)"""

TWEET_CONTROL_SETTINGS_SQL = f"""
WITH {_SETTINGS}
SELECT id, created_at, cur_tags AS tags, CAST(friend_limit AS INTEGER) AS friend_limit FROM settings
"""

SELECTED_TWEETS_SQL = f"""
WITH {_SETTINGS}
SELECT id, text FROM selected
"""

_REPORT = f"""{_SETTINGS},
wp AS (SELECT (epoch_us(created_at) // 30000000) * 30000000 AS s, id,
              arg_min(text, received_at) AS text
       FROM selected GROUP BY 1, 2),
ww AS (SELECT s, id, text,
              list_filter({_TOKENS_EXPR}, lambda x: NOT list_contains({_STOP_LIST}, x)) AS words FROM wp),
wc AS (SELECT s, word, count(*) AS count FROM (SELECT s, unnest(words) AS word FROM ww) GROUP BY 1, 2),
wd AS (SELECT s, count(*) AS d FROM wc GROUP BY s)"""

HASHTAG_TOP_WORDS_SQL = f"""
WITH {_REPORT},
r AS (SELECT wc.s, word, count, d,
             row_number() OVER (PARTITION BY wc.s ORDER BY count DESC, word) AS rank
      FROM wc JOIN wd ON wc.s = wd.s)
SELECT to_timestamp((s) / 1000000) AS window_start, CAST(rank AS INTEGER) AS rank, word, count
FROM r WHERE rank <= d // 2
"""

HASHTAG_TOP_WORDS_ONE_PER_COUNT_SQL = f"""
WITH {_REPORT},
pc AS (SELECT s, count, min(word) AS word FROM wc GROUP BY s, count),
r AS (SELECT pc.s, word, count, d, row_number() OVER (PARTITION BY pc.s ORDER BY count DESC) AS rank
      FROM pc JOIN wd ON pc.s = wd.s)
SELECT to_timestamp((s) / 1000000) AS window_start, CAST(rank AS INTEGER) AS rank, word, count
FROM r WHERE rank <= d // 2
"""

HASHTAG_WINDOW_TWEETS_SQL = f"""
WITH {_REPORT}
SELECT to_timestamp((s) / 1000000) AS window_start, id, text FROM ww WHERE len(words) > 0
"""

HASHTAG_WINDOW_REPORTS_SQL = f"""
SELECT window_start, 'posts' AS report,
       replace(replace(replace(text, '\\', '\\\\'), chr(10), '\\n'), chr(13), '\\r') AS line FROM ({HASHTAG_WINDOW_TWEETS_SQL})
UNION ALL SELECT window_start, 'words', word || ':' || count FROM ({HASHTAG_TOP_WORDS_SQL})
"""

TWEET_WINDOW_DEDUP_SQL = """
SELECT to_timestamp(((epoch_us(created_at) // 30000000) * 30000000) / 1000000) AS window_start, id,
       arg_min(created_at, received_at) AS created_at, arg_min(user_id, received_at) AS user_id,
       arg_min(text, received_at) AS text
FROM tweets GROUP BY 1, 2
"""

TOP_HASHTAGS_SQL = """
WITH p AS (SELECT DISTINCT id, unnest(hashtags) AS tag FROM tweets),
c AS (SELECT tag, count(*) AS posts FROM p WHERE tag IS NOT NULL GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, tag) AS INTEGER) AS rank, tag, posts
FROM c ORDER BY posts DESC, tag LIMIT 10
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_RAW_WORDS_EXPR}) AS word FROM tweets)
GROUP BY word
"""

WORD_COUNT_UPPER_FILTERED_SQL = """
WITH p AS (SELECT upper(unnest(list_filter(string_split(text, ' '), lambda x: x <> ''))) AS word
           FROM tweets)
SELECT word, count(*) AS count FROM p WHERE word = 'THE' GROUP BY word
"""

WORD_COUNT_MESSAGES_SQL = f"""
SELECT word AS key, CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_SQL})
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH c AS (SELECT id, received_at, text,
                  row_number() OVER (PARTITION BY id, received_at, text) AS copy FROM tweets),
o AS (SELECT id, received_at, copy, l[i] AS word, i - 1 AS pos
      FROM (SELECT *, {_RAW_WORDS_EXPR} AS l FROM c), LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i))
SELECT id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY received_at, id, copy, pos) AS count
FROM o
"""


def _sliding_sql(items: str, key: str, slide_us: int, n_slides: int) -> str:
    return f"""
b AS (SELECT {key}, epoch_us(created_at) // {slide_us} AS m FROM {items} WHERE created_at IS NOT NULL),
e AS (SELECT {key}, m + k AS e FROM b, LATERAL (SELECT unnest(range(1, {n_slides + 1})) AS k)),
counts AS (SELECT to_timestamp((e * {slide_us}) / 1000000) AS window_end, e, {key}, count(*) AS count
           FROM e GROUP BY e, {key})"""


_WORD_ITEMS = f"tok AS (SELECT created_at, unnest({_TOKENS_EXPR}) AS word FROM tweets)"
TRENDING_WORDS_SQL = f"""
WITH {_WORD_ITEMS}, {_sliding_sql('tok', 'word', 3_000_000, 3)},
r AS (SELECT window_end, word, count,
             row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word) AS rank FROM counts)
SELECT window_end, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 5
"""

_TAG_ITEMS = "tg AS (SELECT created_at, tag FROM (SELECT created_at, unnest(hashtags) AS tag FROM tweets) WHERE tag IS NOT NULL)"
ROLLING_HASHTAG_COUNTS_SQL = f"""
WITH {_TAG_ITEMS}, {_sliding_sql('tg', 'tag', 60_000_000, 5)},
z AS (SELECT c.e + 1 AS e, c.tag FROM counts c
      WHERE NOT EXISTS (SELECT 1 FROM counts d WHERE d.e = c.e + 1 AND d.tag = c.tag)),
allrows AS (SELECT e, tag, count FROM counts UNION ALL SELECT e, tag, 0 FROM z),
origin AS (SELECT (min(epoch_us(created_at)) // 60000000) * 60000000 AS o FROM tweets)
SELECT to_timestamp((e * 60000000) / 1000000) AS window_end, tag, CAST(count AS BIGINT) AS count,
       CAST(least(300, (e * 60000000 - (SELECT o FROM origin)) // 1000000) AS BIGINT) AS actual_seconds
FROM allrows
"""

TRENDING_HASHTAGS_SQL = f"""
WITH {_TAG_ITEMS}, {_sliding_sql('tg', 'tag', 60_000_000, 5)},
r AS (SELECT window_end, tag, count,
             row_number() OVER (PARTITION BY window_end ORDER BY count DESC, tag) AS rank FROM counts)
SELECT window_end, CAST(rank AS INTEGER) AS rank, tag, count FROM r WHERE rank <= 10
"""

TUMBLING_WORD_COUNTS_SQL = f"""
WITH tok AS (SELECT (epoch_us(created_at) // 30000000) * 30000000 AS s, unnest({_TOKENS_EXPR}) AS word
             FROM tweets)
SELECT to_timestamp((s) / 1000000) AS window_start, to_timestamp((s + 30000000) / 1000000) AS window_end, word,
       count(*) AS count
FROM tok GROUP BY s, word
"""


def _keyword_sql(keywords, max_rows: int) -> str:
    from linkpulse.operators.filters import keyword_phrases

    phrases = keyword_phrases(keywords)
    conds = " OR ".join(
        "(" + " AND ".join(f"list_contains(tk, '{t}')" for t in p) + ")" for p in phrases)
    return f"""
WITH t AS (SELECT received_at, id, text, {_TOKENS_EXPR} AS tk FROM tweets WHERE lang = 'en')
SELECT replace(replace(replace(text, '\\', '\\\\'), chr(10), '\\n'), chr(13), '\\r') AS line
FROM t WHERE {conds} ORDER BY received_at, id LIMIT {max_rows}
"""


CUMULATIVE_TUMBLING_WORD_COUNTS_SQL = f"""
WITH c AS ({TUMBLING_WORD_COUNTS_SQL})
SELECT window_start, window_end, word,
       CAST(sum(count) OVER (PARTITION BY word, epoch_us(window_start) // 300000000
                             ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM c
"""

KEYWORD_COLLECTOR_SQL = _keyword_sql(REFUSALS, MAX_COLLECTED)

PEEK_METRICS_SQL = "SELECT * FROM tweets"

ORACLES = {
    "tweet_tokens": TWEET_TOKENS_SQL,
    "control_tag_sets": CONTROL_TAG_SETS_SQL,
    "tweet_control_settings": TWEET_CONTROL_SETTINGS_SQL,
    "selected_tweets": SELECTED_TWEETS_SQL,
    "hashtag_top_words": HASHTAG_TOP_WORDS_SQL,
    "hashtag_top_words_one_per_count": HASHTAG_TOP_WORDS_ONE_PER_COUNT_SQL,
    "hashtag_window_tweets": HASHTAG_WINDOW_TWEETS_SQL,
    "hashtag_window_reports": HASHTAG_WINDOW_REPORTS_SQL,
    "tweet_window_dedup": TWEET_WINDOW_DEDUP_SQL,
    "top_hashtags": TOP_HASHTAGS_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_upper_filtered": WORD_COUNT_UPPER_FILTERED_SQL,
    "word_count_messages": WORD_COUNT_MESSAGES_SQL,
    "running_word_count": RUNNING_WORD_COUNT_SQL,
    "trending_words": TRENDING_WORDS_SQL,
    "skewed_trending_words": TRENDING_WORDS_SQL,
    "rolling_hashtag_counts": ROLLING_HASHTAG_COUNTS_SQL,
    "trending_hashtags": TRENDING_HASHTAGS_SQL,
    "tumbling_word_counts": TUMBLING_WORD_COUNTS_SQL,
    "cumulative_tumbling_word_counts": CUMULATIVE_TUMBLING_WORD_COUNTS_SQL,
    "keyword_collector": KEYWORD_COLLECTOR_SQL,
    "peek_metrics": PEEK_METRICS_SQL,
}
