"""Request/response jobs: each row of ``drpc_requests`` is answered by a join
against tables derived from the posts, keyed by its ``request_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.text import split_spaces
from linkpulse.operators.aggregates import count_by_key
from linkpulse.operators.audience import audience_sizes
from linkpulse.operators.ranking import top_n
from linkpulse.plans.tweets import posts, raw_words
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table, stream_table
from linkpulse.streaming.batches import answer_requests, run_to_end
from linkpulse.streaming.snapshots import batch_rows


def requests(spark: SparkSession, data_dir: str, func: str) -> DataFrame:
    return read_table(spark, data_dir, "drpc_requests").where(F.col("func") == func)


# -- reach ---------------------------------------------------------------------

def link_posters(tweets: DataFrame) -> DataFrame:
    """``(url, user_id)``: distinct authors of the posts holding each link."""
    return (tweets.select(F.explode("urls").alias("url"), "user_id")
            .where(F.col("url").isNotNull()).distinct())


def link_reach(posters: DataFrame, followers: DataFrame) -> DataFrame:
    """``(url, posters, reach)``: distinct posters and distinct followers of the posters."""
    posters = materialize(posters, "posters")
    reach = audience_sizes(posters, "url", followers, "reach")
    n_posters = count_by_key(posters, ["url"], "posters")
    return (n_posters.join(reach, "url", "left")
            .select("url", "posters", F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


def url_reach_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_reach(link_posters(posts(spark, data_dir)),
                      read_table(spark, data_dir, "followers"))


def top_reach_urls_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    reach = url_reach_all_query(spark, data_dir)
    return top_n(reach, [F.desc("reach"), F.asc("url")], n).select("rank", "url", "reach")


def answer_reach(reqs: DataFrame, tweets: DataFrame, followers: DataFrame) -> DataFrame:
    """``(request_id, url, reach)`` per request; unknown or null links reach 0.

    Only the requested links are expanded: posts are first cut down to those
    links with a semi join, so the work follows the requests, not every link.
    """
    asked = reqs.select("request_id", F.col("args").alias("url"))
    wanted = asked.where(F.col("url").isNotNull()).select("url").distinct()
    posters = link_posters(tweets).join(wanted, "url", "left_semi")
    reach = link_reach(posters, followers).select("url", "reach")
    return (asked.join(reach, "url", "left")
            .select("request_id", "url", F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


REACH = "request_id long, url string, reach long"


def reach_stream(reqs: DataFrame, data_dir: str, out_dir: str, checkpoint: str,
                 available_now: bool = False, every: str = "5 seconds"):
    """Answer reach requests as they arrive, each once, from the posts and followers stored by then."""
    def answer(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        return answer_reach(batch, posts(spark, data_dir), read_table(spark, data_dir, "followers"))

    return answer_requests(reqs.where(F.col("func") == "reach"), answer, out_dir, checkpoint,
                           available_now=available_now, every=every)


def url_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = stream_table(spark, data_dir, "drpc_requests")
    out = run_to_end(spark, "url_reach", lambda out, ck: reach_stream(reqs, data_dir, out, ck, available_now=True))
    return batch_rows(spark, out, REACH)


# -- word lookups ------------------------------------------------------------------

def request_pieces(reqs: DataFrame) -> DataFrame:
    """``(request_id, piece_no, word)``: the single-space pieces of each request."""
    return reqs.select("request_id", F.posexplode(split_spaces("args")).alias("piece_no", "word"))


def requested_word_counts(pieces: DataFrame, tweets: DataFrame) -> DataFrame:
    """``(word, count)`` over all posts, for the requested words only.

    The semi join against the (small) set of requested words runs before the
    count, so only those words are shuffled.
    """
    wanted = pieces.select("word").distinct()
    return count_by_key(raw_words(tweets).join(wanted, "word", "left_semi"), ["word"])


def word_request_sums_query(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = requests(spark, data_dir, "words")
    pieces = request_pieces(reqs)
    counts = requested_word_counts(pieces, posts(spark, data_dir))
    sums = (pieces.join(counts, "word").groupBy("request_id")
            .agg(F.sum("count").alias("sum")))
    return (reqs.select("request_id").join(sums, "request_id", "left")
            .select("request_id", F.coalesce("sum", F.lit(0)).cast("long").alias("sum")))


def word_request_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = requests(spark, data_dir, "words").where(F.col("args").isNotNull())
    pieces = request_pieces(reqs)
    counts = requested_word_counts(pieces, posts(spark, data_dir))
    return pieces.join(counts, "word").select("request_id", "word", "count")


def exclamation_replies(reqs: DataFrame, suffix: str = "!", times: int = 1) -> DataFrame:
    """``(request_id, reply)``: the argument followed by ``suffix`` ``times`` over."""
    return reqs.select("request_id", F.concat(F.col("args"), F.lit(suffix * times)).alias("reply"))


def exclamation_replies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclamation_replies(requests(spark, data_dir, "exclamation"))


# -- DuckDB statements of what the queries return (tables are views by name) ----

_REACH = """
posters AS (SELECT DISTINCT url, user_id FROM (SELECT unnest(urls) AS url, user_id FROM tweets)
            WHERE url IS NOT NULL),
fl AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, unnest(followers) AS f FROM followers)
       WHERE f IS NOT NULL),
aud AS (SELECT DISTINCT p.url, fl.f FROM posters p JOIN fl ON p.user_id = fl.user_id),
reach AS (SELECT p.url, count(DISTINCT p.user_id) AS posters,
                 (SELECT count(*) FROM aud WHERE aud.url = p.url) AS reach
          FROM posters p GROUP BY p.url)"""

URL_REACH_ALL_SQL = f"""
WITH {_REACH}
SELECT url, posters, CAST(reach AS BIGINT) AS reach FROM reach
"""

TOP_REACH_URLS_SQL = f"""
WITH {_REACH}
SELECT CAST(row_number() OVER (ORDER BY reach DESC, url) AS INTEGER) AS rank, url,
       CAST(reach AS BIGINT) AS reach
FROM reach ORDER BY reach DESC, url LIMIT 10
"""

URL_REACH_SQL = f"""
WITH {_REACH}
SELECT r.request_id, r.args AS url, CAST(coalesce(reach.reach, 0) AS BIGINT) AS reach
FROM drpc_requests r LEFT JOIN reach ON r.args = reach.url
WHERE r.func = 'reach'
"""

_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_COUNTS = f"""wc AS (SELECT word, count(*) AS count FROM
  (SELECT unnest(list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '')) AS word FROM tweets)
  GROUP BY word),
pieces AS (SELECT request_id, unnest(list_filter(string_split(args, ' '), lambda x: x <> '')) AS word
           FROM drpc_requests WHERE func = 'words' AND args IS NOT NULL)"""

WORD_REQUEST_SUMS_SQL = f"""
WITH {_COUNTS},
s AS (SELECT p.request_id, sum(wc.count) AS s FROM pieces p JOIN wc ON p.word = wc.word GROUP BY 1)
SELECT r.request_id, CAST(coalesce(s.s, 0) AS BIGINT) AS sum
FROM drpc_requests r LEFT JOIN s ON r.request_id = s.request_id WHERE r.func = 'words'
"""

WORD_REQUEST_LOOKUP_SQL = f"""
WITH {_COUNTS}
SELECT p.request_id, p.word, wc.count FROM pieces p JOIN wc ON p.word = wc.word
"""

EXCLAMATION_REPLIES_SQL = """
SELECT request_id, args || '!' AS reply FROM drpc_requests WHERE func = 'exclamation'
"""

ORACLES = {
    "url_reach": URL_REACH_SQL,
    "url_reach_all": URL_REACH_ALL_SQL,
    "top_reach_urls": TOP_REACH_URLS_SQL,
    "word_request_sums": WORD_REQUEST_SUMS_SQL,
    "word_request_lookup": WORD_REQUEST_LOOKUP_SQL,
    "exclamation_replies": EXCLAMATION_REPLIES_SQL,
}
