"""What became of notices to users: sent, shown, opened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkpulse.operators.joins import shared_fields
from linkpulse.session import scratch_dir
from linkpulse.sources.tables import stream_table
from linkpulse.streaming.one_to_one import end_streams, join_stream
from linkpulse.streaming.snapshots import read_all_batches

NOTICE_TABLES = ("notices_sent", "notices_shown", "notices_opened")


def natural_stream_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices that were sent, shown and opened once each, all within 30 seconds.

    The three tables are joined as streams; the notices that expired or that a table
    repeats are set aside beside the result.
    """
    frames = [stream_table(spark, data_dir, name) for name in NOTICE_TABLES]
    fields = ["channel", "place", "read_seconds"]
    out = join_to_end(frames, shared_fields(frames, fields, "ts"), fields, NOTICE_TABLES)
    return read_all_batches(spark, f"{out}/joined")


def join_to_end(frames: Sequence[DataFrame], keys: Sequence[str], fields: Sequence[str],
                names: Sequence[str] = ("left", "right")) -> str:
    """Join finished streams and decide every key; returns the folder of the three outputs.

    Keys are remembered throughout, so the outputs are those of the whole tables.
    """
    spark = frames[0].sparkSession
    base = scratch_dir(spark, "one_to_one")

    def run() -> None:
        join_stream(frames, keys, fields, f"{base}/out", f"{base}/checkpoint", remember="3650 days", names=names,
                    available_now=True).awaitTermination()
    run()
    end_streams(spark, f"{base}/out")
    run()
    return f"{base}/out"


NATURAL_STREAM_JOIN_SQL = """
WITH s AS (SELECT notice_id, user_id, any_value(channel) AS channel, min(ts) AS t FROM notices_sent GROUP BY ALL HAVING count(*) = 1),
v AS (SELECT notice_id, user_id, any_value(place) AS place, min(ts) AS t FROM notices_shown GROUP BY ALL HAVING count(*) = 1),
o AS (SELECT notice_id, user_id, any_value(read_seconds) AS read_seconds, min(ts) AS t FROM notices_opened GROUP BY ALL HAVING count(*) = 1)
SELECT notice_id, user_id, channel, place, read_seconds FROM s JOIN v USING (notice_id, user_id) JOIN o USING (notice_id, user_id)
WHERE greatest(s.t, v.t, o.t) - least(s.t, v.t, o.t) <= INTERVAL 30 SECONDS
"""

ORACLES = {"natural_stream_join": NATURAL_STREAM_JOIN_SQL}
