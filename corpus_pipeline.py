"""Prepare a corpus for training: identify languages, drop toxic texts, keep one
of each group of near copies, cut repeated passages, and pack what is left.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
each result to the shared checkpoint folder and hands it to the next stage. Null
texts go with the first stage. Ids may be null or repeated: every row is judged by
its text. An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import language_id, order_minhash, packing, suffix_dedup, toxic_spans
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts with a main language, and set ``lang`` to it."""
    found = language_id.identify(docs, language_id.train(docs), "doc_id", "text", "text", "source", "n_chars")
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= language_id.MIN_SHARE))
    return kept.withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts whose toxicity score is under one half."""
    model = toxic_spans.fit(docs, read_table(spark, data_dir, "labels"))
    found = toxic_spans.score(docs, model, "doc_id", "text", "text", "lang", "source", "n_chars")
    return found.where("score < 0.5").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group.

    ``docs`` has to be a stored table: its rows are told apart by their place in it, as
    ids may be null or repeated. Texts without words are no copies of one another.
    """
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    groups = order_minhash.near_duplicates(placed, "place")
    return placed.join(groups.where("`group` != place").select("place"), "place", "left_anti").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has; drop texts of which nothing is left."""
    cut = suffix_dedup.drop_repeated_bytes(docs, keep=("lang", "source"))
    return (cut.withColumn("text", suffix_dedup.readable("kept")).where(F.trim("text") != "")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all remaining texts in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
