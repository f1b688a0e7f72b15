"""Quality rules: a threshold table compiled into one projection.

Everything is a built-in column expression; no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "der", "die", "und", "das", "zu", "ist",
              "de", "la", "le", "les", "et", "que", "el", "los", "en", "un")

# Ratio, lowest and highest value that a good text has (None: no limit).
RULES = (
    ("word_length", 2.0, 20.0),
    ("symbol_ratio", None, 0.3),
    ("exclamation_ratio", None, 0.5),
    ("duplicate_line_ratio", None, 0.5),
    ("stop_word_ratio", 0.03, None),  # different stop words, plus one, among the first 50 words' worth
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words in 8-word windows that stand at least twice in the text."""
    def of_windows(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.array().cast("array<int>")
        hits = _let(places, lambda s: F.flatten(F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))))
        # Neighbouring hits overlap; the last one counts its eight words in full.
        covered = _let(F.array_sort(F.array_distinct(hits)), lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p) + 1), lambda a, b: F.least(F.lit(8), b - a)),
            F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)

    def pairs(step: int) -> Callable[[Column], Column]:
        """Joins each hash with the one ``step`` places on, so that it covers twice as many words."""
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _let(hashes, pairs(step))
    return F.when(F.size(words) < 9, 0).otherwise(_let(F.slice(hashes, 1, F.size(words) - 7), of_windows))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            rules: tuple = RULES) -> DataFrame:
    """Counts and verdicts for each text.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the
    ratios of ``rules``, base_failed, kept). ``base_failed``: under 20 words, or
    over 30 % of the words in repeated 8-word windows. ``kept``: no base failure and
    every ratio within its limits. Null and empty texts have no words and fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("t"))
    t = F.col("t")

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x)))
                                           .cast("long").alias("again"))).alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("stops"),
            (F.length(t) - F.length(F.regexp_replace(t, "!", ""))).alias("exclamations"))

    words = F.array_remove(F.split(F.translate(t, "\t\n\x0b\f\r", " " * 5), " "), "")
    c = source.select("id", _let(words, counts).alias("c")).select("id", "c.*")
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "word_length": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "exclamation_ratio": F.col("exclamations") / per_word,
        "duplicate_line_ratio": F.col("lines.again") / F.greatest(F.col("lines.all"), F.lit(1)),
        "stop_word_ratio": (F.col("stops") + 1) / F.least(per_word, F.lit(50)),
    }
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    limits = [ratios[name] >= low for name, low, _ in rules if low is not None]
    limits += [ratios[name] <= high for name, _, high in rules if high is not None]
    return c.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols",
                    F.col("lines.again").alias("n_dup_lines"), "n_repeat_words",
                    *[ratios[name].alias(name) for name, _, _ in rules],
                    failed.alias("base_failed"), reduce(and_, limits, ~failed).alias("kept"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratios and verdicts for all documents."""
    return measure(read_table(spark, data_dir, "documents"))
