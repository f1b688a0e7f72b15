"""Link lists: one ``source<whitespace>target`` edge per text line.

A line is trimmed; blank lines and ``#`` comments are skipped; the first two
tokens are the edge and further tokens are ignored. A line with a single token
cannot be an edge and is set aside as bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.text import WHITESPACE_RUN, trim_whitespace


def _tokens(line: Column) -> Column:
    return F.split(trim_whitespace(line), WHITESPACE_RUN)


def _is_content(line: Column) -> Column:
    trimmed = trim_whitespace(line)
    return (trimmed != F.lit("")) & ~trimmed.startswith("#")


def classify_link_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, kind, src, dst)`` with ``kind`` one of ``edge``, ``bad`` or ``skip``.

    The tokens are computed once per line in their own projection; Catalyst
    does not merge it into the next one because the tokens are used several
    times there.
    """
    toks = lines.select(F.col(line_col).alias("line"), _tokens(F.col(line_col)).alias("_toks"))
    first = F.get(F.col("_toks"), 0)
    kind = (F.when((first == F.lit("")) | first.startswith("#"), F.lit("skip"))
            .when(F.size("_toks") >= 2, F.lit("edge")).otherwise(F.lit("bad")))
    return toks.select("line", kind.alias("kind"), first.alias("src"),
                       F.get(F.col("_toks"), 1).alias("dst"))


def parse_link_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Edges ``(src, dst)`` from link lines; repeated lines and self-loops are kept."""
    trimmed = trim_whitespace(F.col(line_col))
    toks = F.split(F.col("_t"), WHITESPACE_RUN)
    return (lines.select(trimmed.alias("_t"))
            .where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
            .select(toks.alias("_toks"))
            .where(F.size("_toks") >= 2)
            .select(F.get("_toks", 0).alias("src"), F.get("_toks", 1).alias("dst")))


def bad_link_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that hold content but fewer than two tokens, returned untrimmed."""
    line = F.col(line_col)
    return lines.where(_is_content(line) & (F.size(_tokens(line)) < 2)).select(line.alias("line"))


def read_link_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw link-list text files as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
