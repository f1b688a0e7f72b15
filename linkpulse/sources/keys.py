"""Key lists: one key per line, such as a watch list of user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.functions.text import trim_whitespace


def clean_id_list(entries: DataFrame, entry_col: str = "entry", out_col: str = "user_id") -> DataFrame:
    """Distinct 64-bit ids from free-text entries.

    Each entry is trimmed of blanks, tabs and carriage returns; what is then a
    plain decimal integer (optional sign) that fits in 64 bits is kept, all else
    (blank lines, comments, junk) is ignored.
    """
    trimmed = F.regexp_replace(F.col(entry_col), r"^[ \t\r]+|[ \t\r]+$", "")
    as_id = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(T.LongType()))
    return entries.select(as_id.alias(out_col)).where(F.col(out_col).isNotNull()).distinct()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_key_lines(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Lines of a key-list file as an ``entry`` column; a missing file gives no rows."""
    if not path_exists(spark, path):
        if not missing_ok:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], "entry string")
    return spark.read.text(path).withColumnRenamed("value", "entry")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct words of a one-word-per-line file: trimmed, blanks skipped, missing file empty."""
    lines = read_key_lines(spark, path, missing_ok=True)
    word = trim_whitespace(F.col("entry"))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()
