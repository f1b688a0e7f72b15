"""Batch file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column DataFrame as text files, one row per line."""
    col = lines.columns[0]
    lines.select(lines[col].alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
