"""Set operations over rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_by_position(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, columns matched by position.

    The output takes the first input's column names.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out
