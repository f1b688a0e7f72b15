"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("web_links", "interactions", "watchlist", "tweets", "controls", "followers",
          "drpc_requests", "word_batches", "number_stream", "worker_metrics",
          "latency_samples", "vehicle_readings", "rank_reports",
          "notices_sent", "notices_shown", "notices_opened")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if type(v) is datetime.date:  # the other side gives midnight of that day
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalize(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6), ""))
        elif v is None:
            out.append((0, 0, ""))
        else:
            out.append((2, 0, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Problems found, empty when the results agree as multisets."""
    problems = []
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    a = sorted(normalize(got), key=_sort_key)
    b = sorted(normalize(expected), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0][0]!r} vs {bad[0][1]!r}")
    return problems
