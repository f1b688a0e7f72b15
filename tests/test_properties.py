"""Queries without a fixed result, checked against their stated bounds."""

import math
import os

from pyspark.sql import functions as F

from linkpulse.plans import numbers as pn
from linkpulse.plans import tweets as pw


def test_language_sample_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    posts = spark.read.parquet(os.path.join(data_dir, "tweets.parquet"))
    for fraction, lang in ((0.01, None), (0.2, "en")):
        got = pw.language_sample_query(spark, data_dir, fraction=fraction, lang=lang)
        cands = posts if lang is None else posts.where(F.col("lang") == lang)
        n = cands.select("id").distinct().count()
        kept_ids = got.select("id").distinct()
        k = kept_ids.count()
        assert abs(k - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        # every copy of a kept id is kept, and nothing outside the candidates appears
        expected_rows = cands.join(kept_ids, "id", "left_semi").count()
        assert got.count() == expected_rows
        if lang is not None:
            assert got.where(F.col("lang") != lang).count() == 0
        again = pw.language_sample_query(spark, data_dir, fraction=fraction, lang=lang)
        assert again.select("id").distinct().exceptAll(kept_ids).count() == 0


def test_latency_summary_stream_within_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r.window_start: r for r in pn.latency_summary_query(spark, data_dir).collect()}
    approx = {r.window_start: r for r in pn.latency_summary_stream_query(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    samples = spark.read.parquet(os.path.join(data_dir, "latency_samples.parquet"))
    per_window = {}
    for r in (samples.where(F.col("latency").isNotNull())
              .groupBy(F.window("ts", "30 seconds").start.alias("w"))
              .agg(F.sort_array(F.collect_list("latency")).alias("v")).collect()):
        per_window[r.w] = list(r.v)
    for w, e in exact.items():
        a = approx[w]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        assert math.isclose(a.mean, e.mean, rel_tol=1e-9)
        assert math.isclose(a.stddev, e.stddev, rel_tol=1e-9, abs_tol=1e-12)
        vals = per_window[w]
        n = len(vals)
        for got, q in ((a.p99, 0.99), (a.p999, 0.999)):
            assert got in vals
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1
