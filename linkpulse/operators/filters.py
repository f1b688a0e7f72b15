"""Row filters and predicates; all are native expressions pushed toward the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.text import tokenize


def filter_in_table(df: DataFrame, col: str, keys: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` occurs in ``keys`` (a semi join; the list may be large).

    Spark broadcasts the key side when its size is known to be small and
    falls back to a shuffled semi join otherwise.
    """
    key_col = key_col or col
    return df.join(keys.select(F.col(key_col).alias(col)), col, "left_semi")


def keyword_phrases(keywords: Iterable[str]) -> list[list[str]]:
    """Token lists of keyword phrases, normalised like post texts (see ``tokenize``)."""
    import re

    phrases = []
    for kw in keywords:
        text = re.sub(r"[!-/:-@\[-`{-~]", " ", kw)
        text = re.sub(r"[\r\n]", "", text).lower()
        toks = [t for t in text.split(" ") if t]
        if toks:
            phrases.append(toks)
    return phrases


def keyword_match(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when all tokens of some keyword phrase are tokens of ``text``."""
    phrases = keyword_phrases(keywords)
    if not phrases:
        return F.lit(True)
    tokens = tokenize(text)
    arr = F.array(*[F.array(*[F.lit(t) for t in p]) for p in phrases])
    return F.exists(arr, lambda p: F.forall(p, lambda t: F.array_contains(tokens, t)))


def keyword_filter(posts: DataFrame, keywords: Sequence[str], lang: str | None = "en",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Posts in ``lang`` matching any keyword phrase; an empty list keeps all rows."""
    if not keyword_phrases(keywords):
        return posts
    cond = keyword_match(text_col, keywords)
    if lang is not None:
        cond = (F.col(lang_col) == F.lit(lang)) & cond
    return posts.where(cond)


def stable_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Keep each ``key`` with probability ``fraction``, the same on every run.

    The decision is a hash of the key, so all copies of a key share it and a
    replayed batch keeps exactly the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) / F.lit(float(buckets))
    return df.where(u < F.lit(fraction))


def peek_metrics(df: DataFrame, name: str, metrics: Sequence[Column]):
    """Return ``(df, observation)``: the same rows, with metrics published per run.

    Uses ``DataFrame.observe``, which aggregates alongside the job without
    altering, duplicating or dropping rows. For a batch job the metrics are
    read from ``observation.get`` after an action; for a stream they appear in
    each micro-batch's progress under ``name``.
    """
    from pyspark.sql import Observation

    if df.isStreaming:
        return df.observe(name, *metrics), None
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
