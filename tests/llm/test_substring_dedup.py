"""Substring de-duplication against brute-force versions on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from linkpulse.llm import suffix_dedup
from linkpulse.llm.blocks import ask, bucket_count, to_blocks
from linkpulse.llm.recompression import drop_repeated_words
from linkpulse.llm.repeats import held_elsewhere
from linkpulse.llm.suffix_dedup import drop_repeated_bytes, suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs():
    """Random texts over few words, so that passages, runs and whole texts repeat."""
    rng = random.Random(5)
    words = ["a", "bb", "ccc", "né", "日本", "x#y", "ddd", "e"]
    passages = [" ".join(rng.choices(words, k=rng.randint(10, 40))) for _ in range(5)]
    docs = [(1, None), (2, ""), (3, " \t\n"), (4, "z" * 400), (5, "z" * 230), (6, "a " * 60),
            (7, "a " * 35 + "bb " * 20), (8, "bb " * 9 + "a " * 20), (None, passages[0]), (9, "\x00\x01" * 60)]
    for i in range(10, 90):
        parts = [rng.choice(passages) if rng.random() < .5 else " ".join(rng.choices(words, k=rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 4))]
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(parts)))
    docs += [(100, docs[20][1]), (100, docs[20][1]), (0, docs[30][1]), (-5, docs[40][1])]
    rng.shuffle(docs)
    return docs


def frame(spark, docs):
    """Extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in docs],
                                 "doc_id long, text string, block int, kept string").repartition(3)


def windows_to_drop(docs, units, size):
    least = {}
    big = float("inf")
    for (i, _), u in zip(docs, units):
        for k in range(len(u) - size + 1):
            w = tuple(u[k:k + size])
            least[w] = min(least.get(w, big), big if i is None else i)
    for (i, _), u in zip(docs, units):
        gone = [False] * len(u)
        for k in range(len(u) - size + 1):
            if least[tuple(u[k:k + size])] < (big if i is None else i):
                gone[k:k + size] = [True] * size
        yield gone


def test_words_match_brute_force(spark):
    docs = made_up_docs()
    units = [WORD.findall(t or "") for _, t in docs]
    want = sorted(((str(i), len(u), sum(g), " ".join(w for w, x in zip(u, g) if not x))
                   for (i, _), u, g in zip(docs, units, windows_to_drop(docs, units, 13))))
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in drop_repeated_words(frame(spark, docs)).collect())
    assert sum(w[2] for w in want) > 100
    assert got == want


@pytest.mark.parametrize("hot", [1000, 1])
def test_bytes_match_brute_force(spark, hot, monkeypatch):
    docs = made_up_docs()
    units = [(t or "").encode() for _, t in docs]
    want = []
    for (i, _), u, g in zip(docs, units, windows_to_drop(docs, units, 50)):
        spans = sum(x and not y for x, y in zip(g, [False, *g]))
        want.append((str(i), len(u), sum(g), spans, hashlib.sha256(bytes(b for b, x in zip(u, g) if not x)).hexdigest()))
    monkeypatch.setattr(suffix_dedup, "HOT_PASSAGES", hot)
    got = [(str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans),
            hashlib.sha256(r.kept).hexdigest()) for r in drop_repeated_bytes(frame(spark, docs)).collect()]
    assert sorted(got) == sorted(want)


def test_messages_follow_the_texts_not_the_partitions(spark):
    """A block writes to a bounded number of buckets, however many shuffle partitions there are."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    blocks = to_blocks(frame(spark, made_up_docs()))
    spark.conf.set("spark.sql.shuffle.partitions", 5000)
    try:
        buckets = bucket_count(blocks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    keys = np.arange(100_000, dtype=np.uint64) << np.uint64(47)
    asked = ask(blocks, "held", lambda block: (keys, []), held_elsewhere, buckets).collect()
    assert buckets == 8 * spark.sparkContext.defaultParallelism
    assert len(asked) == 3 and all(len(row.held) <= buckets for row in asked)


@pytest.mark.parametrize("drop", [drop_repeated_words, drop_repeated_bytes])
def test_empty_table(spark, drop):
    assert drop(frame(spark, [])).collect() == []


def test_suffix_order_matches_sorted_suffixes():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"abc", k=rng.randint(1, 30))) for _ in range(40)] + [b"abcabc"] * 3
    ends = np.cumsum([len(s) for s in strings])
    bwt, common = suffix_order(np.frombuffer(b"".join(strings), np.uint8), ends)
    # A string's end sorts before all symbols, and ends sort by string.
    suffixes = sorted((s[k:], i, k) for i, s in enumerate(strings) for k in range(len(s) + 1))
    assert [int(b) for b in bwt] == [0 if k == 0 else strings[i][k - 1] - 96 for _, i, k in suffixes]

    def shared(a, b):
        return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert common[1:].tolist() == [shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
