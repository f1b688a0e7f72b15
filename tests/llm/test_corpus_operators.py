"""Quality, language, toxicity, near-duplicate and packing operators on small made-up texts."""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import language_id, order_minhash, packing, quality_rules, toxic_spans
from linkpulse.llm.blocks import Block, Words

ODD = [None, "", " \n\t ", "123 456", "é", "a" * 5000, "no\x00pe  two  spaces\n next", "\nx y\n", " lead trail "]
SCHEMA = "doc_id long, text string, lang string, id long, n int"


def frame(spark, texts, first=1):
    """Extra columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, "en", 5, 6) for i, t in enumerate(texts, first)], SCHEMA).repartition(3)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ODD + ["of x| y\n" * 9] + [" ".join(rng.choices(["the", "b#", "cc", "d!"], k=rng.randint(1, 90))) + "\nthe end\n" * (i % 3)
                                       for i in range(60)]
    texts += ["w%d " % i + " ".join(f"u{j}" for j in range(30)) for i in range(2)]

    def expected(t):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        hit = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words))

    rows = quality_rules.measure(frame(spark, texts)).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert got == [expected(t) for t in texts]
    assert not any(r.kept for r in rows if r.base_failed) and any(r.kept for r in rows)


def test_language_of_held_out_texts(spark, data_root):
    done = language_id.language_query(spark, os.path.join(data_root, "sf0.01"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = done.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_and_mixed_texts(spark):
    train = spark.createDataFrame([("the cat and the dog " * 5, "en"), ("der hund und die katze " * 5, "de"), (None, "en"),
                                   ("xyz", None)], "text string, lang string")
    model = language_id.train(train)
    assert model[0] == ["de", "en"]
    texts = [*ODD[:4], "the dog and the cat", "The cat and the dog. " * 20 + "Der hund und die katze. " * 19]
    rows = language_id.identify(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["en", "en"]
    assert rows[-1].languages == ["en", "de"] and 0.4 < rows[-1].score < 0.7
    nothing = language_id.train(train.limit(0))
    assert {r.lang_pred for r in language_id.identify(frame(spark, texts), nothing).collect()} == {"und"}


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    scores, links = rng.normal(size=9), rng.normal(size=(2, 2))
    starts, lengths = np.array([0, 4, 5]), np.array([4, 1, 4])
    p, pairs = toxic_spans.marginals(scores, starts, lengths, links)
    want, want_pairs = np.zeros(9), np.zeros((2, 2))
    for a, n in zip(starts, lengths):
        paths = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.exp([sum(scores[a + i] * y for i, y in enumerate(s)) + sum(links[x, y] for x, y in zip(s, s[1:])) for s in paths])
        for s, w in zip(paths, weight / weight.sum()):
            want[a:a + n] += w * np.array(s)
            for x, y in zip(s, s[1:]):
                want_pairs[x, y] += w
    assert np.allclose(p, want) and np.allclose(pairs, want_pairs)


def test_toxicity_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = (toxic_spans.toxicity_query(spark, folder).where("held_out").join(labels, "doc_id")
            .groupBy("toxic", "predicted").count().collect())
    counts = {(r.toxic, r.predicted): r["count"] for r in rows}
    # Some toxic labels of this table stand on texts without any such word.
    assert counts[1, 1] > 3 * counts.get((1, 0), 0) and counts.get((0, 1), 0) * 100 < counts[0, 0]


def test_toxicity_of_odd_texts(spark):
    docs = frame(spark, ODD)
    model = toxic_spans.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = toxic_spans.score(docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < 0.5 for r in rows)


@pytest.mark.parametrize("long", [order_minhash.LONG, 0])
def test_alignment_matches_edit_distance(long, monkeypatch):
    monkeypatch.setattr(order_minhash, "LONG", long)
    rng = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(400):
        a = rng.choices(range(4), k=rng.randint(0, 14))
        b = rng.choices(range(4), k=rng.randint(0, 14)) if rng.random() < .3 else [x for x in a if rng.random() < .8] + [1]
        for band in range(7):
            assert order_minhash.within_band(np.array(a), np.array(b), band) == (distance(a, b) <= band), (a, b, band)


def test_near_duplicates_are_grouped(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(150)] for _ in range(12)]
    texts, truth = [], []
    for k, words in enumerate(base):
        for copy in range(k + 1):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(150)] = "new"
            texts.append(" ".join(changed))
            truth.append(k)
    n = len(texts)
    rows = order_minhash.near_duplicates(frame(spark, texts + ODD + ["short one"] * 2)).orderBy("doc_id").collect()
    groups = [r.group for r in rows]
    assert groups[:n] == [truth.index(k) + 1 for k in truth]
    assert groups[n:n + 3] == [n + 1, n + 2, n + 3]        # texts without words stay alone
    assert groups[-1] == groups[-2] == n + len(ODD) + 1 and rows[-1].copies == 2
    assert order_minhash.near_duplicates(frame(spark, [])).collect() == []


def test_texts_at_the_threshold_are_found(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(300):
        words = [f"w{rng.randint(0, 10 ** 7)}" for _ in range(200)]
        changed = list(words)
        for at in rng.sample(range(200), 40):
            changed[at] = f"x{rng.randint(0, 10 ** 7)}"
        texts += [" ".join(words), " ".join(changed)]
    groups = {r.doc_id: r.group for r in order_minhash.near_duplicates(frame(spark, texts)).collect()}
    assert sum(groups[i] == groups[i + 1] for i in range(1, 600, 2)) >= 0.98 * 300


def test_all_texts_of_a_bucket_are_compared(spark):
    """Groups are those of all aligned pairs with a common sketch, also far from the group's first text."""
    rng = random.Random(8)
    base = [f"w{rng.randint(0, 5000)}" for _ in range(100)]
    texts = [[w if rng.random() > .11 else f"x{rng.randint(0, 10 ** 6)}" for w in base] for _ in range(300)]
    codes = {w: i for i, w in enumerate({w for t in texts for w in t})}
    rows = order_minhash.near_duplicates(frame(spark, [" ".join(t) for t in texts])).orderBy("doc_id").collect()
    data = "".join(map(" ".join, texts)).encode()
    ends = np.cumsum([len(" ".join(t)) for t in texts])
    words = Words(Block(np.arange(300), ends, np.frombuffer(data, np.uint8)))
    sketches = order_minhash.sketch(words.codes, words.docs, 300)
    coded = [np.array([codes[w] for w in t]) for t in texts]
    group = list(range(1, 301))
    for x, y in itertools.combinations(range(300), 2):
        if group[x] != group[y] and (sketches[x] == sketches[y]).any() and order_minhash.within_band(coded[x], coded[y], 20):
            low, high = sorted((group[x], group[y]))
            group = [low if g == high else g for g in group]
    assert [r.group for r in rows] == group


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta,", "it's", "x\n\ny", "ünï"], k=rng.choice([5, 300, 700, 3000]))) for _ in range(60)]
    texts += ["one<|endoftext|>two <|endoftext|> three", "<|endoftext|>"]   # made up: texts that hold an added token
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack(frame(spark, texts), packing.default_tokenizer()).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts, 1):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4
            assert zlib.crc32(ids[4 * at:4 * (at + r.length)]) == r.ids_crc32
            at += r.length
        assert 4 * at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE
    assert packing.pack(frame(spark, []), packing.default_tokenizer()).collect() == []


def test_patterns_are_near_the_bound():
    demand = np.random.default_rng(1).integers(0, 400, 256)
    plan = packing.plan_patterns(demand, 256)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all((p * np.arange(1, 257)).sum() <= 256 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (demand * np.arange(1, 257)).sum() / 256 + 1 + 0.2 * demand[128:].sum()


def test_repeated_passages_keep_documents_without_id(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(None, "a text of its own", "en", "web", 17), (1, "another one", "de", None, 11)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows = corpus_pipeline.without_repeats(spark, docs, "").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, docs.collect()), key=str)


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_columns_and_ids(spark, data_root, folder):
    import corpus_pipeline
    data_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    ids = docs.select("doc_id").distinct()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir).cache()
        assert kept.columns == corpus_pipeline.COLUMNS, name
        assert 0 < kept.count() <= docs.count() and kept.join(ids, "doc_id", "left_anti").isEmpty()
        docs = kept
