"""Toxic spans by a linear-chain conditional random field.

Only whole texts are labelled, so words are labelled first: the fewest word forms
that explain the toxic texts and hardly occur in clean ones are marked. A chain
over the words of each sentence is fitted to these marks. Forward-backward gives
every word's probability; a text's score joins those of its likely words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import Block, Words, block_ids, checkpointed, map_docs
from linkpulse.llm.hashing import U64, mix
from linkpulse.llm.language_id import in_fold
from linkpulse.sources.tables import read_table

MAX_TRAINING_TEXTS = 1000   # of each label; with the next two, a bound on what the driver fits
MAX_SENTENCES = 12          # without a marked word, from each of these texts
MAX_TRAINING_CHAIN = 64     # words; longer sentences are learned from in parts, but scored whole
WEIGHT_BITS = 18
PREFIXES = (4, 5, 6)        # bytes; inflected forms share their beginning
MIN_SUPPORT = 4             # toxic texts that a marked word form explains
COMMON = 0.04               # share of toxic texts that makes a form a mark by itself
LIKELY = 0.1                # least probability of a word that counts for its text

NOT_LETTER = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Chains:
    """Words of lower-case texts, their features, and the sentences they form (cut to ``longest`` words if given)."""

    def __init__(self, block: Block, longest: int | None = None):
        self.words = words = Words(block, NOT_LETTER)
        n = len(words.starts)
        whole = [words.codes] + [mix(words.hash.of(words.starts, np.minimum(words.starts + k, words.ends)) + U64(k))
                                 for k in PREFIXES]
        self.features = np.column_stack(whole) if n else np.zeros((0, 1 + len(PREFIXES)), U64)
        stops = np.cumsum(SENTENCE_END[block.data])
        sentence = stops[words.starts]
        new = np.ones(n, bool)
        new[1:] = (sentence[1:] != sentence[:-1]) | (words.docs[1:] != words.docs[:-1])
        if longest:
            first = np.flatnonzero(new)
            new |= (np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))) % longest == 0
        self.starts = np.flatnonzero(new)
        self.lengths = np.diff(np.append(self.starts, n))


def marginals(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, links: np.ndarray):
    """Probability of state 1 for each word, and expected counts of neighbouring states.

    ``scores`` are the log-odds of state 1 by the word alone, ``links[a, b]`` the
    weight of state b after state a.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0)) + 1), side="left")  # longer than t
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(live) - 1):
        at = starts[:live[t]] + t
        f = ahead[at - 1]
        ahead[at] += np.logaddexp(f + links[1, 1], links[0, 1]) - np.logaddexp(f + links[1, 0], links[0, 0])
    for t in range(len(live) - 2, 0, -1):
        at = starts[:live[t]] + t
        g = back[at] + scores[at]
        back[at - 1] = np.logaddexp(g + links[1, 1], links[1, 0]) - np.logaddexp(g + links[0, 1], links[0, 0])
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    g = back[at] + scores[at]
    pairs = np.array([[a * ahead[at - 1] + b * g + links[a, b] for b in (0, 1)] for a in (0, 1)])
    pairs = np.exp(pairs - pairs.max(axis=(0, 1), initial=0)) if len(at) else pairs
    expected = (pairs / pairs.sum(axis=(0, 1))).sum(axis=2) if len(at) else np.zeros((2, 2))
    return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500))), expected


def marking_forms(forms: np.ndarray, docs: np.ndarray, n_toxic: int) -> np.ndarray:
    """Word forms that mark toxicity, from pairs of a form hardly found in clean texts and a toxic text.

    Those common in toxic texts, and the fewest that explain the remaining texts.
    """
    names, form_of = np.unique(forms, return_inverse=True)
    _, doc_of = np.unique(docs, return_inverse=True)
    chosen = np.bincount(form_of, minlength=len(names)) >= max(10, COMMON * n_toxic)
    newly = chosen.copy()
    while len(form_of):
        explained = np.zeros(doc_of.max() + 1, bool)
        explained[doc_of[newly[form_of]]] = True
        open_ = ~explained[doc_of]
        form_of, doc_of = form_of[open_], doc_of[open_]
        counts = np.bincount(form_of, minlength=len(names))
        newly = np.arange(len(names)) == counts.argmax()
        if counts.max() < MIN_SUPPORT:
            break
        chosen |= newly
    return names[chosen]


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and links, from at most MAX_TRAINING_TEXTS texts of each label.

    Which texts are taken depends on a hash of the id alone. Their words are looked at
    on the executors; the driver gets the sentences to learn from. Without toxic texts
    (or with an empty table) all weights are 0 and all words improbable. Labels that are
    null or repeated do no harm.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, MAX_TRAINING_TEXTS / max(counts.get(1, 1), 1)).otherwise(
        MAX_TRAINING_TEXTS / max(counts.get(0, 1), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(3 * MAX_TRAINING_TEXTS)
    texts = docs.select("doc_id", F.lower("text").cast("binary").alias("text")).where("text is not null")
    # The bound above keeps this side small.
    sample = checkpointed(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    weights, links = np.zeros(1 << WEIGHT_BITS), np.zeros((2, 2))
    bias = np.array([-8.0])

    def forms(block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chains = Chains(block)
        docs_ = np.tile(chains.words.docs, chains.features.shape[1])
        pairs = np.unique(np.column_stack([docs_.astype(U64), chains.features.T.ravel()]), axis=0)
        which = pa.array(pairs[:, 0].astype(np.int64))
        yield pa.record_batch([block_ids(block).take(which), pa.array(pairs[:, 1].view(np.int64)), rows.column(2).take(which)],
                              ["id", "form", "toxic"])

    seen_in = map_docs(sample, forms, "id long, form long, toxic int", more=(F.col("toxic").cast("int"),))
    bad = F.count_if(F.col("toxic") == 1)
    telling = seen_in.groupBy("form").agg(bad.alias("bad"), F.count_if(F.col("toxic") == 0).alias("clean")).where(
        (F.col("bad") >= MIN_SUPPORT) & (F.col("clean") * 50 <= F.col("bad"))).select("form")
    pairs = seen_in.where("toxic = 1").join(telling, "form", "left_semi").select("id", "form").toArrow()
    if not len(pairs):
        return np.append(weights, bias), links
    marking = marking_forms(pairs["form"].to_numpy().view(U64), pairs["id"].to_numpy(), sample.where("toxic = 1").count())

    def sentences(block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chains = Chains(block, MAX_TRAINING_CHAIN)
        if not len(chains.starts):
            return
        toxic = rows.column(2).to_numpy() == 1
        marks = np.isin(chains.features, marking).any(axis=1) & toxic[chains.words.docs]
        # Sentences with a marked word, and some others from all over each text.
        marked = np.add.reduceat(marks, chains.starts) > 0
        owner = chains.words.docs[chains.starts]
        first = np.searchsorted(owner, np.arange(len(toxic) + 1))
        step = -(-np.diff(first) // MAX_SENTENCES)[owner]
        take = np.flatnonzero(marked | ((np.arange(len(owner)) - first[owner]) % step == 0))
        lengths = chains.lengths[take]
        at = np.repeat(chains.starts[take] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        columns = (chains.features[at] >> U64(64 - WEIGHT_BITS)).astype(np.int32)
        yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in (columns, marks[at], lengths.astype(np.int32))],
                              ["columns", "marks", "lengths"])

    found = map_docs(sample, sentences, "columns binary, marks binary, lengths binary",
                     more=(F.col("toxic").cast("int"),)).collect()
    columns = np.frombuffer(b"".join(r["columns"] for r in found), np.int32).reshape(-1, 1 + len(PREFIXES))
    marks = np.frombuffer(b"".join(r["marks"] for r in found), bool)
    lengths = np.frombuffer(b"".join(r["lengths"] for r in found), np.int32).astype(np.int64)
    starts, truth = np.cumsum(lengths) - lengths, marks.astype(float)
    inner = np.ones(len(marks), bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (marks[inner - 1].astype(int), marks[inner].astype(int)), 1)
    squares, link_squares, bias_square = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6), 1e-6
    for _ in range(rounds):  # gradient ascent with a step size for each weight
        p, expected = marginals(weights[columns].sum(axis=1) + bias[0], starts, lengths, links)
        miss = truth - p
        slope = np.bincount(columns.ravel(), np.repeat(miss, columns.shape[1]), len(weights)) - 0.01 * weights
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        slope = seen - expected - 0.01 * links
        link_squares += slope ** 2
        links += 0.1 * slope / np.sqrt(link_squares)
        bias_square += miss.sum() ** 2
        bias += 0.5 * miss.sum() / np.sqrt(bias_square)
    return np.append(weights, bias), links


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id",
          text_col: str = "text", *keep: str) -> DataFrame:
    """Toxicity of each text: (id, score, spans), with the columns ``keep``.

    ``spans`` lists likely toxic runs of words as (start, end, probability), in
    bytes of the lower-case text. Null and empty texts have score 0 and no spans.
    Repeated rows are scored one by one; an empty table gives an empty result.
    """
    weights, links = model
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))
    source = docs.select(F.col(id_col).alias("_id"), F.lower(text_col).alias("_lower"),
                         *[F.col(name).alias(f"_keep_{name}") for name in keep])
    types = dict(docs.dtypes)

    def tag(block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chains, words = (c := Chains(block)), c.words
        table = shared.value
        alone = table[(chains.features >> U64(64 - WEIGHT_BITS)).astype(np.int64)].sum(axis=1, dtype=float) + table[-1]
        p, _ = marginals(alone, chains.starts, chains.lengths, links)
        hit = np.flatnonzero(p >= LIKELY)
        docs_ = words.docs[hit]
        clean = np.bincount(docs_, np.log1p(-np.minimum(p[hit], 1 - 1e-9)), len(block.ids))
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (docs_[1:] != docs_[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hit))[:len(first)] - 1
        top = np.maximum.reduceat(p[hit], first) if len(first) else p[:0]
        begin = block.starts[docs_[first]]
        spans = pa.StructArray.from_arrays([pa.array(words.starts[hit[first]] - begin, pa.int64()),
                                            pa.array(words.ends[hit[last]] - begin, pa.int64()),
                                            pa.array(top, pa.float64())], ["start", "end", "probability"])
        offsets = np.searchsorted(docs_[first], np.arange(len(block.ids) + 1))
        out = {"id": block_ids(block), "score": pa.array(1 - np.exp(clean), pa.float64()),
               "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)}
        yield pa.record_batch(out | {name: rows.column(2 + k) for k, name in enumerate(keep)})

    schema = "id long, score double, spans array<struct<start:long,end:long,probability:double>>"
    schema += "".join(f", `{name}` {types[name]}" for name in keep)
    return map_docs(source, tag, schema, "_id", "_lower", tuple(f"_keep_{name}" for name in keep)).withColumnRenamed("id", id_col)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the four fifths of labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score(docs, model).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
