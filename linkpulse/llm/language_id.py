"""Language identification for texts that may mix languages.

Each language has a distribution of letter trigrams, counted over all labelled
texts. A text is a mixture: expectation-maximisation estimates what share of its
words each language has, and the set of languages is the one with the best
likelihood after a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import Block, Words, block_ids, map_docs
from linkpulse.sources.tables import read_table

BUCKETS = 1 << 16   # hashed trigrams
ROUNDS = 8          # of expectation-maximisation
UNKNOWN = "und"
MIN_SHARE = 0.35    # a text whose main language has less is rejected


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each position; two spaces come first."""
    padded = np.concatenate([np.full(2, 0x20, np.uint8), data]).astype(np.uint32)
    codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities [bucket, language], from all texts with a language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.lit(0).alias("none"), F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def count(block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = rows.column(2).dictionary_encode()
        which = np.repeat(langs.indices.to_numpy().astype(np.int64), block.ends - block.starts)
        counts = np.bincount(which * BUCKETS + _grams(block.data))
        full = np.flatnonzero(counts)
        yield pa.record_batch({"lang": langs.dictionary.take(pa.array(full // BUCKETS)),
                               "bucket": pa.array(full % BUCKETS, pa.int32()), "n": pa.array(counts[full], pa.int64())})

    counts = (map_docs(labelled, count, "lang string, bucket int, n long", "none", "text", ("lang",), 2 << 20)
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most BUCKETS rows a language
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)) if languages else table


def _mixture(likelihoods: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """Share of each language in each text; languages outside the chosen set have 0."""
    starts = np.searchsorted(docs, np.arange(n_docs))
    full = np.flatnonzero(np.diff(np.append(starts, len(docs))))
    shares = np.full((n_docs, likelihoods.shape[1]), 1 / likelihoods.shape[1])
    if not len(full):
        return shares

    def sums(x):
        return np.add.reduceat(x, starts[full], axis=0)

    words = np.diff(np.append(starts[full], len(docs)))[:, None]
    for _ in range(ROUNDS):
        weighted = likelihoods * shares[docs]
        shares[full] = sums(weighted / weighted.sum(axis=1, keepdims=True)) / words
    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    within = np.cumsum(np.take_along_axis(likelihoods * shares[docs], order[docs], axis=1), axis=1)
    size = np.arange(1, shares.shape[1] + 1)
    gain = sums(np.log(within + 1e-300)) - words * np.log(np.cumsum(ranked[full], axis=1)) - size * np.log(words + 1)
    chosen = np.full(n_docs, 1)
    chosen[full] = np.argmax(gain, axis=1) + 1
    ranked = np.where(size <= chosen[:, None], ranked, 0)
    np.put_along_axis(shares, order, ranked / ranked.sum(axis=1, keepdims=True), axis=1)
    return shares


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
             text_col: str = "text", *keep: str) -> DataFrame:
    """Main language of each text: (id, lang_pred, score, languages), with the columns ``keep``.

    ``score`` is the main language's share of the words; ``languages`` lists the
    chosen set, largest share first. Null texts and texts without a letter get
    ``und``, score 0 and no languages, as do all texts if nothing was learned.
    """
    languages, table = model
    source = docs.select(F.col(id_col).alias("_id"), F.lower(text_col).alias("_lower"),
                         F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"),
                         *[F.col(name).alias(f"_keep_{name}") for name in keep])
    types = dict(docs.dtypes)

    def guess(block: Block, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(block)
        known = rows.column(2).to_numpy(zero_copy_only=False) & bool(languages)
        shares = np.zeros((len(block.ids), max(1, len(languages))))
        if languages and len(words.starts):
            grams = _grams(block.data)
            total = np.empty((len(words.starts), len(languages)))
            cuts = np.column_stack([words.starts, words.ends]).ravel()
            for k in range(len(languages)):
                by_byte = np.append(table[:, k][grams], 0.0)
                total[:, k] = np.add.reduceat(by_byte, cuts)[::2]
            total -= total.max(axis=1, keepdims=True)
            shares = _mixture(np.exp(np.maximum(total, -50)), words.docs, len(block.ids))
        order = np.argsort(-shares, axis=1, kind="stable")
        found = [[languages[k] for k in row if s[k] > 0] if ok else [] for row, s, ok in zip(order, shares, known)]
        out = {"id": block_ids(block), "lang_pred": pa.array([f[0] if f else UNKNOWN for f in found], pa.string()),
               "score": pa.array(np.where(known, shares.max(axis=1), 0.0), pa.float64()),
               "languages": pa.array(found, pa.list_(pa.string()))}
        yield pa.record_batch(out | {name: rows.column(3 + k) for k, name in enumerate(keep)})

    schema = "id long, lang_pred string, score double, languages array<string>"
    schema += "".join(f", `{name}` {types[name]}" for name in keep)
    return map_docs(source, guess, schema, "_id", "_lower",
                    ("_letters", *[f"_keep_{name}" for name in keep])).withColumnRenamed("id", id_col)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, leaves this remainder."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~in_fold("doc_id", 4, 2)))
    return identify(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"),
                                        "lang_pred", "score", "languages")
