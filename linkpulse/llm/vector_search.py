"""Nearest vectors by randomly rotated one-bit codes.

A vector is scaled to length one, rotated at random and kept as its signs, with
the share of its length that the signs capture. From these an inner product is
estimated, with a bound on the error; only vectors that may beat the best found
so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.sources.tables import read_table

VECTORS, QUERIES = 8192, 1024   # in one block
DEVIATIONS = 3.0                # of the estimate's error that the bound allows for
SEED = 20


def rotation(dim: int) -> np.ndarray:
    """A random orthogonal matrix, equal in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and how much of each the signs capture."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(bits: np.ndarray, captured: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines [query, vector] and the error bound of each vector."""
    dim = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dim).astype(np.float32) * 2 - 1
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(dim).T).astype(np.float32)
    error = DEVIATIONS * np.sqrt(np.maximum(1 - captured ** 2, 0) / max(dim - 1, 1)) / captured
    return turned @ signs.T / (np.sqrt(dim) * captured).astype(np.float32), error


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1))
            for dim in lengths.unique().to_pylist():
                alike = batch.filter(pc.equal(lengths, dim))
                for at in range(0, alike.num_rows, size):
                    part = alike.slice(at, size)
                    data = part.column(1).flatten().to_numpy().reshape(-1, dim)
                    bits, captured = encode(data)
                    yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in
                                           (part.column(0).to_numpy(), data, bits, captured)], ["ids", "data", "bits", "captured"])

    return vectors.mapInArrow(pack, "ids binary, data binary, bits binary, captured binary")


def _one_of_each(ids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The places in ``order`` without those whose id came before."""
    return order[np.sort(np.unique(ids[order], return_index=True)[1])]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k rows with the greatest cosine for each row that ``is_query`` selects.

    Returns (query_id, rank, id, score), nearest first and ties to the smaller id;
    the score is the exact cosine of the original vectors. A query's own id is never
    among its results. Rows without an id, and vectors that are null, zero or hold a
    null or non-finite component, take no part. Vectors are compared with those of
    their own length. Rows with equal ids are one candidate, with its greatest
    cosine. Fewer than k candidates give fewer rows.
    """
    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          is_query.alias("query")).where(
        "id is not null and exists(v, x -> x != 0) and "
        "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    left = _blocks(good.select("id", "v"), VECTORS)
    # Queries are a stated share of the rows; they meet the vectors block by block.
    right = _blocks(good.where("query").select("id", "v").coalesce(1 + good.rdd.getNumPartitions() // 16), QUERIES)
    right = right.select(F.col("ids").alias("query_ids"), F.col("data").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(get["ids"], np.int64), np.frombuffer(get["query_ids"], np.int64)
                data = np.frombuffer(get["data"]).reshape(len(ids), -1)
                queries = np.frombuffer(get["queries"]).reshape(len(query_ids), -1)
                if data.shape[1] != queries.shape[1]:
                    continue
                different = np.unique(ids)
                guess, error = estimate(np.frombuffer(get["bits"], np.uint8).reshape(len(ids), -1),
                                        np.frombuffer(get["captured"]), queries)
                lengths = np.sqrt(np.einsum("ij,ij->i", data, data))
                out = []
                for query_id, query, near in zip(query_ids, queries, guess):
                    def exact(at):
                        return np.einsum("ij,j->i", data[at], query) / (lengths[at] * np.sqrt(np.einsum("i,i", query, query)))

                    other = ids != query_id
                    near = np.where(other, near, -np.inf)
                    enough = min(k, int((different != query_id).sum()))
                    if not enough:
                        continue
                    if len(different) == len(ids):
                        first = np.argpartition(-near, enough - 1)[:enough]
                    else:
                        first = _one_of_each(ids, np.argsort(-near))[:enough]
                    floor = exact(first).min()
                    at = np.flatnonzero(other & (near + error >= floor - 1e-9))
                    scores = exact(at)
                    best = _one_of_each(ids[at], np.lexsort((ids[at], -scores)))[:k]
                    out.append((np.full(len(best), query_id), ids[at][best], scores[best]))
                if out:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    found = (left.crossJoin(right).mapInArrow(search, "query_id long, id long, score double")
             .groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
