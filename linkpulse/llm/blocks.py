"""Documents packed into blocks, and questions that blocks ask one another.

A block holds about two megabytes of whole texts in one row. Operators work on a
block with array code; what has to be compared across documents goes through
``ask``: each block sends its distinct items (hashed or short strings) to the
bucket of their hash, every bucket answers, and the answers return to the
blocks. An item goes out at most once per block, however many documents hold it,
so a passage shared by a third of all documents loads no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.hashing import SliceHash
from linkpulse.session import checkpoint_root

BLOCK_BYTES = 2 << 20
BLOCKS_A_BUCKET = 16  # a bucket of ``ask`` gets as much as so many blocks send
NO_ID = np.iinfo(np.int64).max  # stands for a null id: greater than every other


class Block:
    """Whole texts, one after the other, as bytes."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, data: np.ndarray, more: bytes = b""):
        self.ids, self.ends, self.data, self.more = ids, ends, data, more
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    def columns(self) -> list[pa.Array]:
        """Further columns of the documents that were packed with the texts."""
        return pa.ipc.open_stream(self.more).read_next_batch().columns if self.more else []

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        """Index of the document that holds each byte position."""
        return np.searchsorted(self.ends, positions, side="right")


IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Words:
    """Words of a block: byte ranges, documents and 64-bit codes."""

    def __init__(self, block: Block, separators: np.ndarray = IS_SPACE):
        inside = np.zeros(len(block.data) + 2, bool)
        inside[1:-1] = ~separators[block.data]
        edge = np.zeros(len(block.data) + 1, bool)
        edge[block.ends] = True
        here, before = inside[1:], inside[:-1]
        self.starts = np.flatnonzero(here & (~before | edge))
        self.ends = np.flatnonzero(before & (~here | edge))
        self.docs = block.doc_at(self.starts)
        self.hash = SliceHash(block.data)
        self.codes = self.hash.of(self.starts, self.ends)


def block_ids(block: Block) -> pa.Array:
    return pa.array(block.ids, pa.int64(), mask=block.ids == NO_ID)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def bucket_count(blocks: DataFrame) -> int:
    """Number of buckets for ``ask``: a few for each core, and more only where a bucket would grow too large.

    Every block writes to nearly every bucket, so more buckets than needed mean many tiny messages.
    """
    spark = blocks.sparkSession
    few = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    return max(few, blocks.count() // BLOCKS_A_BUCKET)


def _source(docs: DataFrame, id_col: str, text_col: str, *more) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), *more)


def _cut(batch: pa.RecordBatch, block_bytes: int) -> Iterator[tuple[int, int, Block]]:
    """Blocks of whole texts in a batch (id, text, ...), with the rows they hold."""
    ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
    texts = batch.column(1)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ids):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        data = b"".join(texts.slice(first, last - first).to_pylist())
        yield first, last, Block(ids[first:last], ends[first:last] - before, np.frombuffer(data, np.uint8))
        first = last


def map_docs(docs: DataFrame, work: Callable, schema: str, id_col: str = "doc_id", text_col: str = "text",
             more: tuple = (), block_bytes: int = BLOCK_BYTES // 2) -> DataFrame:
    """Run ``work(block, rows)``, which yields record batches, on all texts, in place.

    ``rows`` holds the columns ``more`` of the block's documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, block in _cut(batch, block_bytes):
                yield from work(block, batch.slice(first, last - first))

    return _source(docs, id_col, text_col, *more).mapInArrow(run, schema)


def _stream(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def to_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              block_bytes: int = BLOCK_BYTES, more: tuple = ()) -> DataFrame:
    """Pack ``docs`` into checkpointed rows (block, ids, ends, data, more); null texts count as empty.

    ``more`` holds the columns of that name, which a block gives back by ``columns()``.
    """
    with_more = bool(more)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=6)  # texts move with each join: size counts
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, block in _cut(batch, block_bytes):
                rows = batch.slice(first, last - first).select(list(range(2, batch.num_columns)))
                yield pa.record_batch({
                    "block": pa.array([number], pa.int64()),
                    "ids": pa.array([block.ids.tobytes()], pa.binary()),
                    "ends": pa.array([block.ends.tobytes()], pa.binary()),
                    "data": pa.array([squeeze.compress(block.data.tobytes())], pa.binary()),
                    "more": pa.array([_stream(rows) if with_more else b""], pa.binary())})
                number += 1

    return checkpointed(_source(docs, id_col, text_col, *more)
                        .mapInArrow(pack, "block long, ids binary, ends binary, data binary, more binary"))


def _opened(row: dict) -> Block:
    data = zstandard.ZstdDecompressor().decompress(row["data"])
    return Block(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64),
                 np.frombuffer(data, np.uint8), row["more"])


def _answers(row: dict, name: str, dtype) -> np.ndarray:
    """What the buckets answered, in the order in which the block had asked."""
    parts = sorted((x["bucket"], x["answer"]) for x in row[name] or [])
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(unpack(a) for _, a in parts), dtype)


def map_blocks(blocks: DataFrame, work: Callable, schema: str,
               answered: dict[str, type] | None = None) -> DataFrame:
    """Run ``work(block, *answers)``, which yields record batches, on every block."""
    answered = answered or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                yield from work(_opened(row), *(_answers(row, k, v) for k, v in answered.items()))

    return blocks.mapInArrow(run, schema)


def ask(blocks: DataFrame, name: str, question: Callable, answer: Callable, buckets: int,
        answered: dict[str, type] | None = None) -> DataFrame:
    """Add a column ``name`` with what the buckets (see ``bucket_count``) answer each block.

    ``question(block, *earlier_answers)`` returns (hashes, arrays): ascending
    64-bit hashes of distinct items, and arrays with one entry per item, or lists
    of binaries. ``answer(items)`` gets, for all that one bucket received, a
    list with one tuple (hashes, *arrays) per sender, and returns one array for
    each, ordered like that sender's items. Hashes travel shortened to the bucket
    and 32 bits, so operators that need certainty send more to compare.
    """
    answered = answered or {}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for row in _rows(batch):
                hashes, arrays = question(_opened(row), *(_answers(row, k, v) for k, v in answered.items()))
                if not len(hashes):
                    continue
                place = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.searchsorted(place, np.arange(buckets + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                parts = [[hashes[cuts[b]:cuts[b + 1]].astype(np.uint32).tobytes()]
                         + [pack(_bytes(a, cuts[b], cuts[b + 1])) for a in arrays] for b in full]
                yield pa.record_batch({
                    "bucket": pa.array(full, pa.int32()),
                    "block": pa.array(np.full(len(full), row["block"]), pa.int64()),
                    "parts": pa.array(parts, pa.list_(pa.binary()))})

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        rows = [r for batch in batches for r in _rows(batch)]
        if not rows:
            return
        found = answer([(np.frombuffer(r["parts"][0], np.uint32) + (np.uint64(r["bucket"]) << np.uint64(32)),
                         *map(unpack, r["parts"][1:])) for r in rows])
        yield pa.record_batch({
            "block": pa.array([r["block"] for r in rows], pa.int64()),
            "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
            "answer": pa.array([pack(np.ascontiguousarray(a).tobytes()) for a in found], pa.binary())})

    sent = blocks.mapInArrow(send, "bucket int, block long, parts array<binary>")
    replies = (sent.repartitionById(buckets, "bucket")
               .mapInArrow(reply, "block long, bucket int, answer binary")
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias(name)))
    return blocks.join(checkpointed(replies), "block", "left")


def _bytes(column, first: int, last: int) -> bytes:
    part = column[first:last]
    return b"".join(part) if isinstance(column, list) else part.tobytes()
