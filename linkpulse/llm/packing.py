"""Pack token sequences by cutting-stock column generation.

The lengths of what documents leave after whole sequences form a histogram. A
linear program over patterns (which lengths share a sequence) is solved by column
generation: a knapsack prices new patterns. The rounded patterns are then dealt to
the documents by their rank within a length class.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.llm.blocks import NO_ID, Block, checkpointed, map_docs
from linkpulse.sources.tables import read_table

SEQUENCE = 2048
END_OF_TEXT = 1
STEP = 8           # tokens: width of a length class
SALTS = 64         # parts in which a class is ranked, so that no task ranks all of it
MOST_CACHED = 400_000


class Encoder:
    """Token ids of texts by a tokenizer, with a memory for words.

    For tokenizers that never join a space-led word with what precedes it: words
    that were met before need no second look. Texts with white space before a
    space are an exception and are encoded whole. ``lead`` is what a word needs in
    front when it is encoded alone.
    """

    def __init__(self, batch_ids: Callable[[list[str]], list[list[int]]], lead: str = " "):
        self.batch_ids, self.lead = batch_ids, lead
        self.known: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.batch_ids([text])[0]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        known = self.known
        first, *rest = text.split(" ")
        if first[-1:].isspace() or not first:
            return self._ids(text)
        new = [w for w in set(rest) if w not in known]
        if new:
            if len(known) > MOST_CACHED:
                known.clear()
                new = list(set(rest))
            good = [w for w in new if w and not w[-1].isspace()]
            known.update(dict.fromkeys(new))
            for w, ids in zip(good, self.batch_ids([self.lead + w for w in good])):
                known[w] = array("I", ids).tobytes()
        try:
            return self._ids(first) + b"".join(map(known.__getitem__, rest))
        except TypeError:  # a word that ends in white space
            return self._ids(text)


def byte_level(path: str):
    """The byte-level tokenizer of a ``tokenizers`` file, run by the faster tiktoken library.

    In these files a token's id is also its place in the order of merges.
    """
    import json

    import tiktoken
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    # Printable bytes stand for themselves; the others, in order, for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codes = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(codes[c] for c in token): i for token, i in vocabulary.items() if token != "<|endoftext|>"}
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte_level", pat_str=split, mergeable_ranks=ranks, special_tokens={})


@cache
def encoder(path: str) -> Callable[[str], bytes]:
    """Token ids of a text as bytes; one for each worker process, kept between its tasks.

    Texts that contain a token added to the vocabulary go to the ``tokenizers`` library.
    """
    from tokenizers import Tokenizer
    one = byte_level(path).encode_ordinary
    by_word = Encoder(lambda texts: list(map(one, texts)))
    whole = Tokenizer.from_file(path)
    added = [token.content for token in whole.get_added_tokens_decoder().values()]

    def encode(text: str) -> bytes:
        if any(token in text for token in added):
            return array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()
        return by_word.encode(text)

    return encode


def cut_to_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str) -> DataFrame:
    """One row per piece: whole sequences first, then what is left of a document."""
    def pieces(block: Block, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        whole, end = block.data.tobytes(), np.array([END_OF_TEXT], "<u4").tobytes()
        rows = []
        for i, a, b in zip(block.ids.tolist(), block.starts, block.ends):
            ids = encode(whole[a:b].decode("utf-8", "replace")) + end
            total = len(ids) // 4
            rows += [(i, s, min(SEQUENCE, total - s), zlib.crc32(ids[4 * s:4 * (s + SEQUENCE)]), total)
                     for s in range(0, total, SEQUENCE)]
        ids, *rest = zip(*rows)
        ids = np.array(ids, np.int64)
        yield pa.record_batch([pa.array(ids, mask=ids == NO_ID), *[pa.array(c, pa.int64()) for c in rest]],
                              ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_docs(docs, pieces, "id long, start long, length long, ids_crc32 long, doc_tokens long", id_col, text_col)


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: how many of each size to take for the greatest value."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        best[r] = best[r - 1]
        if fits:
            with_ = best[r - sizes[:fits]] + values[:fits]
            k = int(with_.argmax())
            if with_[k] > best[r] + 1e-12:
                best[r], taken[r] = with_[k], k
    counts, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            counts[taken[r]] += 1
            r -= sizes[taken[r]]
    return best[room], counts


def plan_patterns(demand: np.ndarray, room: int, rounds: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every size class is served exactly.

    ``demand[k]`` pieces have size k + 1; sizes of a pattern add up to ``room`` at most.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    need = demand[sizes - 1].astype(float)
    columns = np.diag(room // sizes).astype(float)      # the basis: one pattern a column
    inverse = np.diag(1 / np.diag(columns))
    for _ in range(rounds):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        if worth <= 1 + 1e-6:
            break
        use, change = inverse @ need, inverse @ pattern
        ratios = np.where(change > 1e-9, np.maximum(use, 0) / np.maximum(change, 1e-9), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    times = np.floor(np.maximum(inverse @ need, 0) + 1e-6).astype(np.int64)
    patterns = [(columns[:, k].astype(np.int64), int(n)) for k, n in enumerate(times) if n]
    left = demand[sizes - 1] - sum((p * n for p, n in patterns), np.zeros(len(sizes), np.int64))
    while (left < 0).any():  # rounding noise only: take a pattern back
        k = next(i for i, (p, n) in enumerate(patterns) if n and (p[left < 0] > 0).any())
        patterns[k] = (patterns[k][0], patterns[k][1] - 1)
        left += patterns[k][0]
    while left.any():        # the few pieces that rounding leaves, largest first
        pattern, free = np.zeros(len(sizes), np.int64), room
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], free // sizes[k])
            free -= pattern[k] * sizes[k]
        times_ = int(min(left[pattern > 0] // pattern[pattern > 0]))
        patterns.append((pattern, times_))
        left = left - pattern * times_
    out = []
    for pattern, n in patterns:
        full = np.zeros(len(demand), np.int64)
        full[sizes - 1] = pattern
        out.append((full, n))
    return out


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of ``docs`` in sequences of at most SEQUENCE tokens.

    A document is its token ids and END_OF_TEXT. Returns one row per piece: (id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset). Null and empty
    texts are a piece of one token; equal rows are packed one by one; an empty table
    gives an empty result.
    """
    size_class = F.ceil(F.col("length") / STEP).cast("int")
    salt = F.pmod(F.xxhash64("id", "start"), F.lit(SALTS)).cast("int")
    pieces = checkpointed(cut_to_pieces(docs, tokenizer, id_col, text_col)
                          .withColumns({"class": size_class, "salt": salt}))
    counts = pieces.groupBy("class", "salt").count().toPandas()  # at most SALTS * SEQUENCE / STEP rows
    counts = counts.sort_values(["class", "salt"])
    demand = np.bincount(counts["class"] - 1, counts["count"], SEQUENCE // STEP).astype(np.int64)
    before = (counts.groupby("class")["count"].cumsum() - counts["count"]).to_numpy()
    first_rank = np.zeros((SEQUENCE // STEP + 1, SALTS), np.int64)
    first_rank[counts["class"], counts["salt"]] = before

    # For each class: from which rank on a pattern serves it, how many it takes, its first sequence.
    served, sequence = [], 0
    position = np.zeros(len(demand), np.int64)
    for pattern, times in plan_patterns(demand, SEQUENCE // STEP):
        for k in np.flatnonzero(pattern):
            served.append((((int(k) + 1) << 48) + int(position[k]), int(pattern[k]), sequence))
        position += pattern * times
        sequence += times
    served = np.array(sorted(served), np.int64).reshape(-1, 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, salts, ranks = (batch[c].to_numpy().astype(np.int64) for c in ("class", "salt", "rank"))
            key = (classes << 48) + first_rank[classes, salts] + ranks - 1
            row = served[np.searchsorted(served[:, 0], key, side="right") - 1]
            yield batch.append_column("sequence_id", pa.array(row[:, 2] + (key - row[:, 0]) // row[:, 1]))

    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("class", "salt").orderBy("id", "start")))
    schema = ("id long, start long, length long, ids_crc32 long, doc_tokens long, class int, salt int, "
              "rank int, sequence_id long")
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start", "salt", "rank")
    offset = F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return (ranked.mapInArrow(place, schema).withColumn("offset", offset)
            .drop("class", "salt", "rank").withColumnRenamed("id", id_col))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())
