"""Word-level substring de-duplication by recompression.

Texts are rewritten in rounds: equal neighbours become one symbol (a named run),
then neighbouring symbols of a left and a right class become one (a named pair).
A name is a hash of what it stands for, so all executors name alike without
passing a dictionary round, and equal passages get the same symbols except near
their edges. Every symbol remembers the words that decided it; a symbol whose
deciding words all lie in a window occurs in every copy of that window. Windows
that share such a symbol with another document are then compared by a 128-bit
fingerprint of their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import Block, Words, ask, block_ids, bucket_count, map_blocks, to_blocks
from linkpulse.llm.hashing import BASES, U64, SliceHash, mix
from linkpulse.llm.repeats import (KeyRuns, covered, cut_texts, differs, group_min,
                                   held_elsewhere, joined, per_doc, per_sender)
from linkpulse.sources.tables import read_table

WINDOW_WORDS = 13
NONE = np.iinfo(np.uint64).max


def name_runs(names, low, high):
    """Join equal neighbours. The words next to a run decide where it ends."""
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    counts = np.diff(np.append(starts, len(names)))
    out = np.where(counts > 1, mix(names[starts] + mix(counts.astype(U64))), names[starts])
    return out, np.append(low[0] - 1, low[starts[1:] - 1]), np.append(high[starts[1:]], high[-1] + 1)


def name_pairs(names, low, high, bit: int):
    """Join each left-class symbol with a right-class symbol that follows it."""
    right = (names >> U64(bit)) & U64(1) == 1
    opens = np.append(~right[:-1] & right[1:], False)
    closes = np.append(False, opens[:-1])
    after = np.append(names[1:], U64(0))
    out = np.where(opens, mix(names * U64(3) + mix(after)), names)
    # A left symbol looked at its right neighbour, a right symbol at its left one.
    new_low = np.where(right, np.append(low[0] - 1, low[:-1]), low)
    new_high = np.where(right, high, np.append(high[1:], high[-1] + 1))
    keep = ~closes
    return out[keep], new_low[keep], new_high[keep]


def window_keys(words: Words, size: int, fingerprints: np.ndarray) -> np.ndarray:
    """A key for each window: its least symbol pair that the window's own words decide."""
    n = len(words.codes)
    if n < size:
        return np.zeros(0, U64)
    place = np.arange(n)
    symbols = name_pairs(*name_runs(words.codes, place, place), bit=7)
    names, low, high = name_pairs(*symbols, bit=23)
    keys = mix(names[:-1] * U64(5) + mix(names[1:]))
    low, high = low[:-1], high[1:]
    width = np.where((low >= 0) & (high < n), high - low + 1, size + 1)
    best = np.full(n, NONE, U64)
    for w in range(1, size + 1):  # best[i]: least key decided within words i .. i+w-1
        if w > 1:
            best = np.minimum(best[:-1], best[1:])
        of_width = width == w
        np.minimum.at(best, low[of_width], keys[of_width])
    return np.where(best == NONE, fingerprints, best)


class _Windows:
    def __init__(self, block: Block, size: int):
        self.words = words = Words(block)
        self.prints = SliceHash(words.codes).windows(size)
        n = len(self.prints)
        valid = words.docs[:n] == words.docs[size - 1:] if n else np.zeros(0, bool)
        self.runs = KeyRuns(window_keys(words, size, self.prints), valid, lambda at: words.docs[at])

    def shared(self, holders: np.ndarray):
        """Starts of windows that may stand elsewhere, their distinct prints, and which print each has."""
        runs = self.runs
        hit = runs.shared(holders)
        lengths = runs.lengths[hit]
        starts = np.repeat(runs.starts[hit] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return starts, *np.unique(self.prints[starts], return_index=True, return_inverse=True)


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW_WORDS) -> DataFrame:
    """Remove words of passages that a document with a smaller id also has.

    A word goes when it lies in ``window`` consecutive words that also start in a
    document with a smaller id. Returns (id, n_words, n_removed, kept): the kept
    words joined by one space. Words are separated by ASCII white space.

    Null and empty texts have no words and an empty ``kept``. Rows with equal ids
    do not remove each other's words; a null id counts as greater than any other.
    An empty table gives an empty result.
    """
    blocks = to_blocks(docs, id_col, text_col)

    def keys(block: Block):
        return _Windows(block, window).runs.keys, []

    def prints(block: Block, holders: np.ndarray):
        windows = _Windows(block, window)
        starts, found, first, which = windows.shared(holders)
        ids = block.ids[windows.words.docs[starts]]
        order = np.argsort(which, kind="stable")
        least = np.minimum.reduceat(ids[order], np.searchsorted(which[order], np.arange(len(found)))) if len(found) else ids
        second = SliceHash(windows.words.codes, BASES[1]).windows(window)[starts[first]]
        return found, [second, least]

    def least_ids(items: list[tuple]) -> list[np.ndarray]:
        one, two = np.concatenate([x[0] for x in items]), joined(items, 1, U64)
        order = np.lexsort((two, one))
        return per_sender(group_min(order, differs(one[order], two[order]), joined(items, 2, np.int64)), items)

    def cut(block: Block, holders: np.ndarray, least: np.ndarray) -> Iterator[pa.RecordBatch]:
        windows = _Windows(block, window)
        words = windows.words
        starts, _, _, which = windows.shared(holders)
        gone = covered(starts[least[which] < block.ids[words.docs[starts]]], window, len(words.codes))
        kept = np.flatnonzero(~gone)
        steps = np.zeros(len(block.data) + 1, np.int8)
        steps[words.starts[kept]] += 1
        steps[words.ends[kept]] -= 1
        keep = np.cumsum(steps[:-1], dtype=np.int8) > 0
        followed = kept[:-1][words.docs[kept[:-1]] == words.docs[kept[1:]]]  # another kept word follows
        data = block.data.copy()
        data[words.ends[followed]] = 0x20
        keep[words.ends[followed]] = True
        ends = np.cumsum(per_doc(block.ends, keep))
        count = np.bincount(words.docs, minlength=len(block.ids))
        yield pa.record_batch({
            "id": block_ids(block),
            "n_words": pa.array(count, pa.int64()),
            "n_removed": pa.array(count - np.bincount(words.docs[kept], minlength=len(block.ids)), pa.int64()),
            "kept": pa.array(cut_texts(data[keep], ends), pa.binary())})

    buckets = bucket_count(blocks)
    asked = ask(blocks, "holders", keys, held_elsewhere, buckets)
    asked = ask(asked, "least", prints, least_ids, buckets, {"holders": bool})
    out = map_blocks(asked, cut, "id long, n_words long, n_removed long, kept binary",
                     {"holders": bool, "least": np.int64})
    return out.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def repeated_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each document."""
    done = drop_repeated_words(read_table(spark, data_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
