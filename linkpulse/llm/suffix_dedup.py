"""Byte-level substring de-duplication with a collection suffix array.

Passages that may stand in several documents are cut out and their common
suffix order is built column by column: each round puts one more symbol of every
passage in front of its current suffix and updates the collection's
Burrows-Wheeler transform and the lengths of common prefixes. Suffixes that
share their first ``window`` bytes end up next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import Block, ask, block_ids, bucket_count, map_blocks, to_blocks
from linkpulse.llm.hashing import BASES, U64, SliceHash
from linkpulse.llm.repeats import (KeyRuns, covered, cut_texts, differs, group_min,
                                   held_elsewhere, joined, per_doc, per_sender)
from linkpulse.sources.tables import read_table

WINDOW_BYTES = 50
GRAM_BYTES = 20      # a window's key is its least hash of so many bytes
MOST_WINDOWS = 32    # in one passage
BATCH_BYTES = 1 << 19  # passages sorted at once; passages with one key stay together
# A key with more different passages than this is hot: its windows are spread over
# the buckets by their own content instead of meeting in the key's bucket. Single
# windows are equal as a whole or not at all, so two hashes stand for their text.
HOT_PASSAGES = 1000
SETTLED, OPEN, HOT = 0, 1, 2
EQUAL_PASSAGES = np.dtype([("least", np.int64), ("state", np.uint8)])


def suffix_order(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Transform and common-prefix lengths of all suffixes of several strings.

    String i is data[ends[i-1]:ends[i]] and ends before every symbol. Entry k of
    the first array is the symbol (1 and up) before the k-th smallest suffix, or 0
    at a string's start; entry k of the second is the number of symbols that
    suffix k shares with suffix k-1.
    """
    used, symbols = np.unique(data, return_inverse=True)
    symbols = (symbols + 1).astype(np.uint8 if len(used) < 256 else np.uint16)
    starts = np.append(0, ends[:-1])
    m = len(ends)

    def before(strings, length):
        """Symbol before the suffix of this length."""
        at = ends[strings] - length - 1
        return np.where(at >= starts[strings], symbols[np.maximum(at, 0)], 0).astype(symbols.dtype)

    strings, places = np.arange(m), np.arange(m)  # in suffix order
    bwt, common = before(strings, 0), np.zeros(m, np.uint16)
    for length in range(1, int((ends - starts).max(initial=0)) + 1):
        chars = bwt[places]
        go_on = chars > 0
        strings, places, chars = strings[go_on], places[go_on], chars[go_on]
        order = np.argsort(bwt, kind="stable")
        ended = np.searchsorted(bwt[order[:m]], 1) if m else 0
        marked = np.zeros(len(bwt), bool)
        marked[places] = True
        at = np.flatnonzero(marked[order])            # rank of each new suffix among (symbol, rest)
        strings = strings[np.argsort(chars, kind="stable")]
        places = at - ended + m                       # after the m empty suffixes
        # Common prefixes change only at a new suffix and at the one after it.
        after = at[np.append(at[1:] != at[:-1] + 1, True)] + 1 if len(at) else at
        touched = np.concatenate([at, after[after < len(order)]])
        touched_prev = np.maximum(touched - 1, 0)
        same = (touched > ended) & (bwt[order[touched]] == bwt[order[touched_prev]])
        old = np.ones(len(bwt) + len(at), bool)
        old[places] = False
        new_bwt, new_common = np.empty(len(old), bwt.dtype), np.empty(len(old), common.dtype)
        new_bwt[old], new_common[old] = bwt, common
        new_bwt[places] = before(strings, length)
        new_common[touched - ended + m] = 0
        if same.any():
            spans = np.column_stack([order[touched_prev[same]] + 1, order[touched[same]] + 1])
            by_place = np.argsort(spans[:, 0])
            least = np.minimum.reduceat(np.append(common, 0), spans[by_place].ravel())[::2]
            new_common[touched[same][by_place] - ended + m] = least + 1
        bwt, common = new_bwt, new_common
    return bwt, common


def least_owner(data: np.ndarray, ends: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For each string and each start of ``window`` bytes in it: the least owner of a string with these bytes."""
    bwt, common = suffix_order(data, ends)
    lengths = np.diff(np.append(0, ends))
    order = np.argsort(bwt, kind="stable")
    m = len(ends)
    step = np.empty(len(bwt), np.int64)               # from a suffix to the one that is a symbol longer
    ended = np.count_nonzero(bwt == 0)
    step[order] = np.arange(len(bwt)) - ended + m
    counts = lengths - window + 1
    first = np.cumsum(counts) - counts
    place = np.empty(counts.sum(), np.int64)
    live, at = np.arange(m), np.arange(m)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        go_on = lengths[live] >= length
        live, at = live[go_on], step[at[go_on]]
        if length >= window:
            place[first[live] + lengths[live] - length] = at
    held = np.full(len(bwt), np.iinfo(np.int64).max)
    held[place] = np.repeat(owners, counts)
    groups = np.cumsum(common < window) - 1
    least = np.minimum.reduceat(held, np.flatnonzero(common < window))
    return least[groups[place]]


class _Passages:
    """Runs of windows with one key, which another document has too."""

    def __init__(self, block: Block, size: int, gram: int):
        self.block, self.size = block, size
        self.hash = SliceHash(block.data)
        keys = self.hash.windows(gram, least_of=size - gram + 1)
        steps = np.zeros(len(block.data) + 1, np.int8)
        long = block.ends - block.starts >= size
        steps[block.starts[long]] += 1
        steps[block.ends[long] - size + 1] -= 1
        self.runs = KeyRuns(keys, np.cumsum(steps[:len(keys)], dtype=np.int8) > 0, block.doc_at)

    def find(self, elsewhere: np.ndarray) -> None:
        """Set starts, counts (of windows), keys, ids, content and the distinct passages."""
        runs, hit = self.runs, np.flatnonzero(self.runs.shared(elsewhere))
        parts = -(-runs.lengths[hit] // MOST_WINDOWS)  # periodic text has runs of any length
        hit = np.repeat(hit, parts)
        skip = MOST_WINDOWS * _expand(np.zeros(len(parts), np.int64), parts)
        self.starts, self.counts = runs.starts[hit] + skip, np.minimum(runs.lengths[hit] - skip, MOST_WINDOWS)
        self.keys, self.ids = runs.keys[runs.item[hit]], self.block.ids[runs.docs[hit]]
        self.content = self.hash.of(self.starts, self.starts + self.counts + self.size - 1)
        self.distinct()

    def distinct(self) -> None:
        """Group equal passages: one of each in ``chosen``, the group of each in ``which``."""
        order = np.lexsort((self.content, self.keys))
        new = differs(self.keys[order], self.content[order])
        self.chosen, self.which = order[new], np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.least = np.minimum.reduceat(self.ids[order], np.flatnonzero(new)) if len(order) else self.ids

    def keep_open(self, equal: np.ndarray) -> np.ndarray:
        """Drop what equal passages settle; return starts of windows found to be removed.

        A passage that a smaller id has word for word goes as a whole. The first
        owner of a passage goes on if other passages have the same key.
        """
        mine = equal[self.which]
        gone = mine["least"] < self.ids
        removed = _expand(self.starts[gone], self.counts[gone])
        go_on = ~gone & (mine["state"] != SETTLED)
        hot = mine["state"][go_on] == HOT
        starts, counts, keys, ids = (x[go_on] for x in (self.starts, self.counts, self.keys, self.ids))
        single = _expand(starts[hot], counts[hot])
        self.starts = np.concatenate([starts[~hot], single])
        self.counts = np.concatenate([counts[~hot], np.ones(len(single), np.int64)])
        self.ids = np.concatenate([ids[~hot], np.repeat(ids[hot], counts[hot])])
        self.single = np.repeat([False, True], [len(starts[~hot]), len(single)])
        self.content = self.hash.of(self.starts, self.starts + self.counts + self.size - 1)
        self.keys = np.concatenate([keys[~hot], self.content[self.single]])
        self.distinct()
        return removed


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for so many places from each start."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW_BYTES, gram: int = GRAM_BYTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove bytes of passages that a document with a smaller id also has.

    A byte goes when it lies in a string of ``window`` bytes that also starts in a
    document with a smaller id. Returns (id, n_bytes, spans, kept): the removed
    spans as (start, end) and the remaining bytes, joined; with the columns ``keep``.

    Null and empty texts have no bytes and no spans. Rows with equal ids do not
    remove each other's bytes; a null id counts as greater than any other. An
    empty table gives an empty result.
    """
    blocks = to_blocks(docs, id_col, text_col, more=tuple(F.col(name).alias(f"_keep_{name}") for name in keep))
    types = dict(docs.dtypes)

    def keys(block: Block):
        return _Passages(block, window, gram).runs.keys, []

    def contents(block: Block, elsewhere: np.ndarray):
        found = _Passages(block, window, gram)
        found.find(elsewhere)
        return found.keys[found.chosen], [found.content[found.chosen], found.least]

    def compare_contents(items: list[tuple]) -> list[np.ndarray]:
        key, content = np.concatenate([x[0] for x in items]), joined(items, 1, U64)
        order = np.lexsort((content, key))
        new_key, new = differs(key[order]), differs(key[order], content[order])
        different = np.add.reduceat(new, np.flatnonzero(new_key), dtype=np.int64)[np.cumsum(new_key) - 1]
        out = np.empty(len(key), EQUAL_PASSAGES)
        out["least"] = group_min(order, new, joined(items, 2, np.int64))
        out["state"][order] = np.where(different > HOT_PASSAGES, HOT, np.where(different > 1, OPEN, SETTLED))
        return per_sender(out, items)

    def texts(block: Block, elsewhere: np.ndarray, equal: np.ndarray):
        found = _Passages(block, window, gram)
        found.find(elsewhere)
        found.keep_open(equal)
        starts, counts, single = (x[found.chosen] for x in (found.starts, found.counts, found.single))
        whole = block.data.tobytes()
        sent = [b"" if one else whole[a:a + n] for a, n, one in zip(starts, counts + window - 1, single)]
        prints = np.zeros(len(starts), U64)
        if single.any():
            prints[single] = SliceHash(block.data, BASES[1]).of(starts[single], starts[single] + window)
        return found.keys[found.chosen], [np.where(single, 0, counts).astype(np.int32), sent, prints, found.least]

    def compare_texts(items: list[tuple]) -> list[np.ndarray]:
        key, counts = np.concatenate([x[0] for x in items]), joined(items, 1, np.int32)
        data = np.frombuffer(b"".join(x[2] for x in items), np.uint8)
        prints, ids = joined(items, 3, U64), joined(items, 4, np.int64)
        sizes = np.where(counts > 0, counts + window - 1, 0)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        answers = np.maximum(counts, 1)
        first = np.cumsum(answers, dtype=np.int64) - answers
        found = np.empty(answers.sum(), np.int64)
        single, order = np.flatnonzero(counts == 0), np.flatnonzero(counts)
        by_print = np.lexsort((prints[single], key[single]))
        found[first[single]] = group_min(by_print, differs(key[single][by_print], prints[single][by_print]), ids[single])
        order = order[np.argsort(key[order], kind="stable")]
        key_ends = np.append(np.flatnonzero(differs(key[order]))[1:], len(order))
        filled = np.cumsum(sizes[order], dtype=np.int64)
        begin = 0
        while begin < len(order):  # whole keys: at least BATCH_BYTES, if so much is left
            full = np.searchsorted(filled, (filled[begin - 1] if begin else 0) + BATCH_BYTES) + 1
            stop = int(key_ends[min(np.searchsorted(key_ends, full), len(key_ends) - 1)])
            part = order[begin:stop]
            found[_expand(first[part], counts[part])] = least_owner(
                data[_expand(starts[part], sizes[part])], np.cumsum(sizes[part], dtype=np.int64), ids[part], window)
            begin = stop
        return np.split(found, np.append(first, len(found))[np.cumsum([len(x[0]) for x in items])[:-1]])

    def cut(block: Block, elsewhere: np.ndarray, equal: np.ndarray, least: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = _Passages(block, window, gram)
        found.find(elsewhere)
        removed = found.keep_open(equal)
        sizes = found.counts[found.chosen]
        answers = _expand((np.cumsum(sizes) - sizes)[found.which], found.counts)
        at = _expand(found.starts, found.counts)
        again = at[least[answers] < np.repeat(found.ids, found.counts)]
        gone = covered(np.concatenate([removed, again]), window, len(block.data))
        edge = np.zeros(len(gone) + 1, bool)
        edge[block.starts] = edge[block.ends] = True
        padded = np.concatenate([[False], gone, [False]])
        opens = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
        closes = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
        docs_ = block.doc_at(opens)
        spans = pa.StructArray.from_arrays([pa.array(opens - block.starts[docs_], pa.int64()),
                                            pa.array(closes - block.starts[docs_], pa.int64())], ["start", "end"])
        offsets = np.searchsorted(docs_, np.arange(len(block.ids) + 1))
        yield pa.record_batch({
            "id": block_ids(block),
            "n_bytes": pa.array(block.ends - block.starts, pa.int64()),
            "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            "kept": pa.array(cut_texts(block.data[~gone], np.cumsum(per_doc(block.ends, ~gone))), pa.binary())}
            | dict(zip(keep, block.columns())))

    first, second = {"elsewhere": bool}, {"elsewhere": bool, "equal": EQUAL_PASSAGES}
    buckets = bucket_count(blocks)
    asked = ask(blocks, "elsewhere", keys, held_elsewhere, buckets)
    asked = ask(asked, "equal", contents, compare_contents, buckets, first)
    asked = ask(asked, "least", texts, compare_texts, buckets, second)
    schema = "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    schema += "".join(f", `{name}` {types[name]}" for name in keep)
    out = map_blocks(asked, cut, schema, second | {"least": np.int64})
    return out.withColumnRenamed("id", id_col)


def repeated_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte and span counts and a digest of what is left of each document."""
    done = drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def readable(kept: str) -> Column:
    """Bytes as text; parts of characters that a cut left behind are dropped."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))
