"""Near-duplicate texts by order MinHash and banded alignment.

A text's three-word shingles are labelled with their occurrence number. A sketch
takes the two labelled shingles with the least hashes and keeps them in text
order; texts with an equal sketch tend to be close in edit distance. Candidates
are aligned word by word within a band as wide as the allowed difference: first
with one text of their bucket, then, where this leaves a bucket in several groups,
each with all texts of the other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import Block, Words, block_ids, checkpointed, map_docs
from linkpulse.llm.hashing import BASES, U64, SliceHash, mix
from linkpulse.operators.graph import connected_components
from linkpulse.sources.tables import read_table

# Of pairs of 200 words with a fifth of them replaced, so many short shingles find 99 %.
SHINGLE = 3
SKETCHES = 40
SIMILARITY = 0.8
SALTS = 16          # parts of the pairs of one text, so that no task aligns all of them
TOGETHER = 256      # texts of a bucket that one task compares with as many others
LONG = 1 << 14      # words: longer texts are aligned by diagonals, which take less memory
BINS = 64


def sketch(codes: np.ndarray, docs: np.ndarray, n_docs: int, sketches: int = SKETCHES) -> np.ndarray:
    """Order-MinHash values [document, sketch]; documents without words get 0.

    A document shorter than a shingle counts as one shingle.
    """
    out = np.zeros((n_docs, sketches), U64)
    first = np.searchsorted(docs, np.arange(n_docs + 1))
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    counts = np.maximum(sizes[full] - SHINGLE + 1, 1)
    begin = np.cumsum(counts) - counts
    at = np.repeat(first[full] - begin, counts) + np.arange(counts.sum())
    owner = np.repeat(full, counts)
    grams = SliceHash(codes).of(at, np.minimum(at + SHINGLE, first[owner + 1]))
    keyed = mix(grams + owner.astype(U64) * U64(BASES[1]))
    order = np.argsort(keyed, kind="stable")   # equal shingles of one document, in text order
    new = np.append(True, keyed[order][1:] != keyed[order][:-1])
    starts = np.flatnonzero(new)
    occurrence = np.empty(len(order), np.int64)
    occurrence[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    labelled = mix(grams + mix(occurrence.astype(U64) + U64(1)))
    places, low = np.arange(len(labelled), dtype=U64), U64((1 << 32) - 1)
    none = np.iinfo(np.uint64).max
    for k in range(sketches):
        # Half a hash, then the place: the least value tells both.
        h = labelled * U64(pow(BASES[0], 2 * k + 1, 1 << 64))
        h ^= h >> U64(32)
        h *= U64(pow(BASES[1], 2 * k + 1, 1 << 64))
        h &= ~low
        h |= places
        one = (np.minimum.reduceat(h, begin) & low).astype(np.int64)
        h[one] = none
        two = np.minimum.reduceat(h, begin)
        two = np.where(two == none, one, (two & low).astype(np.int64))
        early, late = np.minimum(one, two), np.maximum(one, two)
        out[full, k] = mix(grams[early] * U64(3) + mix(grams[late] + U64(k)))
    return out


def bins(words: np.ndarray) -> np.ndarray:
    """How many words fall in each bin. One changed word moves at most one count to another bin."""
    return np.bincount(words % BINS, minlength=BINS)


def least_changes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A lower bound of the words to change between texts with these bins."""
    more = a - b
    return np.maximum(np.maximum(more, 0).sum(axis=-1), np.maximum(-more, 0).sum(axis=-1))


def changes(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edit distance of two texts in words, or a greater number than ``most``.

    A column of the distance table is two whole numbers: a bit for each step up, and for each step down.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance, left = every, 0, len(a), len(b)
    for word in b.tolist():
        equal = places.get(word, 0)
        across = equal | down
        equal |= ((equal & up) + up) ^ up
        rise, fall = down | ~(equal | up), up & equal
        distance += bool(rise & last) - bool(fall & last)
        left -= 1
        if distance - left > most:
            break
        rise = rise << 1 | 1
        up, down = (fall << 1 | ~(across | rise)) & every, rise & across
    return distance if distance - left <= most else most + 1


def within_band(a: np.ndarray, b: np.ndarray, band: int) -> bool:
    """Whether at most ``band`` words have to be changed, added or dropped to turn a into b.

    One bit stands for one diagonal of the alignment; only 2 * band + 1 of them are kept.
    """
    if abs(len(a) - len(b)) > band:
        return False
    n = min(len(a), len(b))
    unequal = np.flatnonzero(a[:n] != b[:n])
    head = int(unequal[0]) if len(unequal) else n
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    unequal = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(unequal[0]) if len(unequal) else n
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if max(len(a), len(b)) <= band:
        return True
    if not len(a) or not len(b) or least_changes(bins(a), bins(b)) > band:
        return False
    if len(a) <= LONG:
        return changes(a, b, band) <= band
    # reach[d]: how far into a the text is matched on diagonal d (place in b minus place in a).
    shift = len(b) - len(a)
    reach = np.full(2 * band + 3, -1)
    for edits in range(band + 1):
        low, high = band + 1 - edits, band + 1 + edits
        diagonal = np.arange(low, high + 1)
        if edits == 0:
            far = np.zeros(1, np.int64)
        else:  # drop a word of a, change one, or add one of b
            far = np.maximum(np.maximum(reach[low + 1:high + 2] + 1 if high + 2 <= len(reach) else np.append(reach[low + 1:], -1) + 1,
                                        reach[low:high + 1] + 1), reach[low - 1:high])
        offset = diagonal - band - 1
        far = np.minimum(far, np.minimum(len(a), len(b) - offset))
        live = np.flatnonzero((far >= 0) & (far + offset >= 0))
        while len(live):  # slide along equal words, all diagonals at once
            x = far[live]
            y = x + offset[live]
            ok = (x < len(a)) & (y < len(b))
            live, x, y = live[ok], x[ok], y[ok]
            live = live[a[x] == b[y]]
            far[live] += 1
        reach[low:high + 1] = far
        if abs(shift) <= edits and reach[band + 1 + shift] >= len(a):
            return True
    return False


def allowed(n: int | np.ndarray, similarity: float) -> int | np.ndarray:
    """How many of n words may differ."""
    return np.floor((1 - similarity) * n + 1e-9).astype(int)


def _links_between(buckets: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of groups of which two texts share a bucket and align.

    Texts that differ too much in length can't align, so a bucket is split by length:
    a text belongs to its own length class and to the next, and so meets all texts of
    neighbouring classes. In each part, the texts outside its largest group are compared
    with all texts of other groups, in cells of TOGETHER by TOGETHER texts.
    """
    width = 1.0001 / similarity     # a little wider than any two lengths that align
    length_class = F.floor(F.log(F.col("n")) / F.log(F.lit(width))).cast("int")
    members = (buckets.where("size > 2").join(groups.toDF("id", "linked"), "id", "left")
               .join(texts.select("id", length_class.alias("own")), "id")
               .select("sketch", "id", "own", F.coalesce("linked", "id").alias("label"), F.explode(F.array("own", F.col("own") + 1)).alias("class")))
    key = ["sketch", "class"]
    by_label = members.groupBy(*key, "label").agg(F.count("*").alias("n"))
    split = (by_label.groupBy(*key).agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("labels"))
             .where("labels > 1").select(*key, "size", F.col("main.label").alias("main"), (F.col("size") - F.col("main.n")).alias("outside")))
    members = members.join(split, key).withColumn("open", F.col("label") != F.col("main"))

    def parts(size: str) -> Column:
        return F.ceil(F.col(size) / TOGETHER).cast("int")

    def part(size: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts(size)).cast("int")

    def each(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0), parts(size) - 1))

    columns = [*key, "id", "own", "label", "open"]
    asking = members.where("open").select(*columns, F.lit(True).alias("asks"), part("outside").alias("i"), each("size").alias("j"))
    asked = members.select(*columns, F.lit(False).alias("asks"), each("outside").alias("i"), part("size").alias("j"))
    cells = asking.unionByName(asked).join(texts.select("id", "words", "sketches"), "id")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, labels, open_, asks, own = (cell[c].to_numpy() for c in ("id", "label", "open", "asks", "own"))
        words = [np.frombuffer(w, np.uint16) for w in cell["words"].to_pylist()]
        counts, lengths = np.array([bins(w) for w in words]), np.array([len(w) for w in words])
        sketches = np.array(cell["sketches"].to_pylist(), np.int64)
        here, now, links = cell["sketch"][0].as_py(), labels.copy(), []
        upper = own == cell["class"][0].as_py()     # two texts of the class below meet there
        for x in np.flatnonzero(asks):
            # Two open texts meet twice in a bucket, and two texts may share several buckets: once is enough.
            others = np.flatnonzero(~asks & (now != now[x]) & (~open_ | (ids > ids[x])) & (upper | upper[x]))
            shared = sketches[others] == sketches[x]
            others = others[sketches[x][shared.argmax(axis=1)] == here]
            bound, band = least_changes(counts[others], counts[x]), allowed(np.maximum(lengths[others], lengths[x]), similarity)
            for k in np.argsort(bound, kind="stable"):
                y = others[k]
                if bound[k] <= band[k] and now[x] != now[y] and within_band(words[x], words[y], int(band[k])):
                    links.append((labels[x], labels[y]))
                    now[now == now[y]] = now[x]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy(*key, "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Group texts of which at least ``similarity`` of the words align.

    Returns (id, group, copies): the least id of the document's group and the number
    of rows with exactly its words. Texts without words, null texts and null ids
    stay alone. Repeated rows are copies of one text; an empty table gives an empty result.
    Ids should be unique: of the texts under one id, only one is compared.
    """
    def describe(block: Block, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(block)
        found = sketch(words.codes, words.docs, len(block.ids))
        cuts = np.searchsorted(words.docs, np.arange(len(block.ids) + 1))
        text, begin, end = block.data.tobytes(), words.starts.tolist(), words.ends.tolist()
        short = (words.codes >> U64(48)).astype(np.uint16).tobytes()  # enough to compare words in place
        yield pa.record_batch({
            "id": block_ids(block), "n": pa.array(np.diff(cuts), pa.int32()),
            "digest": pa.array([blake2b(b" ".join(text[a:b] for a, b in zip(begin[i:j], end[i:j])), digest_size=16).digest()
                                for i, j in zip(cuts, cuts[1:])], pa.binary()),
            "sketches": pa.array(list(found.view(np.int64)), pa.list_(pa.int64())),
            "words": pa.array([short[2 * a:2 * b] for a, b in zip(cuts, cuts[1:])], pa.binary())})

    all_ = checkpointed(map_docs(docs, describe, "id long, n int, digest binary, sketches array<long>, words binary",
                                 id_col, text_col))
    texts = all_.where("n > 0 and id is not null")
    same = texts.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = texts.join(same, ["digest", "n"]).where("id = first").dropDuplicates(["id"])

    # A sketch names its bucket. Everyone in a bucket is compared with its first text.
    buckets = firsts.select("id", F.explode(F.array_distinct("sketches")).alias("sketch"))
    sizes = buckets.groupBy("sketch").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1")
    buckets = checkpointed(buckets.join(sizes, "sketch"))
    pairs = (buckets.where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
             .withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS))))
    words = firsts.select("id", "words")
    others = pairs.select("b", "salt").distinct().join(words.toDF("b", "wb"), "b")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["wa"], batch["wb"]):
                one, two = np.frombuffer(x.as_py(), np.uint16), np.frombuffer(y.as_py(), np.uint16)
                keep.append(within_band(one, two, allowed(max(len(one), len(two)), similarity)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    aligned = (pairs.join(words.toDF("a", "wa"), "a").join(others, ["b", "salt"])
               .select("a", "b", "wa", "wb").mapInArrow(align, "a long, b long"))
    groups = connected_components(aligned).toDF("first", "linked")
    merged = connected_components(_links_between(buckets, groups, firsts, similarity)).toDF("linked", "merged")
    found = (same.join(groups, "first", "left").withColumn("linked", F.coalesce("linked", "first"))
             .join(merged, "linked", "left").select("digest", "n", "copies", F.coalesce("merged", "linked").alias("found")))
    alone = (F.col("n") == 0) | F.col("id").isNull()
    return (all_.select("id", "n", "digest").join(found, ["digest", "n"], "left")
            .select(F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("found")).alias("group"),
                    F.when(alone, F.lit(1)).otherwise(F.col("copies")).alias("copies")))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
