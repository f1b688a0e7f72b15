"""Pack token sequences by bin completion.

A sequence is completed around the largest piece that is left: the fillings of its
free room are enumerated, without those that another filling dominates, and branches
that waste more than the best packing so far are cut off. Best-fit decreasing gives
the first packing. The search works on how many pieces there are of each length, so
its size doesn't depend on the data; a solution says which lengths share a sequence
and how often, and is dealt out to the pieces by their rank within a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.blocks import NO_ID, Block, map_docs
from linkpulse.llm.packing import default_tokenizer, encoder
from linkpulse.operators.ordered import with_ordinal
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table

SEQUENCE = 2048
END_OF_TEXT = 0
NODES = 3000        # sequences that the search completes before it settles for the best packing so far
FILLINGS = 6        # fillings tried for each amount of waste

Pattern = tuple[tuple[int, int], ...]   # (length, how many), longest first
Packing = list[tuple[Pattern, int]]     # patterns and how many sequences follow them


def fewest_possible(counts: np.ndarray, room: int) -> int:
    """A lower bound: pieces over half a sequence can't share one, and leave room only for smaller pieces."""
    sizes = np.arange(len(counts))
    volume = counts * sizes
    best = -(-int(volume.sum()) // room)
    for small in range(1, room // 2 + 1):
        large = int(counts[sizes > room // 2].sum())
        halves = (sizes > room // 2) & (sizes <= room - small)
        free = int(counts[halves].sum()) * room - int(volume[halves].sum())
        rest = int(volume[(sizes >= small) & (sizes <= room // 2)].sum())
        best = max(best, large + max(0, -(-(rest - free) // room)))
    return best


def best_fit(counts: np.ndarray, room: int) -> Packing:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room."""
    open_: dict[int, list[tuple[Pattern, int]]] = {}        # by free room
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            free = min((f for f in open_ if f >= size), default=room)
            pattern, times = open_[free].pop() if free in open_ else ((), left)
            if free in open_ and not open_[free]:
                del open_[free]
            fit = free // size
            full = min(times, left // fit)
            rest = min(left - full * fit, fit - 1) if full < times else 0
            for n, k in ((full, fit), (int(rest > 0), rest)):
                if n:
                    open_.setdefault(free - k * size, []).append((pattern + ((size, k),), n))
            unused = times - full - int(rest > 0)
            if unused and pattern:
                open_.setdefault(free, []).append((pattern, unused))
            left -= full * fit + rest
    return [entry for group in open_.values() for entry in group]


def _spread(bits: int, width: int) -> int:
    """Set the ``width`` bits that follow each bit as well."""
    done = 0
    while done < width:
        step = min(done + 1, width - done)
        bits |= bits << step
        done += step
    return bits


def dominated(filling: Pattern, waste: int, free: int) -> bool:
    """Whether a piece that is left could take the place of some pieces of the filling, or be added.

    ``free`` has a bit for each length that is left. Swapping such a piece in makes the
    filling no worse, as the pieces it replaces are easier to place than it is.
    """
    one = several = 0
    for size, k in filling:
        for _ in range(k):
            several |= (one | several) << size
            one |= 1 << size
    better = _spread(several, waste)
    if waste:
        better |= _spread((one | 1) << 1, waste - 1)
    return bool(better & free)


def fillings(counts: list[int], room: int, slack: int) -> Iterator[tuple[Pattern, int]]:
    """Undominated fillings of ``room`` that waste at most ``slack``, least waste first, with their waste."""
    sizes = [s for s in range(min(room, len(counts) - 1), 0, -1) if counts[s]]
    sums = [1]      # lengths that the classes from each one on can add up to
    for s in reversed(sizes):
        reach, left, step = sums[-1], min(counts[s], room // s), 1
        while left:
            take = min(step, left)
            reach |= reach << (s * take)
            left, step = left - take, 2 * step
        sums.append(reach & ((2 << room) - 1))
    sums.reverse()

    def exact(i: int, total: int) -> Iterator[Pattern]:
        while total:
            s = sizes[i]
            for k in range(min(counts[s], total // s), 0, -1):
                if sums[i + 1] >> (total - k * s) & 1:
                    for more in exact(i + 1, total - k * s):
                        yield ((s, k), *more)
            if not sums[i + 1] >> total & 1:
                return
            i += 1
        yield ()

    for waste in range(min(slack, room) + 1):
        if sums[0] >> (room - waste) & 1:
            for tried, filling in enumerate(exact(0, room - waste)):
                used = dict(filling)
                free = sum(1 << s for s in sizes if counts[s] > used.get(s, 0))
                if not dominated(filling, waste, free):
                    yield filling, waste
                if tried + 1 >= FILLINGS:
                    break


def complete_bins(counts: np.ndarray, room: int, nodes: int = NODES) -> Packing:
    """Pack ``counts[s]`` pieces of each size s into as few sequences as the search can find."""
    best = best_fit(counts, room)
    used, least = sum(n for _, n in best), fewest_possible(counts, room)
    volume = int((counts * np.arange(len(counts))).sum())
    left, path, wasted = counts.tolist(), [], 0

    def choices() -> Iterator[tuple[Pattern, int, int]]:
        """Ways to complete sequences around the largest piece: as often as they can be repeated, or once."""
        largest = max(s for s, n in enumerate(left) if n)
        left[largest] -= 1
        found = fillings(left, room - largest, (used - 1) * room - volume - wasted)
        left[largest] += 1
        while True:
            left[largest] -= 1
            filling, waste = next(found, (None, 0))
            left[largest] += 1
            if filling is None:
                return
            need = dict(filling)
            need[largest] = need.get(largest, 0) + 1
            most = min(left[s] // k for s, k in need.items())
            for times in dict.fromkeys((most, 1)):
                yield tuple(sorted(need.items(), reverse=True)), times, waste * times

    stack = [choices()] if used > least else []
    while stack and nodes and used > least:
        pattern, times, waste = next(stack[-1], (None, 0, 0))
        if pattern is None:
            stack.pop()
            if path:
                undone, n, waste = path.pop()
                wasted -= waste
                for s, k in undone:
                    left[s] += k * n
            continue
        if wasted + waste > (used - 1) * room - volume:
            continue
        nodes -= 1
        wasted += waste
        path.append((pattern, times, waste))
        for s, k in pattern:
            left[s] -= k * times
        if any(left):
            stack.append(choices())
        else:
            best = [(p, n) for p, n, _ in path]
            used = sum(n for _, n in best)
            stack.append(iter(()))
    return best


def cut_to_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str) -> DataFrame:
    """One row per piece; all but the first piece of a document are SEQUENCE tokens long."""
    def pieces(block: Block, _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        whole, end = block.data.tobytes(), np.array([END_OF_TEXT], "<u4").tobytes()
        rows = []
        for i, a, b in zip(block.ids.tolist(), block.starts, block.ends):
            ids = encode(whole[a:b].decode("utf-8", "replace")) + end
            total = len(ids) // 4
            first = (total - 1) % SEQUENCE + 1
            cuts = [0, *range(first, total + 1, SEQUENCE)]
            rows += [(i, k, s, e - s, zlib.crc32(ids[4 * s:4 * e])) for k, (s, e) in enumerate(zip(cuts, cuts[1:]))]
        ids, numbers, *rest = zip(*rows)
        ids = np.array(ids, np.int64)
        yield pa.record_batch([pa.array(ids, mask=ids == NO_ID), pa.array(numbers, pa.int32()),
                               *[pa.array(c, pa.int64()) for c in rest]],
                              ["id", "piece", "start", "length", "ids_crc32"])

    return map_docs(docs, pieces, "id long, piece int, start long, length long, ids_crc32 long", id_col, text_col)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in as few sequences of at most SEQUENCE tokens as the search finds.

    A document is its token ids and END_OF_TEXT. Only a longer one is cut. Returns one
    row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset). Null and
    empty texts are one token; equal rows are packed one by one; an empty table gives
    an empty result.
    """
    pieces = materialize(cut_to_pieces(docs, tokenizer, id_col, text_col), "pieces")
    full = F.col("length") == SEQUENCE
    # These fill a sequence by themselves; they are numbered downwards, the others upwards.
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(),
                                            "offset": F.lit(0).cast("long")})
    shared = pieces.where(~full)
    counts = np.zeros(SEQUENCE, np.int64)
    for length, n in shared.groupBy("length").count().collect():    # fewer than SEQUENCE rows
        counts[length] = n

    # For each length: from which rank on a pattern serves it, how many it takes, its first sequence, their place.
    served, sequence = [(0, 1, 0, 0)], 0
    position = np.zeros(SEQUENCE, np.int64)
    for pattern, times in complete_bins(counts, SEQUENCE):
        offset = 0
        for size, k in pattern:
            served.append(((size << 48) + int(position[size]), k, sequence, offset))
            position[size] += k * times
            offset += size * k
        sequence += times
    served = np.array(sorted(served), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["ordinal"].to_numpy()
            key = (length << 48) + rank - 1
            start, k, first, offset = served[np.searchsorted(served[:, 0], key, side="right") - 1].T
            yield (batch.drop_columns(["ordinal"])
                   .append_column("sequence_id", pa.array(first + (key - start) // k))
                   .append_column("offset", pa.array(offset + (key - start) % k * length)))

    ranked = with_ordinal(shared, ["id", "piece", "ids_crc32"], keys=["length"])
    placed = ranked.select(*pieces.columns, "ordinal").mapInArrow(place, alone.schema)
    return placed.unionByName(alone).withColumnRenamed("id", id_col)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())
