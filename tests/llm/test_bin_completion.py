"""Packing by bin completion against exhaustive search, and a round trip of made-up texts."""

import random
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkpulse.llm import bin_completion as bc
from linkpulse.llm.packing import default_tokenizer


def fewest_bins(items, room):
    """Exhaustive: the least number of bins, by the fullest last bin for every subset."""
    @cache
    def best(todo):
        if not todo:
            return 1, 0
        out = (len(items) + 1, 0)
        for i in range(len(items)):
            if todo >> i & 1:
                bins, load = best(todo & ~(1 << i))
                out = min(out, (bins, load + items[i]) if load + items[i] <= room else (bins + 1, items[i]))
        return out
    return best((1 << len(items)) - 1)[0]


def counts_of(items, room):
    return np.bincount(items, minlength=room + 1).astype(np.int64)


def check(packing, items, room):
    placed = [s for pattern, n in packing for s, k in pattern for _ in range(k * n)]
    assert sorted(placed) == sorted(items)
    assert all(0 < sum(s * k for s, k in pattern) <= room for pattern, _ in packing)
    return sum(n for _, n in packing)


def test_small_packings_are_optimal():
    rng = random.Random(4)
    better = 0
    for _ in range(150):
        room = rng.choice([20, 31, 100])
        items = [rng.randint(1, room * 7 // 10) for _ in range(rng.randint(1, 11))]
        if rng.random() < 0.5:      # pieces that fill four sequences exactly
            cuts = [sorted(rng.sample(range(1, room), 2)) for _ in range(4)]
            items = [s for a, b in cuts for s in (a, b - a, room - b)]
        counts = counts_of(items, room)
        want = fewest_bins(tuple(items), room)
        assert bc.fewest_possible(counts, room) <= want
        assert check(bc.complete_bins(counts, room), items, room) == want
        better += check(bc.best_fit(counts, room), items, room) > want
    assert better        # the search has found what best fit alone had not


def test_best_fit_matches_one_piece_at_a_time():
    rng = random.Random(9)
    for _ in range(100):
        items = sorted((rng.choice([3, 5, 7, 11, 14, 19]) for _ in range(rng.randint(1, 200))), reverse=True)
        free = []
        for s in items:
            fits = [f for f in free if f >= s]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 40) - s)
        packing = bc.best_fit(counts_of(items, 40), 40)
        check(packing, items, 40)
        assert sorted(free) == sorted(40 - sum(s * k for s, k in p) for p, n in packing for _ in range(n))


def test_many_pieces_come_close_to_the_bound():
    rng = np.random.default_rng(0)
    items = np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 2047)
    counts = np.bincount(items, minlength=2048).astype(np.int64)
    assert check(bc.complete_bins(counts, 2048), items.tolist(), 2048) <= bc.fewest_possible(counts, 2048) + 1


SCHEMA = "doc_id long, text string, piece int, length string, sequence_id int"


def test_every_document_is_packed_whole(spark):
    rng = random.Random(2)
    words = ["tide", "Küste", "x1", "\n\n", "moor", "İ", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 40, 300, 900, 5000]))) for _ in range(150)]
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(900, None, 1, "x", 2), (901, "", 1, "x", 2), (None, "no id", 1, "x", 2)]
    rows += [(5, texts[5], 1, "x", 2)] * 3
    got = bc.pack(spark.createDataFrame(rows, SCHEMA).repartition(6), default_tokenizer()).toPandas()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc = {k: g.sort_values(["piece"]) for k, g in got.groupby("doc_id")}
    for i, text, *_ in rows[:152]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = by_doc[i].drop_duplicates("piece")
        assert (pieces.length.iloc[1:] == 2048).all() and pieces.length.sum() == len(ids)
        assert pieces.piece.tolist() == list(range(-(-len(ids) // 2048)))
        for r in pieces.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert len(by_doc[5]) == 4 * by_doc[5].piece.nunique() and got.doc_id.isna().sum() == 1
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 2048
    # a linear program over all patterns shows that the shorter pieces need 49 sequences
    assert got.sequence_id.nunique() == (got.length == 2048).sum() + 49


def test_no_documents_give_no_rows(spark):
    assert bc.pack(spark.createDataFrame([], SCHEMA), default_tokenizer()).collect() == []


@pytest.mark.parametrize("filling, waste, free, worse", [
    (((5, 1),), 0, {5}, False), (((5, 1),), 1, {6}, True), (((3, 1), (2, 1)), 0, {5}, True),
    (((3, 2),), 0, {5, 7}, False), (((3, 2),), 1, {7}, True), (((9, 1),), 2, {2}, True), (((9, 1),), 2, {3}, False)])
def test_dominated_fillings(filling, waste, free, worse):
    assert bc.dominated(filling, waste, sum(1 << s for s in free)) == worse
