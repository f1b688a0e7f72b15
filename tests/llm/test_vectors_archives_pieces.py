"""Vector search, web archives and the piece tokenizer on small made-up tables."""

import hashlib
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from linkpulse.llm import sentence_pieces, vector_search, warc


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)) + np.repeat(rng.normal(size=(30, 32)) * 2, 100, axis=0)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(3000 + i, rows[i % 7][1]) for i in range(40)]          # copies tie
    odd = [(4000, None), (4050, [0.0] * 32), (4100, [math.nan] + [1.0] * 31), (4150, [None] + [1.0] * 31),
           (None, rows[0][1]), (4200, [1.0]), (4250, [math.inf] * 32), (4300, [])]
    frame = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows + odd], "vec_id long, embedding array<double>, id int, score double")
    got = {}
    for r in vector_search.nearest(frame.repartition(3), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    hits = 0
    for q, found in got.items():
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        want = np.lexsort((ids, -cosine))[:5]
        hits += len({found[k][0] for k in range(1, 6)} & set(ids[want].tolist()))
        assert all(abs(found[k][1] - float(cosine[found[k][0]])) < 1e-9 for k in range(1, 6))
    assert hits >= 0.99 * 5 * len(got)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id, r.score) for r in vector_search.nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 0.0)]
    assert vector_search.nearest(frame.limit(0), F.col("vec_id") == 0).collect() == []


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 9 + [(i, [1.0, float(i)]) for i in range(2, 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vector_search.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_a_longer_vector_affects_only_itself(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(9, [1.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vector_search.nearest(frame, F.col("vec_id").isin(0, 9)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (0, 3)]


def test_archives_round_trip(spark, scratch):
    rng = random.Random(1)
    pages = [(i, f"http://host.example/{i}\r\nX: y", "<p>" + " ".join(rng.choices(["tide", "küste", "\r\n\r\n", "WARC/1.1"], k=rng.randint(0, 600))))
             for i in range(300)]
    pages += [(400 + i, None, pages[i % 5][2]) for i in range(20)] + [(500, "u", None), (501, "u", ""), (None, "u", "x" * 2000), (502, "u", "x" * 2000)]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, payload int").repartition(3)
    warc.write_archives(frame, scratch)
    rows = warc.read_archives(spark, scratch).collect()
    last = {}
    for i, _, html in pages:
        if i is not None:
            last[html] = max(last.get(html, -1), i)
    got = {r.id: r for r in rows}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        data, r = (html or "").encode(), got[i]
        revisit = len(data) >= 1000 and i is not None and last[html] != i
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[html]) if revisit else ("response", None))
        assert (bytes(r.payload) == data) if not revisit else r.payload is None
    content = open(os.path.join(scratch, sorted(f for f in os.listdir(scratch) if f.startswith("part"))[0]), "rb").read()
    assert content[:4] == bytes.fromhex("5d2a4d18")        # the dictionary's frame comes first


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_archives(spark, scratch).collect() == []


def test_parity_is_of_the_returned_ids():
    import sentencepiece
    tokenizer = sentence_pieces.PieceTokenizer(sentence_pieces.default_model())
    tokenizer.reference = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    texts = ["the tide is high", "low water"]
    assert tokenizer.agree(texts, tokenizer.encode(texts)) == [True, True]
    tokenizer.memory.known["tide"] = b""       # a word that gets lost when the text is put together
    assert tokenizer.agree(texts, tokenizer.encode(texts)) == [False, True]


def test_each_different_word_is_encoded_once():
    import sentencepiece
    tokenizer = sentence_pieces.PieceTokenizer(sentence_pieces.default_model())
    reference = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    model, met = tokenizer.memory.model, []

    class Counted:
        def tokenize(self, word):
            met.append(word)
            return model.tokenize(word)

    tokenizer.memory.model = Counted()
    texts = ["the tide  is high", "the tide\n  is high ", "", " ", "▁ the ▁tide", "x" * 100] * 3
    for _ in range(2):
        assert [ids.tolist() for ids in tokenizer.encode(texts)] == [reference.encode(t) for t in texts]
    assert {w for w in met if met.count(w) > 1} == {"▁" + "x" * 100}       # too long to be remembered
    assert tokenizer.encode([]) == []


def test_pieces_agree_with_the_reference(spark, data_root):
    odd = [None, "", " ", "  a  b ", "日本 x\ny\t<s> <0x41> é", "🙂" * 50, "w" * 3000, "trail \n"]
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(odd)], "doc_id long, text string, ids array<int>")
    import sentencepiece
    reference = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    rows = sentence_pieces.tokenize(frame, sentence_pieces.default_model()).collect()
    assert len(rows) == len(odd) and all(r.parity and r.round_trip for r in rows)
    assert all(r.ids == reference.encode(odd[r.doc_id] or "") for r in rows)
    done = sentence_pieces.pieces_query(spark, os.path.join(data_root, "sf0.01"))
    assert done.where("not parity or not round_trip").isEmpty()
    texts = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    for r in done.join(texts, "doc_id").select("ids", "text").collect():
        assert r.ids == reference.encode(r.text)
