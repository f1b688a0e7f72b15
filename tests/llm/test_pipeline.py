"""The corpus pipeline on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline
from linkpulse.llm import toxic_spans

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(400)], k=n))


def test_one_row_of_each_group_stays(spark):
    same = prose(1)
    near = same.replace("word1", "other", 1)
    rows = [(3, same), (5, same), (5, prose(2)), (7, prose(3)), (7, prose(3)), (None, near), (None, prose(4)), (8, None), (9, ""), (8, "  ")]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], DOCS).repartition(3).persist()
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert sum(t in (same, near) for t in texts) == 1
    assert sorted(t for t in texts if t and t.strip() and t not in (same, near)) == sorted([prose(2), prose(3), prose(4)])
    assert len(kept) == 7


def test_no_documents_go_through_all_stages(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_the_whole_pipeline_packs_what_is_left(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/odd").toPandas()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert (sizes <= 2048).all() and len(pieces) > 100 and pieces.groupby("sequence_id").offset.min().max() == 0


@pytest.mark.parametrize("n", [1, 63, 64, 65, 300])
def test_long_sentences_are_scored_whole(spark, n):
    docs = spark.createDataFrame([(i, f"{'calm ' * 30}vile{i % 3} {'calm ' * 30}" if i % 2 else "calm day. " * 9) for i in range(200)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxic_spans.fit(docs, labels)
    texts = spark.createDataFrame([(1, "calm " * n + "vile1 " + "calm " * n), (2, "calm " * n)], "doc_id long, text string")
    scores = {r.doc_id: (r.score, [(s.start, s.end) for s in r.spans]) for r in toxic_spans.score(texts, model).collect()}
    assert scores[1][0] > 0.5 > scores[2][0]
    assert (5 * n, 5 * n + 5) in scores[1][1]
