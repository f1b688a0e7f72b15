"""Small hand-made inputs with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from linkpulse.functions.text import tokenize
from linkpulse.operators import graph
from linkpulse.operators.aggregates import skewed_count, count_by_key, weighted_mean
from linkpulse.operators.joins import one_to_one_expired, one_to_one_join, one_to_one_keys
from linkpulse.operators.ranking import one_per_count_per_group, rank_fraction
from linkpulse.operators.sequences import sequence_violations
from linkpulse.plans import metrics as pm
from linkpulse.plans import numbers as pn
from linkpulse.plans import requests as pr
from linkpulse.plans import transactional as pt
from linkpulse.plans import tweets as pw
from linkpulse.sources.links import bad_link_lines, parse_link_lines

EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def test_pagerank_rounds(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "e"),
                                   ("d", "c")], "src string, dst string")
    expected = {
        0: {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0},
        1: {"a": 0.575, "b": 0.575, "c": 2.275, "e": 0.575},
        2: {"a": 1.116875, "b": 0.394375, "c": 0.883125, "e": 1.116875},
    }
    for rounds, want in expected.items():
        got = {r.node: round(r.rank, 6) for r in graph.pagerank(edges, rounds).collect()}
        assert got == want
        got_p = {r.node: round(r.rank, 6)
                 for r in graph.pagerank(edges, rounds, num_partitions=3).collect()}
        assert got_p == want


def test_link_lines_parsing(spark):
    lines = spark.createDataFrame(
        [("a b",), ("a b",), ("  a\tc  extra",), ("b b",), ("# comment line",), ("",), ("   ",),
         ("lonely",), ("  lonely2 ",)], "line string")
    edges = sorted(tuple(r) for r in parse_link_lines(lines).collect())
    assert edges == [("a", "b"), ("a", "b"), ("a", "c"), ("b", "b")]
    bad = sorted(r.line for r in bad_link_lines(lines).collect())
    assert bad == ["  lonely2 ", "lonely"]
    adj = {r.src: (list(r.neighbors), r.out_degree)
           for r in graph.adjacency_lists(parse_link_lines(lines)).collect()}
    assert adj == {"a": (["b", "b", "c"], 3), "b": (["b"], 1)}


def _interactions(spark):
    rows = [(1, 2, dt.datetime(2024, 1, 1, 10, 10), "MT"),
            (1, 3, dt.datetime(2024, 1, 1, 10, 30), "RT"),
            (4, 2, dt.datetime(2024, 1, 1, 10, 45), "MT")]
    return spark.createDataFrame(rows, "user1 long, user2 long, ts timestamp, interaction string")


def test_tokenize_rules(spark):
    df = spark.createDataFrame([("Don't STOP, #rain\nfall @x_y",)], "text string")
    assert df.select(tokenize("text").alias("t")).first().t == ["don", "t", "stop", "rainfall",
                                                                "x", "y"]


def test_control_selection(spark):
    tw = spark.createDataFrame(
        [(i, "t", ts(s), ts(s), tags, fc) for i, s, tags, fc in
         [(1, 5, ["rain"], 1), (2, 10, ["rain", "Sun"], 5000), (3, 15, ["sun"], 1),
          (4, 21, ["rain"], 100), (5, 22, ["rain"], 99), (6, 31, ["rain"], 1)]],
        "id long, text string, created_at timestamp, received_at timestamp, "
        "hashtags array<string>, friends_count int")
    ctl = spark.createDataFrame(
        [(1, ts(10), "hashtags", "#rain#Sun", None), (2, ts(20), "friendscount", None, 100),
         (3, ts(30), "hashtags", "#snow", None)],
        "control_id long, set_at timestamp, source string, tags string, fcount int")
    assert sorted(r.id for r in pw.selected_posts(tw, ctl).collect()) == [2, 5]


def test_top_half_words(spark):
    counts = spark.createDataFrame(
        [(0, w, c) for w, c in [("a", 5), ("b", 5), ("c", 3), ("d", 2), ("e", 1), ("f", 1)]]
        + [(1, "z", 4)], "window_start int, word string, count long")
    top = rank_fraction(counts, ["window_start"], "count", "word")
    assert [r.word for r in top.orderBy("rank").collect()] == ["a", "b", "c"]
    one = one_per_count_per_group(counts, ["window_start"], "word", "count")
    assert [r.word for r in one.orderBy("rank").collect()] == ["a", "c", "d"]


def test_word_counts_and_requests(spark):
    tw = spark.createDataFrame([("red fox red",), ("blue  fox",)], "text string")
    assert dict(tuple(r) for r in pw.word_counts(tw).collect()) == {"red": 2, "fox": 2, "blue": 1}
    reqs = spark.createDataFrame([(1, "red owl blue")], "request_id long, args string")
    pieces = pr.request_pieces(reqs)
    counts = pr.requested_word_counts(pieces, tw)
    total = pieces.join(counts, "word").agg(F.sum("count")).first()[0]
    assert total == 3


def _numbers(spark, n):
    rows = [(i, ts(i - 1), i, ts(i - 1)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "msgid long, ts timestamp, value int, received_at timestamp")


def test_count_windows(spark):
    assert [r.running_sum for r in pn.running_sum(_numbers(spark, 4)).orderBy("ordinal").collect()] \
        == [1, 3, 6, 10]
    sums = pn.sliding_count_sums(_numbers(spark, 65)).orderBy("window_no")
    assert [r.sum for r in sums.collect()] == [55, 210, 465, 765, 1065, 1365]
    avgs = pn.tumbling_count_average(pn.sliding_count_sums(_numbers(spark, 65))).orderBy("block_no")
    assert [r.avg for r in avgs.collect()] == [243, 1065]
    cum = pn.cumulative_window_sums(_numbers(spark, 9)).orderBy("window_no")
    assert [r.total for r in cum.collect()] == [6, 26, 61]


def test_watermarked_sum_and_late_rows(spark):
    got = {(r.window_start - EPOCH).total_seconds(): r.sum
           for r in pn.watermarked_sums(_numbers(spark, 10)).collect()}
    assert got == {-3: 3, 0: 15, 3: 30, 6: 34, 9: 10}
    # After ts 9 the watermark is 4 s: a late row at 1 s still counts in the
    # open window [0, 5) but not in the closed [-3, 2); a row at -2 s finds
    # both of its windows closed and counts nowhere.
    rows = [(i, ts(i - 1), i, ts(i - 1)) for i in range(1, 11)]
    rows += [(100, ts(8), 100, ts(20)), (101, ts(1), 1000, ts(21)), (102, ts(-2), 5000, ts(22))]
    df = spark.createDataFrame(rows, "msgid long, ts timestamp, value int, received_at timestamp")
    got = {(r.window_start - EPOCH).total_seconds(): r.sum for r in pn.watermarked_sums(df).collect()}
    assert got == {-3: 3, 0: 1015, 3: 30, 6: 134, 9: 10}


def test_rolling_counts_zero_once(spark):
    items = spark.createDataFrame([(ts(60 * m), "k") for m in range(4)], "created_at timestamp, tag string")
    out = pw.rolling_counts(items, "tag", origin_us=0).orderBy("window_end").collect()
    assert [r["count"] for r in out] == [1, 2, 3, 4, 4, 3, 2, 1, 0]


def test_reach(spark):
    tweets = spark.createDataFrame([("u1", 1), ("u1", 2), ("u1", 3)], "url string, user_id long")
    tweets = tweets.groupBy("user_id").agg(F.collect_list("url").alias("urls"))
    followers = spark.createDataFrame([(1, [2, 10]), (2, [10, 11]), (3, None)],
                                      "user_id long, followers array<long>")
    reqs = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, None)], "request_id long, args string")
    got = {r.request_id: r.reach for r in pr.answer_reach(reqs, tweets, followers).collect()}
    assert got == {1: 3, 2: 0, 3: 0}


def _word_batches(spark, replay=False):
    batches = {0: ["reed"] * 4 + ["moss"] * 3 + ["fern", "iris"],
               1: ["moss"] * 4 + ["reed", "iris", "sage"],
               2: ["reed"] * 3}
    rows = [(b, 0, i, w, 1) for b, ws in batches.items() for i, w in enumerate(ws)]
    if replay:
        rows += [(1, 0, i, w, 2) for i, w in enumerate(batches[1])]
    return spark.createDataFrame(rows, "batch_id long, src_partition int, batch_pos int, "
                                       "word string, attempt int")


def test_transactional_words(spark):
    for replay in (False, True):
        df = pt.applied_batches(_word_batches(spark, replay))
        totals = [r.total for r in pt.batch_totals(df).orderBy("batch_id").collect()]
        assert totals == [9, 16, 19]
        log = {(r.batch_id, r.word): (r["count"], r.prev_count)
               for r in pt.word_changelog(df).collect()}
        assert log[(1, "moss")] == (7, 3) and log[(0, "reed")] == (4, None)
        assert log[(2, "reed")] == (8, 5) and log[(1, "sage")] == (1, None)
        hist = pt.running_histogram(pt.bucket_deltas(pt.word_changelog(df), 3))
        last = {}
        for r in hist.orderBy("batch_id").collect():
            last[r.bucket] = r["count"]
        assert last == {0: 3, 1: 0, 2: 2}


def test_sequence_flags(spark):
    rows = [(7, i, s, ts(i)) for i, s in enumerate([0, 1, 3, 2, 4])]
    df = spark.createDataFrame(rows, "source_id int, msgid long, seq long, received_at timestamp")
    out = sequence_violations(df, "source_id", "seq", ["received_at", "msgid"], "msgid")
    assert sorted((r.seq, r.expected) for r in out.collect()) == [(3, 2), (4, 3)]


def test_metrics(spark):
    lat = spark.createDataFrame([(ts(1), i) for i in range(1, 101)], "ts timestamp, latency long")
    r = pn.latency_stats(lat).first()
    assert (r.p99, r.p999, r.mean) == (99, 100, 50.5)
    acked = spark.createDataFrame([(1, 2.0)] * 10 + [(1, 4.0)] * 30, "acked long, avg_latency double")
    assert acked.agg(weighted_mean("avg_latency", "acked")).first()[0] == 3.5
    rep = spark.createDataFrame(
        [(1, "w", "c", ts(1), 30, 300), (2, "w", "c", ts(2), 60, 900)],
        "report_id long, worker string, component string, reported_at timestamp, uptime long, total long")
    assert [r.rate for r in pm.counter_rates(rep).orderBy("report_id").collect()] == [10.0, 20.0]


def test_one_to_one_join(spark):
    left = spark.createDataFrame([(i, ("amber", "teal", "plum")[i % 3], ts(i)) for i in range(10)]
                                 + [(20, "x", ts(1)), (30, "y", ts(1)), (30, "y", ts(2))],
                                 "id long, colour string, ts timestamp")
    right = spark.createDataFrame([(i, 7 * i + 3, ts(9 - i)) for i in range(10)] + [(30, 1, ts(1))],
                                  "id long, weight int, ts timestamp")
    joined = one_to_one_join(left, right, "id", ["colour", "weight"], "30 seconds")
    assert joined.count() == 10
    assert sorted(tuple(r) for r in one_to_one_expired(left, right, "id").collect()) == [(20, "left")]
    assert [tuple(r) for r in one_to_one_keys(left, right, "id").collect()] == [(30, "left", 2)]


def test_salted_count_equals_plain(spark):
    df = spark.createDataFrame([(k,) for k in [1] * 500 + [2] * 3 + [None] * 2], "k long")
    plain = {r.k: r["count"] for r in count_by_key(df, ["k"]).collect()}
    salted = {r.k: r["count"] for r in skewed_count(df.withColumn("i", F.rand(seed=3)), "k",
                                                    salts=5).collect()}
    assert plain == salted == {1: 500, 2: 3, None: 2}


def test_user_function_hooks(spark):
    import pandas as pd

    from linkpulse.operators.udf import combine_by_key, flat_map, pandas_filter, pandas_map
    df = spark.createDataFrame([(1, "a b"), (2, "c"), (1, "d e f")], "k long, s string")
    upper = df.select(pandas_map(lambda s: s.str.upper(), "string", "s").alias("u"))
    assert sorted(r.u for r in upper.collect()) == ["A B", "C", "D E F"]
    assert pandas_filter(df, lambda k: k > 1, "k").count() == 1

    def split(pdf):
        rows = [(i, w) for i, s in enumerate(pdf["s"]) for w in s.split(" ")]
        return pd.DataFrame({"_row": [r[0] for r in rows], "w": [r[1] for r in rows]})
    each = flat_map(df, split, "w string", keep_input=True)
    assert sorted((r.k, r.w) for r in each.collect()) == [(1, "a"), (1, "b"), (1, "d"), (1, "e"),
                                                          (1, "f"), (2, "c")]
    lens = df.select("k", F.length("s").alias("n"))
    got = {r.k: r.value for r in combine_by_key(lens, ["k"], "n", lambda s: s.sum(), "long").collect()}
    assert got == {1: 8, 2: 1}


def test_merge_rankings_and_natural_join(spark):
    from linkpulse.operators.joins import natural_one_to_one_join
    from linkpulse.operators.ranking import merge_rankings
    a = spark.createDataFrame([("x", 5, 1), ("y", 3, 1)], "key string, count long, seq long")
    b = spark.createDataFrame([("x", 2, 2), ("y", 0, 3), ("z", 4, 1)], "key string, count long, seq long")
    got = [(r.rank, r.key, r["count"]) for r in merge_rankings([a, b], "key", "count", "seq", 10)
           .orderBy("rank").collect()]
    assert got == [(1, "z", 4), (2, "x", 2)]
    g = spark.createDataFrame([(i, "m", ts(i)) for i in range(4)], "id long, colour string, ts timestamp")
    h = spark.createDataFrame([(i, 20 + i, ts(i + 1)) for i in range(4)], "id long, weight int, ts timestamp")
    c = spark.createDataFrame([(i, "c", ts(i + 100 * (i == 3))) for i in range(4)],
                              "id long, city string, ts timestamp")
    out = natural_one_to_one_join([g, h, c], ["colour", "weight", "city"], "30 seconds")
    assert sorted(r.id for r in out.collect()) == [0, 1, 2]


def test_pagerank_with_a_hot_source_matches_plain(spark):
    rows = [("hub", f"n{i}") for i in range(300)] + [(f"n{i}", "hub") for i in range(0, 300, 3)] \
        + [("n1", "n2"), ("n2", "n1"), ("hub", "hub")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    from linkpulse.operators.graph import hot_sources
    assert hot_sources(edges, 4, min_edges=50) == ["hub"]
    plain = {r.node: r.rank for r in graph.pagerank(edges, 3, salt_hot=False).collect()}
    import linkpulse.operators.graph as g
    original = g.hot_sources
    g.hot_sources = lambda e, n, min_edges=50: original(e, n, min_edges=50)
    try:
        salted = {r.node: r.rank for r in graph.pagerank(edges, 3, num_partitions=4).collect()}
    finally:
        g.hot_sources = original
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-9 for k in plain)


def test_keyword_collection_cut_both_ways(spark):
    rows = [(i, ts(100 - i), "en" if i % 4 else "fr", f"Breaking: item {i}") for i in range(60)]
    df = spark.createDataFrame(rows, "id long, received_at timestamp, lang string, text string")
    big = [r.line for r in pw.keyword_collection(df, ["breaking"], max_rows=20_000).collect()]
    assert len(big) == 45
    small = sorted(r.line for r in pw.keyword_collection(df, ["BREAKING"], max_rows=5).collect())
    # landing order is received_at, which falls as i rises: the five latest English ids
    assert small == sorted(f"Breaking: item {i}" for i in (59, 58, 57, 55, 54))


def test_rank_fraction_equals_sorted_halves(spark):
    import random
    rnd = random.Random(5)
    rows = [(w, f"w{i}", rnd.choice([1, 1, 1, 2, 3, 5])) for w in range(4) for i in range(rnd.randint(0, 60))]
    counts = spark.createDataFrame(rows, "window_start int, word string, count long")
    want = []
    for w in range(4):
        ranked = sorted((r for r in rows if r[0] == w), key=lambda r: (-r[2], r[1]))
        want += [(*r, i + 1) for i, r in enumerate(ranked[:len(ranked) // 2])]
    got = rank_fraction(counts, ["window_start"], "count", "word")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_sequence_check_follows_many_late_arrivals_in_few_passes(spark, monkeypatch):
    import random

    from linkpulse.operators import sequences
    # 1 0 1, 3 2 3, ...: each odd number comes too early, then again in its place
    rnd = random.Random(2)
    sources = {1: [s for k in range(0, 100, 2) for s in (k + 1, k, k + 1)],
               2: [rnd.randrange(30) for _ in range(400)], 3: [1, 2], 4: list(range(40)) * 2}
    rows = [(k, i, s, ts(i)) for k, seqs in sources.items() for i, s in enumerate(seqs)]
    want = []
    for k, seqs in sources.items():
        expected = 0
        for i, s in enumerate(seqs):
            if s == expected:
                expected += 1
            else:
                want.append((k, i, s, expected))
    passes = []
    write = sequences.materialize
    monkeypatch.setattr(sequences, "materialize", lambda df, name: passes.append(name) or write(df, name))
    df = spark.createDataFrame(rows, "source_id int, msgid long, seq long, received_at timestamp")
    out = sequence_violations(df, "source_id", "seq", ["received_at", "msgid"], "msgid")
    assert sorted(tuple(r) for r in out.collect()) == sorted(want)
    assert passes.count("sequence_reached") <= 10


def test_running_totals_keep_large_integers_beside_nulls(spark):
    from linkpulse.operators.ordered import running_aggregates
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(1, big), (2, None), (3, 1)], "i long, v long")
    out = running_aggregates(df, ["i"], [("total", "v", "sum"), ("top", "v", "max")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, big, big, big), (2, None, big, big), (3, 1, big + 1, big)]


def test_missing_key_list_is_empty(spark, scratch):
    import os
    from linkpulse.sources.keys import clean_id_list, read_key_lines
    assert clean_id_list(read_key_lines(spark, os.path.join(scratch, "absent.txt"))).count() == 0
    path = os.path.join(scratch, "list.txt")
    with open(path, "w") as fh:
        fh.write(" 42\r\n\n# comment\nn/a\n+7\n42\n-3\t\n99999999999999999999\n")
    got = sorted(r.user_id for r in clean_id_list(read_key_lines(spark, path)).collect())
    assert got == [-3, 7, 42]


def test_observed_counts_are_published_per_run(spark, scratch):
    df = spark.createDataFrame([(1, "en"), (2, None), (2, None)], "id long, lang string")
    pw.publish_peek(df, scratch)
    pw.publish_peek(df.limit(1), scratch)
    found = spark.read.json(f"{scratch}/metrics").orderBy("rows").collect()
    assert [(r.rows, r.null_lang) for r in found] == [(1, 0), (3, 2)]
    assert spark.read.parquet(f"{scratch}/posts").count() == 4


def test_peek_metrics_observes_without_changing_rows(spark):
    df = spark.createDataFrame([(1, "en"), (2, None), (2, None)], "id long, lang string")
    observed, obs = pw.peek_posts(df)
    assert sorted(tuple(r) for r in observed.collect()) == sorted(tuple(r) for r in df.collect())
    assert obs.get == {"rows": 3, "null_lang": 2}


def test_window_reports_rewrite_only_their_windows(spark, scratch):
    import os
    path = os.path.join(scratch, "reports")
    tw = spark.createDataFrame([(ts(0), 1, "a b"), (ts(30), 2, "c")], "window_start timestamp, id long, text string")
    top = spark.createDataFrame([(ts(0), 1, "a", 1), (ts(30), 1, "c", 1)],
                                "window_start timestamp, rank int, word string, count long")
    pw.write_window_reports(tw, top, path)
    again = top.where(F.col("window_start") == ts(30)).withColumn("count", F.lit(5).cast("long"))
    pw.write_window_reports(tw.where(F.col("window_start") == ts(30)), again, path)
    lines = sorted((r.report, r.line) for r in pw.read_window_reports(spark, path).collect())
    assert lines == [("posts", "a b"), ("posts", "c"), ("words", "a:1"), ("words", "c:5")]
    # Without a top word, the words report is there but empty.
    pw.write_window_reports(tw, top.where("word = 'c'"), path)
    lines = sorted((r.report, r.line) for r in pw.read_window_reports(spark, path).collect())
    assert lines == [("posts", "a b"), ("posts", "c"), ("words", "c:1")]
    assert all(sorted(os.listdir(os.path.join(path, w))) == ["report=posts", "report=words"]
               for w in os.listdir(path) if w.startswith("window_start="))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_prefix_scan_matches_sequential_loop(spark):
    """Every scan operation against a plain loop, with tiny Arrow batches so that
    values must carry across batches and across partitions."""
    import random

    from linkpulse.operators.ordered import running_aggregates
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", "c", None]), i, rnd.choice([None, 1, 2, 3, -4, 10]))
            for i in range(700)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = running_aggregates(
            df, ["o"],
            [("n", None, "count"), ("s", "v", "sum"), ("m", "v", "max"), ("l", "v", "last", True),
             ("se", "v", "sum", True)],
            keys=["k"], num_partitions=6).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    got = {(r.k, r.o): (r.n, r.s, r.m, r.l, r.se) for r in out}
    state = {}
    for k, o, v in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1])):
        n, s, m, last, seen = state.get(k, (0, 0, None, None, False))
        want = (n + 1, s + (v or 0), m if v is None else (v if m is None else max(m, v)),
                last if seen else None, s)
        assert got[(k, o)] == want, (k, o)
        state[k] = (n + 1, s + (v or 0), want[2], v, True)


def test_pagerank_does_not_depend_on_partition_count(spark, data_root):
    import os

    from linkpulse.plans import graph as pg
    edges = pg.link_edges(spark, os.path.join(data_root, "sf0.001"))
    base = {r.node: r.rank for r in graph.pagerank(edges, 4).collect()}
    for parts in (1, 3, 50):
        got = graph.pagerank(edges, 4, num_partitions=parts).collect()
        assert len(got) == len({r.node for r in got}) == len(base)
        assert all(abs(base[r.node] - r.rank) <= 1e-9 * max(1.0, abs(r.rank)) for r in got)


def test_escape_line_keeps_one_record_per_line(spark):
    from linkpulse.functions.text import escape_line
    text = "a\\b\nc\rd"  # made up: a backslash, a line feed and a carriage return
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(escape_line("t").alias("e")).first().e == "a\\\\b\\nc\\rd"


def test_tag_set_rules(spark):
    from linkpulse.functions.text import tag_set
    df = spark.createDataFrame([(" #a#B#a#",), ("",), ("#x",)], "tags string")
    got = [r.t for r in df.select(tag_set("tags").alias("t")).collect()]
    assert got == [[" ", "a", "B"], [], ["x"]]


def test_word_splitting_rules(spark):
    from linkpulse.functions.text import split_spaces, split_whitespace
    text = " Cat,\tcat dog　\n the  THE"  # made-up text with odd white space
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(split_whitespace("t").alias("w"), split_spaces("t").alias("s")).first()
    assert row.w == ["Cat,", "cat", "dog", "the", "THE"]
    assert row.s == ["Cat,\tcat dog　\n", "the", "THE"]


def test_vehicle_and_device_extremes(spark):
    from linkpulse.plans.vehicles import device_extremes, vehicle_extremes
    schema = ("reading_id long, batch_id long, device_id int, count int, "
              "vehicle struct<name:string, max_speed:int, efficiency:double>")
    rows = [(1, 0, 7, 5, ("v1", 40, 4.5)), (2, 0, 8, 9, ("v2", 90, 1.5)),
            (3, 0, 9, 5, ("v3", 60, 1.2)), (4, 0, 9, 9, ("v4", 90, None)), (5, 0, 1, 7, None)]
    df = spark.createDataFrame(rows, schema)
    v = vehicle_extremes(df).first()
    # v4 ties v2 on speed and loses on reading id; its null efficiency is ignored
    assert (v.slowest, v.fastest, v.least_efficient, v.most_efficient) == (1, 2, 3, 1)
    d = device_extremes(df).first()
    assert (d.min_reading_id, d.min_count, d.max_reading_id, d.max_count) == (1, 5, 2, 9)


def test_merge_partial_counts_takes_latest_per_worker(spark):
    from linkpulse.operators.aggregates import latest_value
    reports = spark.createDataFrame(
        [("count", "w1", 1, 5), ("count", "w2", 2, 3), ("count", "w1", 3, 2)],
        "component string, worker string, seq long, total long")
    latest = latest_value(reports, ["component", "worker"], "total", ["seq"])
    assert latest.groupBy("component").agg(F.sum("total")).first()[1] == 5


def test_merged_rankings_keep_the_latest_entry(spark):
    from linkpulse.plans.rankings import merged_rankings
    rows = [(1, ts(1), [("reed", 9), ("moss", 4), None]), (2, ts(3), [("reed", 5), ("reed", 2), (None, 8)]),
            (3, ts(2), [("reed", 7), ("iris", 2)]), (4, ts(4), [("moss", 0), ("fern", None)]), (5, ts(5), None)]
    reports = spark.createDataFrame(rows + rows[:2], "report_id long, reported_at timestamp, ranking array<struct<word:string,count:long>>")
    assert [tuple(r) for r in merged_rankings(reports).orderBy("rank").collect()] == [(1, "iris", 2), (2, "reed", 2)]


def test_tumbling_blocks_leave_out_an_unfinished_one(spark):
    from linkpulse.plans.numbers import tumbling_count_sums
    rows = [(i, ts(i), None if i == 2 else 10 * i) for i in range(8)]
    df = spark.createDataFrame(rows, "msgid long, received_at timestamp, value int")
    assert sorted(tuple(r) for r in tumbling_count_sums(df, 3).collect()) == [(1, 3, 10), (2, 3, 120)]
