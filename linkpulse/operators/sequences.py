"""Delivery-order checks for per-source sequence numbers.

Per source, rows are read in arrival order with an expected number starting at
0: a row whose ``seq`` equals it is accepted and the number rises by one; any
other row is flagged with the number expected at that moment.

The accepted rows form a chain: the first 0, then the first 1 after it, and
so on. Rather than scanning each source in one task, the chain is found with
joins. Numbers whose first arrivals follow each other in order form runs, and a
chain that enters a run at a first arrival follows it to its end. Only run ends
and repeated numbers need a link to the next arrival; these links are followed
by doubling their length, so n of them take about log2(n) passes.
Copies of one row arrive together; only the first copy can be accepted.
Finally each row's expected number is the count of accepted rows before it,
a keyed parallel prefix count, so a source with a large share of rows is
split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.ordered import running_aggregates
from linkpulse.session import materialize


def _accepted(arrivals: DataFrame, key: str) -> DataFrame:
    """The accepted ones of ``arrivals`` ``(key, _seq, _pos)``, ``_pos`` being the place in arrival order."""
    first = arrivals.where("_seq >= 0").groupBy(key, "_seq").agg(F.min("_pos").alias("_first"))
    after = first.select(key, (F.col("_seq") - 1).alias("_seq"), F.col("_first").alias("_after"))
    in_order = F.coalesce(F.col("_after") > F.col("_first"), F.lit(False))
    ends = first.join(after, [key, "_seq"], "left").select(
        key, "_seq", "_first", (-F.col("_seq")).alias("_down"), F.when(~in_order, -F.col("_seq")).alias("_stop"))
    # _run: the number that ends the run, looking up from each number
    runs = running_aggregates(ends, ["_down"], [("_run", "_stop", "max")], keys=[key]).select(
        key, "_seq", "_first", (-F.col("_run")).alias("_run"))
    tails = runs.where("_seq = _run").select(key, "_run", F.col("_first").alias("_tail"))

    repeats = arrivals.join(first, [key, "_seq"]).where("_pos > _first").select(key, "_seq", "_pos")
    nodes = tails.toDF(key, "_seq", "_pos").unionByName(repeats).withColumn("_node", F.lit(True))
    candidates = arrivals.select(key, (F.col("_seq") - 1).alias("_seq"), "_pos", F.lit(False).alias("_node"))
    later = (Window.partitionBy(key, "_seq").orderBy(F.desc("_pos"))
             .rowsBetween(Window.unboundedPreceding, -1))
    steps = (nodes.unionByName(candidates)
             .withColumn("_next", F.min(F.when(~F.col("_node"), F.col("_pos"))).over(later))
             .where("_node and _next is not null")
             .select(key, F.struct("_seq", "_pos").alias("_from"), (F.col("_seq") + 1).alias("_seq"), "_next"))
    tail = F.struct(F.col("_run").alias("_seq"), F.col("_tail").alias("_pos"))
    enters = F.col("_next") == F.col("_first")
    links = materialize(
        steps.join(runs, [key, "_seq"]).join(tails, [key, "_run"])
        .select(key, "_from", "_seq", "_next", "_run", enters.alias("_enters"),
                F.when(enters, tail).otherwise(F.struct("_seq", F.col("_next").alias("_pos"))).alias("_to")),
        "sequence_links")

    start = runs.where("_seq = 0")
    reached = materialize(start.join(tails, [key, "_run"]).select(key, tail.alias("_from")), "sequence_starts")
    hops = links.select(key, "_from", "_to")
    while True:  # reached holds the chain's first n nodes, hops lead n nodes on
        more = materialize(reached.join(hops, [key, "_from"]).select(key, F.col("_to").alias("_from")),
                           "sequence_reached")
        if more.isEmpty():
            break
        reached = reached.unionByName(more)
        hops = materialize(hops.join(hops.toDF(key, "_to", "_far"), [key, "_to"])
                           .select(key, "_from", F.col("_far").alias("_to")), "sequence_hops")

    taken = links.join(reached, [key, "_from"], "left_semi")
    entries = (start.select(key, "_run", F.col("_seq").alias("_entry"))
               .unionByName(taken.where("_enters").select(key, "_run", F.col("_seq").alias("_entry"))))
    return (runs.join(entries, [key, "_run"]).where("_seq >= _entry")
            .select(key, "_seq", F.col("_first").alias("_pos"))
            .unionByName(taken.where("not _enters").select(key, "_seq", F.col("_next").alias("_pos"))))


def sequence_violations(df: DataFrame, key: str, seq: str, order: Sequence[str],
                        row_id: str) -> DataFrame:
    """``(key, row_id, seq, expected)`` for every flagged row (copies included)."""
    order = list(order)
    pos = F.struct(*[F.col(c) for c in order])
    occ = materialize(
        df.groupBy(key, *order, seq).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_pos", pos), "sequence_occurrences")
    accepted = (_accepted(occ.select(key, F.col(seq).cast("long").alias("_seq"), "_pos"), key)
                .select(key, F.col("_seq").alias(seq), "_pos", F.lit(1).cast("long").alias("_hit")))
    flags = (occ.join(accepted, [key, seq, "_pos"], "left")
             .withColumn("_acc", F.coalesce("_hit", F.lit(0)).cast("long")).drop("_hit"))
    scanned = running_aggregates(flags.drop("_pos"), order, [("_before", "_acc", "sum", True)],
                                 keys=[key])
    # an accepted row's other copies are flagged against the next number
    flagged_copies = F.when(F.col("_acc") == 1, F.col("_copies") - 1).otherwise(F.col("_copies"))
    expected = F.col("_before") + F.col("_acc")
    out = (scanned.where(flagged_copies > 0)
           .select(key, *order, seq, expected.alias("expected"),
                   F.explode(F.sequence(F.lit(1).cast("long"), flagged_copies.cast("long")))
                   .alias("_n")))
    return out.select(key, row_id, seq, F.col("expected").cast("long").alias("expected"))
