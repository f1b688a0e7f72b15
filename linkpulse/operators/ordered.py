"""Operators that depend on an explicit row order: ordinals, running totals and
count windows.

A running total over a global order is usually written as
``sum(x).over(Window.orderBy(o))``, which Spark runs in one task. Here it is a
parallel prefix scan instead:

1. range-partition the rows by ``(keys, order)`` (adaptive execution joins ranges
   that turn out small) and sort each partition;
2. scan each partition on its own, per key, in Arrow batches, and write the
   result once to the checkpoint folder (range boundaries are sampled anew by
   every exchange, so everything after this point reads that one copy);
3. total each ``(partition, key)`` natively and compute, for every key that
   continues from an earlier partition, what the earlier partitions add; a key
   can only continue into a partition as that partition's first key, so this
   offset table has at most one row per partition and is broadcast;
4. combine each row's local value with its offset.

A hot key is split over as many partitions as its rows need, so no key and no
order position ever has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.session import materialize

_PID = "_lp_pid"
_FIRST = "_lp_first"
_ROWS = "_lp_rows"
# Integers with nulls stay integers in pandas; as floats they lose digits above 2**53.
_INTEGERS = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(),
             pa.int64(): pd.Int64Dtype()}


def _scan_output_type(df: DataFrame, source: str | None, op: str) -> T.DataType:
    if op == "count":
        return T.LongType()
    dtype = df.schema[source].dataType
    if op == "sum":
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return T.LongType()
        return T.DoubleType()
    return dtype


def _local_scan(pdf: pd.DataFrame, keys: list[str], specs, carry: dict) -> pd.DataFrame:
    """Per-key running values inside one sorted partition, continuing ``carry``.

    ``carry`` holds the last key seen and each aggregate's inclusive value at
    that row, so a key split across Arrow batches continues where it stopped.
    """
    if keys:
        group_ids = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        first_key, last_key = (tuple(None if pd.isna(v := pdf[k].iloc[i]) else v for k in keys)
                               for i in (0, -1))
    else:
        group_ids = np.zeros(len(pdf), dtype=np.int64)
        first_key = last_key = ()
    continues = "key" in carry and carry["key"] == first_key
    starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
    first_group = group_ids == group_ids[0]
    # first row of each key in this partition (not a key carried over from the last batch)
    firsts = np.zeros(len(pdf), dtype=bool)
    firsts[starts] = True
    if continues:
        firsts[0] = False
    pdf[_FIRST] = firsts
    for out, src, op, exclusive in specs:
        if op == "count":
            vals = pd.Series(np.ones(len(pdf)), dtype="Int64")
        elif op == "sum":
            vals = pdf[src].fillna(0)
            vals = vals.astype("Int64") if pd.api.types.is_integer_dtype(vals) else vals
        else:
            vals = pdf[src]
        grouped = vals.groupby(group_ids, sort=False)
        if op == "max":
            inclusive = grouped.cummax().groupby(group_ids, sort=False).ffill()
        elif op == "last":
            inclusive = vals.copy()
        else:
            inclusive = grouped.cumsum()
        prev = carry.get(out) if continues else None
        has_prev = prev is not None and not pd.isna(prev)
        if has_prev and op != "last":
            head = inclusive[first_group]
            if op == "max":
                inclusive[first_group] = head.where(head >= prev, prev).where(head.notna(), prev)
            else:
                inclusive[first_group] = head + prev
        if exclusive:
            shifted = inclusive.shift(1)
            if op in ("max", "last"):
                shifted.iloc[starts] = None
            else:
                shifted.iloc[starts] = 0
            if has_prev:
                shifted.iloc[0] = prev
            pdf[out] = shifted
        else:
            pdf[out] = inclusive
        carry[out] = inclusive.iloc[-1]
    carry["key"] = last_key
    return pdf


def running_aggregates(df: DataFrame, order: Sequence[str], specs: Sequence[tuple],
                       keys: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add running aggregates over ``order`` (per ``keys``), computed in parallel.

    ``specs`` holds ``(out_col, source_col, op)`` or ``(out_col, source_col, op,
    exclusive)`` with ``op`` one of ``count``, ``sum`` (nulls add 0), ``max``
    (nulls ignored) and ``last`` (the row's own value; its exclusive form is the
    previous row's value, like ``lag``). Inclusive values cover the rows up to and including this
    one; exclusive values cover only the rows before it (null or 0 when none).
    Rows that tie on ``(keys, order)`` are numbered in an arbitrary order, so
    ties should be identical rows or the order should be made unique.
    """
    keys = list(keys)
    order = list(order)
    specs = [tuple(s) + (False,) * (4 - len(s)) for s in specs]
    ranged = (df.repartitionByRange(*([num_partitions] if num_partitions else []), *keys, *order)
              .sortWithinPartitions(*keys, *order)
              .withColumn(_PID, F.spark_partition_id()))
    fields = list(ranged.schema.fields) + [T.StructField(_FIRST, T.BooleanType(), True)]
    for out, src, op, _ in specs:
        fields.append(T.StructField(out, _scan_output_type(df, src, op), True))
    out_schema = T.StructType(fields)

    key_list = keys
    spec_list = specs

    used = list(dict.fromkeys([*keys, *[src for _, src, op, _ in specs if op != "count"]])) or [_PID]
    out_types = {out: pa.int64() if isinstance(out_schema[out].dataType, T.LongType) else
                 pa.float64() if op == "sum" else None for out, _, op, _ in specs}

    def scan(batches):
        carry: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pdf = _local_scan(batch.select(used).to_pandas(types_mapper=_INTEGERS.get),
                              key_list, spec_list, carry)
            columns = dict(zip(batch.schema.names, batch.columns)) | {_FIRST: pa.array(pdf[_FIRST])}
            for out, src, _, _ in spec_list:
                columns[out] = pa.array(pdf[out], out_types[out] or batch.schema.field(src).type,
                                        from_pandas=True)
            yield pa.RecordBatch.from_pydict(columns)

    # Range boundaries are sampled per exchange, so the scanned rows are written
    # once and both the totals and the final rows are read from that copy.
    local = materialize(ranged.mapInArrow(scan, out_schema), "prefix_scan")

    # totals come from the source columns, never from the running columns
    total_exprs = [F.count(F.lit(1)).alias(_ROWS)]
    for out, src, op, _ in specs:
        if op == "last":
            total_exprs.append(F.max_by(F.col(src), F.struct(*[F.col(c) for c in order])).alias(out))
        elif op == "count":
            total_exprs.append(F.count(F.lit(1)).alias(out))
        elif op == "sum":
            total_exprs.append(F.coalesce(F.sum(src), F.lit(0)).alias(out))
        else:
            total_exprs.append(F.max(src).alias(out))
    totals = local.groupBy(_PID, *keys).agg(*total_exprs)
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    off_exprs = [F.sum(_ROWS).over(earlier).alias(f"_off_{_ROWS}")]
    for out, _, op, _unused in specs:
        if op == "last":
            agg = F.last(out)
        else:
            agg = F.max(out) if op == "max" else F.sum(out)
        off_exprs.append(agg.over(earlier).alias(f"_off_{out}"))
    offsets = (totals.select(_PID, *keys, *off_exprs)
               .where(F.col(f"_off_{_ROWS}").isNotNull()))
    # At most one row per partition (its first key), so broadcasting is bounded.
    # Keys are matched null-safely: a null key is a key like any other.
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in [_PID, *keys]],
                             *[c for c in offsets.columns if c.startswith("_off_")])
    cond = F.col(_PID) == F.col(f"_o{_PID}")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o{k}"))
    joined = local.join(F.broadcast(offsets), cond, "left")
    result_cols = []
    spec_outs = {s[0] for s in specs}
    for c in df.columns:
        if c not in spec_outs:
            result_cols.append(F.col(c))
    for out, _, op, exclusive in specs:
        off = F.col(f"_off_{out}")
        if op == "max":
            val = F.greatest(F.col(out), off)
        elif op == "last":
            # a key's first row in a partition takes the last row of earlier partitions
            val = F.when(F.col(_FIRST), off).otherwise(F.col(out)) if exclusive else F.col(out)
        else:
            val = F.col(out) + F.coalesce(off, F.lit(0))
        source = next(s[1] for s in specs if s[0] == out)
        result_cols.append(val.cast(_scan_output_type(df, source, op)).alias(out))
    return joined.select(*result_cols)


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal",
                 keys: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N by ``order`` (per ``keys``) without a single-task window."""
    return running_aggregates(df, order, [(name, None, "count")], keys=keys)


def count_window_ids(ordinal: Column, size: int, slide: int) -> Column:
    """Ids ``k >= 1`` of the count windows holding a row; window k covers ordinals
    ``max(1, k*slide - size + 1) .. k*slide``."""
    lo = F.ceil(ordinal / F.lit(slide))
    hi = F.floor((ordinal + F.lit(size - 1)) / F.lit(slide))
    return F.sequence(lo.cast("long"), hi.cast("long"))


def count_windows(ordered: DataFrame, value: str, size: int, slide: int,
                  ordinal: str = "ordinal", total_rows: int | None = None) -> DataFrame:
    """``(window_no, rows, sum)`` for the count windows fired every ``slide`` rows.

    Window k (k = 1 .. floor(N / slide)) covers the last ``size`` rows up to
    ordinal ``k * slide``; early windows are partial and an unfinished tail
    never fires. Rows are first folded into blocks of ``gcd(size, slide)``
    ordinals so that each block, not each row, is copied into its windows.
    """
    if total_rows is None:
        total_rows = ordered.count()
    return block_windows(count_blocks(ordered, value, size, slide, ordinal), size, slide, total_rows // slide)


def count_blocks(ordered: DataFrame, value: str, size: int, slide: int, ordinal: str = "ordinal") -> DataFrame:
    """``(_b, _rows, _sum)``: block b holds the ordinals after ``(b - 1) * gcd(size, slide)`` up to ``b * gcd``."""
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be >= 1")
    return (ordered
            .groupBy(F.ceil(F.col(ordinal) / F.lit(math.gcd(size, slide))).cast("long").alias("_b"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).cast("long").alias("_sum")))


def block_windows(blocks: DataFrame, size: int, slide: int, last: int, first: int = 1) -> DataFrame:
    """``(window_no, rows, sum)`` of the count windows ``first`` to ``last``, from the blocks they cover."""
    # a block's last ordinal decides its windows
    ids = count_window_ids(F.col("_b") * F.lit(math.gcd(size, slide)), size, slide)
    return (blocks.select(F.explode(ids).alias("window_no"), "_rows", "_sum")
            .where(F.col("window_no").between(first, last))
            .groupBy("window_no")
            .agg(F.sum("_rows").cast("long").alias("rows"),
                 F.coalesce(F.sum("_sum"), F.lit(0)).cast("long").alias("sum")))
