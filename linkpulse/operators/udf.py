"""Hooks for user logic inside a Spark job.

The built-in operators never need these; they let a user add their own
per-row, per-row-to-many or per-group logic while Spark still
partitions and shuffles the work. All of them move data to Python in Arrow
batches (pandas), never one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pandas_map(fn: Callable[..., pd.Series], return_type: T.DataType | str,
               *cols: str | Column) -> Column:
    """A column computed by ``fn`` over pandas Series of ``cols`` (vectorised)."""
    return F.pandas_udf(fn, return_type)(*cols)


def pandas_filter(df: DataFrame, fn: Callable[..., pd.Series], *cols: str | Column) -> DataFrame:
    """Rows for which ``fn`` (pandas Series in, boolean Series out) is true."""
    return df.where(F.pandas_udf(fn, T.BooleanType())(*cols))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str, keep_input: bool = False) -> DataFrame:
    """Each row to zero or more rows.

    ``fn`` gets a pandas batch and returns the output rows; with
    ``keep_input=True`` it must return a column ``_row`` with the position of
    the input row each output row came from, and the input fields are
    prepended (the ``each`` form). Otherwise the output replaces the fields.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not keep_input:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield fn(pdf)
        return df.mapInPandas(run, schema)

    out_schema = T.StructType(list(df.schema.fields) + list(schema.fields))

    def run_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            produced = fn(pdf)
            left = pdf.iloc[produced["_row"].to_numpy()].reset_index(drop=True)
            right = produced.drop(columns=["_row"]).reset_index(drop=True)
            yield pd.concat([left, right], axis=1)
    return df.mapInPandas(run_each, out_schema)


def combine_by_key(df: DataFrame, keys: Sequence[str], value: str,
                   combine: Callable[[pd.Series], object], return_type: T.DataType | str,
                   out_col: str = "value") -> DataFrame:
    """An associative user aggregate per key, combined in two phases.

    ``combine`` reduces a pandas Series to one value and must be associative
    (combining partial results gives the same answer). Each partition first
    combines its own rows per key; only those partials are shuffled and
    combined again, so a hot key costs one partial per partition.
    """
    keys = list(keys)
    rtype = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(out_col, rtype)])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf for pdf in batches]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        grouped = pdf.groupby(keys, dropna=False, sort=False)[value].agg(combine)
        yield grouped.rename(out_col).reset_index()

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = pdf.groupby(keys, dropna=False, sort=False)[out_col].agg(combine)
        return merged.reset_index()

    partials = df.select(*keys, value).mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(final, schema)
