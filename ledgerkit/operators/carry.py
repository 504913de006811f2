"""Carry the latest non-null value forward over a globally ordered input.

A plain ``Window.orderBy`` would pull every row into one task. Instead the
input is cut into chunks that never go backwards in the order (a chunk is a
run of consecutive lines of one file), and the fill runs in two levels:

1. inside each chunk, ``last(value, ignorenulls)`` over the chunk's rows;
2. each chunk's last non-null value is carried over the *chunk table*, which
   has one row per chunk, and joined back to fill rows the chunk left null.
   That carry is itself two-level (blocks of chunks, then a block table), so
   no task holds the whole chunk table.

The chunk table grows with lines divided by the chunk size, not with lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix import prior_chunks


def carry_forward(
    df: DataFrame,
    value: Column,
    out: str,
    *,
    chunk: Sequence[str] = ("file_id", "_chunk"),
    chunk_order: Sequence[str] = ("upload_seq", "_chunk"),
    row_order: str = "line_no",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row.

    The global order is ``scope`` (separate fills per scope value), then
    ``chunk_order``, then ``row_order`` inside a chunk. ``chunk`` identifies a
    chunk; ``chunk_order`` must be constant within one.
    """
    chunk = list(chunk)
    scope = list(scope)
    tmp = f"_{out}_value"
    df = df.withColumn(tmp, value)
    inside = Window.partitionBy(*scope, *chunk).orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = df.withColumn(f"_{out}_local", F.last(tmp, ignorenulls=True).over(inside))

    order_cols = [c for c in chunk_order if c not in chunk]
    per_chunk = df.groupBy(*scope, *chunk, *order_cols).agg(
        F.max_by(F.col(tmp), F.when(F.col(tmp).isNotNull(), F.col(row_order))).alias("_last")
    )
    carried_in = prior_chunks(per_chunk, "_last", f"_{out}_in", "last",
                              chunk_order=chunk_order, scope=scope).select(*chunk, f"_{out}_in")
    return (
        filled.join(carried_in, chunk, "left")
        .withColumn(out, F.coalesce(F.col(f"_{out}_local"), F.col(f"_{out}_in")))
        .drop(tmp, f"_{out}_local", f"_{out}_in")
    )
