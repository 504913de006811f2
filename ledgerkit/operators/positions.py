"""Positions in a total order, computed without a single-task sort.

``with_positions`` range-partitions the rows by the order keys, sorts each
partition, and numbers rows inside it. A small table of per-partition row
counts (one row per partition) gives each partition its starting offset.
The numbered frame is checkpointed first, so the partition a row landed in
cannot change between the two passes that read it.

``head``, ``tail`` and slices near the start need only a few rows and use
Spark's distributed top-k instead of numbering everything. Slices further on
count the rows of each range and sort only the ranges that they overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .prefix import prior_chunks

#: Slices that end within so many rows are taken by top-k, whose result one task holds.
TOP_ROWS = 10_000


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_rid", "_first", "_offset")
    )


def chunk_positions(df: DataFrame, name: str, *, chunk: Sequence[str] = ("file_id", "_chunk"),
                    chunk_order: Sequence[str] = ("upload_seq", "_chunk"), row_order: str = "line_no",
                    scope: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1-based position in the order (scope, chunk order, row order).

    Rows are numbered inside their chunk with a window on the chunk's own
    partitioning (no new shuffle when the frame is already partitioned by
    chunk), and a table with one row per chunk supplies how many rows come
    before each chunk, summed in blocks of chunks and then across blocks.
    Nothing is sorted globally.
    """
    chunk, scope = list(chunk), list(scope)
    inside = Window.partitionBy(*scope, *chunk).orderBy(row_order)
    numbered = df.withColumn("_in_chunk", F.row_number().over(inside))
    order_cols = [c for c in chunk_order if c not in chunk]
    counts = df.groupBy(*scope, *chunk, *order_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = prior_chunks(counts, "_n", "_before", "sum", chunk_order=chunk_order, scope=scope).select(
        *chunk, F.coalesce(F.col("_before"), F.lit(0)).alias("_before")
    )
    return (
        numbered.join(offsets, chunk)
        .withColumn(name, (F.col("_before") + F.col("_in_chunk")).cast("bigint"))
        .drop("_before", "_in_chunk")
    )


def head(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with positions 1..n."""
    return slice_rows(df, order, 0, n, name)


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int,
               name: str = "position", top_rows: int = TOP_ROWS) -> DataFrame:
    """Rows whose zero-based index in ``order`` (which must be total) is in ``[start, stop)``."""
    if stop > top_rows:
        return _seek(df, order, start, stop, name)
    top = df.orderBy(*order).limit(stop)
    w = Window.orderBy(*order)
    numbered = top.withColumn(name, F.row_number().over(w).cast("bigint"))
    return numbered.where(F.col(name) > start)


def _seek(df: DataFrame, order: Sequence[Column], start: int, stop: int, name: str) -> DataFrame:
    """As :func:`slice_rows`, sorting only ranges of rows that hold a part of the slice."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before, offsets = 0, {}
    for row in ranged.groupBy("_range").count().orderBy("_range").collect():  # one row per partition
        if before < stop and before + row["count"] > start:
            offsets[row["_range"]] = before
        before += row["count"]
    if not offsets:
        return ranged.limit(0).withColumn(name, F.lit(0).cast("bigint")).drop("_range")
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]), F.col("_range"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.where(F.col("_range").isin(*offsets)).withColumn(name, (offset + inside).cast("bigint"))
    return numbered.where((F.col(name) > start) & (F.col(name) <= stop)).drop("_range")


def tail(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """Last ``n`` rows in ``order``, with their positions in the whole frame."""
    total = df.count()
    reverse = [c.desc_nulls_last() for c in order]
    bottom = df.orderBy(*reverse).limit(n)
    w = Window.orderBy(*reverse)
    return bottom.withColumn(name, (F.lit(total) - F.row_number().over(w) + 1).cast("bigint"))
