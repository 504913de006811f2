"""Exclusive prefixes over a chunk table without a single-task window.

A chunk table has one row per run of consecutive lines of one file, so it
grows with the number of files. A window ordered over the whole table would
pull it into one task. Instead the chunks are grouped into blocks by their
leading order value (``floor(upload_seq / BLOCK_SPAN)``; upload positions are
dense, so a block holds up to ``BLOCK_SPAN`` files), and the prefix runs in two
levels:

1. inside each block, a window partitioned by (scope, block) gives the
   aggregate over earlier chunks of the same block;
2. a block table, one row per (scope, block), gives the aggregate over all
   earlier blocks; it is joined back and combined with the first level.

Block keys are a pure function of each row, so both levels and any recomputed
task agree on them without materialising anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SPAN = 1024


def prior_chunks(table: DataFrame, value: str, out: str, how: str, *,
                 chunk_order: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: ``value`` aggregated over the chunks before each row.

    ``how`` is ``"sum"`` (null before the first chunk), ``"max"`` (null before
    the first chunk) or ``"last"`` (the last non-null value). Order is
    ``scope`` (separate prefixes per scope value), then ``chunk_order``, whose
    first column must be a whole number. Any table ordered by dense upload
    positions qualifies, such as the upload register.
    """
    scope, chunk_order = list(scope), list(chunk_order)
    t = table.withColumn("_block", F.floor(F.col(chunk_order[0]) / BLOCK_SPAN))
    earlier = Window.partitionBy(*scope, "_block").orderBy(*chunk_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_blocks = Window.partitionBy(*scope).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    v = F.col(value)
    if how == "sum":
        in_block = F.sum(v).over(earlier)
        block_total = F.sum(v)
        carried = F.sum("_block_value").over(earlier_blocks)
    elif how == "max":
        in_block = F.max(v).over(earlier)
        block_total = F.max(v)
        carried = F.max("_block_value").over(earlier_blocks)
    elif how == "last":
        in_block = F.last(v, ignorenulls=True).over(earlier)
        block_total = F.max_by(v, F.when(v.isNotNull(), F.struct(*chunk_order)))
        carried = F.last("_block_value", ignorenulls=True).over(earlier_blocks)
    else:
        raise ValueError(f"unknown prefix kind {how!r}")
    blocks = (
        t.groupBy(*scope, "_block").agg(block_total.alias("_block_value"))
        .select(*scope, "_block", carried.alias("_before_block"))
    )
    joined = t.withColumn("_in_block", in_block).join(blocks, [*scope, "_block"], "left")
    if how == "sum":
        combined = F.when(F.col("_in_block").isNull() & F.col("_before_block").isNull(), None).otherwise(
            F.coalesce(F.col("_in_block"), F.lit(0)) + F.coalesce(F.col("_before_block"), F.lit(0))
        )
    elif how == "max":
        combined = F.greatest(F.col("_in_block"), F.col("_before_block"))
    else:
        combined = F.coalesce(F.col("_in_block"), F.col("_before_block"))
    return joined.withColumn(out, combined).drop("_block", "_in_block", "_before_block")
