"""Streams converge to the batch journal; per-day batches equal separate runs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from ledgerkit import jobs
from ledgerkit.operators.legs import visible
from ledgerkit.plans import hotel as hotel_plan
from ledgerkit.sources.tables import read_table, upload_day


def _write(df, path):
    pq.write_table(df.toArrow(), path)


def _split_source(spark, base, feed_table, out, parts):
    """Write the line table as several files and the register as one, like arrivals."""
    lines = read_table(spark, base, feed_table)
    files = read_table(spark, base, "feed_files")
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        part = lines.where(F.abs(F.hash("file_id", "line_no")) % parts == i)
        _write(part, os.path.join(out, f"{feed_table}-{i:02d}.parquet"))
    return files


def test_stream_reads_folders_and_waits_for_headers(spark, small_dir, scratch):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    read_table(spark, small_dir, "hotel_invoice_lines").repartition(2).write.parquet(f"{source}/hotel_invoice_lines.parquet")
    files = read_table(spark, small_dir, "feed_files")
    files.withColumn("header", F.slice("header", 1, 1)).write.parquet(f"{source}/feed_files.parquet")
    with pytest.raises(ValueError, match="lack required columns"):
        jobs.hotel_invoice_journal_stream(spark, source, state)
    # A file without lines brings the missing headers.
    late = files.where("feed = 'hotel_invoice'").limit(1).withColumn("file_id", F.lit(10**9).cast("long"))
    late.write.mode("append").parquet(f"{source}/feed_files.parquet")
    streamed = jobs.hotel_invoice_journal_stream(spark, source, state)
    batch = jobs.hotel_invoice_journal(spark, small_dir)
    assert sorted(oracle.rows_of_spark(streamed), key=repr) == sorted(oracle.rows_of_spark(batch), key=repr)


def test_daily_journals_equal_separate_runs(spark, small_dir):
    daily = jobs.daily_hotel_expense_journals(spark, small_dir)
    files = read_table(spark, small_dir, "feed_files").withColumn("day", upload_day(F.col("uploaded_at")))
    lines = read_table(spark, small_dir, "hotel_expense_lines")
    days = [r.day for r in files.where(F.col("feed") == "hotel_expense").select("day").distinct().collect()]
    expected = []
    for day in days:
        one_day = files.where(F.col("day") == day).drop("day")
        journal = visible(hotel_plan.hotel_journal(hotel_plan.load_hotel(lines, one_day, "hotel_expense")))
        expected += [(day, *r) for r in oracle.rows_of_spark(journal)]
    assert sorted(oracle.rows_of_spark(daily), key=repr) == sorted(expected, key=repr)


def test_daily_card_journals_equal_separate_runs(spark, small_dir):
    daily = jobs.daily_card_journals(spark, small_dir)
    files = read_table(spark, small_dir, "feed_files").withColumn("day", upload_day(F.col("uploaded_at")))
    lines = read_table(spark, small_dir, "card_lines")
    from ledgerkit.plans import card as card_plan

    days = [r.day for r in files.where(F.col("feed") == "card").select("day").distinct().collect()]
    expected = []
    for day in days:
        one_day = files.where(F.col("day") == day).drop("day")
        journal = visible(card_plan.card_journal(card_plan.load_card(lines, one_day)))
        expected += [(day, *r) for r in oracle.rows_of_spark(journal)]
    assert sorted(oracle.rows_of_spark(daily), key=repr) == sorted(expected, key=repr)
