"""Corrections, audit trail and unreadable amounts against reference SQL and their laws."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerkit import jobs
from ledgerkit.plans import corrections_sql
from ledgerkit.sources.tables import read_table

CENTS = Decimal("0.01")


@pytest.mark.parametrize("name", ["unbooked_amounts", "posting_audit_trail"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    oracle.assert_same(getattr(jobs, name)(spark, base), oracle.duck(base), getattr(corrections_sql, f"{name.upper()}_SQL"))


def test_shares_sum_to_the_journal_entries(spark, small_dir):
    trail = jobs.posting_audit_trail(spark, small_dir).where("entry <> 'detail'").groupBy("feed", "entry", "invoice_number").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    shares = Counter((r.feed, r.entry, r.amount.quantize(CENTS) if (r.feed, r.entry) == ("card", "payable") else r.amount) for r in trail.collect())
    entries = jobs.posting_filter(spark, small_dir).where("kind <> 'detail' and account_code in (1300, 1910) and (feed <> 'card' or tax_code is null)")
    assert shares == Counter((r.feed, r.kind, r.amount) for r in entries.collect())


def test_corrections_take_repeated_uploads_out(spark, small_dir, scratch):
    files = read_table(spark, small_dir, "feed_files")
    # Made-up uploads: the first file of every feed comes again, once as it was and once with one line less.
    firsts = files.groupBy("feed").agg(F.min_by("file_id", "upload_seq").alias("file_id")).select("file_id")
    again = lambda df, n: df.join(firsts, "file_id").withColumn("file_id", F.col("file_id") + n * 10**6)
    late = lambda n: again(files, n).withColumn("upload_seq", F.col("upload_seq") + n * 10**6)
    files.unionByName(late(1)).unionByName(late(2)).write.parquet(f"{scratch}/a/feed_files.parquet")
    repeats = [r.file_id for r in jobs.corrections.repeated_uploads(files, jobs._line_tables(spark, small_dir)).collect()]
    files.where(~F.col("file_id").isin(repeats)).unionByName(late(2)).write.parquet(f"{scratch}/b/feed_files.parquet")
    for feed in jobs.FEEDS:
        lines = read_table(spark, small_dir, f"{feed}_lines")
        every = lines.unionByName(again(lines, 1)).unionByName(again(lines, 2).where("line_no > 1"))
        for folder in "ab":
            every.write.parquet(f"{scratch}/{folder}/{feed}_lines.parquet")
    found = jobs.reupload_corrections(spark, f"{scratch}/a")
    booked, right = (jobs.ledger_union(spark, f"{scratch}/{folder}") for folder in "ab")
    keys = [c for c in booked.columns if c not in ("amount", "cur_amount")]
    sums = lambda df: {tuple(r[c] for c in keys): r.total for r in df.groupBy(*keys).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("total")).collect() if r.total}
    assert found.count() and sums(booked.unionByName(found)) == sums(right)
    assert jobs.reupload_corrections(spark, f"{scratch}/b").count() == 0


def test_only_affected_entries_are_booked_but_every_card_cell_is_checked(spark, small_dir, scratch):
    files, lines = read_table(spark, small_dir, "feed_files"), jobs._line_tables(spark, small_dir)
    none = spark.createDataFrame([], "file_id bigint")
    for journals in jobs.corrections.affected_entries(files, lines, none):
        assert all(journal.isEmpty() for journal in journals.values())
    # An account that can't be read, made up for the test.
    lines["card"] = lines["card"].withColumn("action_no", F.when(F.col("line_no") == 2, "4x").otherwise(F.col("action_no")))
    with pytest.raises(Exception, match="account code"):
        jobs.corrections.affected_entries(files, lines, none)
