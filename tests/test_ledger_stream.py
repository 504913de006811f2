"""The incremental ledger equals the batch ledger, and batches redo only what they touch."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import oracle
from ledgerkit import jobs
from ledgerkit.sources.headers import LINE_TABLES
from ledgerkit.sources.tables import read_table
from ledgerkit.streaming import ledger


def arrived(spark, base, lines, files) -> DataFrame:
    """Lines of each feed and file rows for which the conditions hold, as one batch."""
    parts = [read_table(spark, base, "feed_files").where(files).withColumn("_kind", F.lit("file"))]
    parts += [read_table(spark, base, t).where(lines).withColumn("_kind", F.lit(f)) for f, t in LINE_TABLES.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def rows(df):
    return sorted(oracle.rows_of_spark(df), key=repr)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """The batch ledger of the smallest tables."""
    return rows(jobs.ledger_union(spark, small_dir))


def test_batches_in_any_order_equal_the_batch_ledger(spark, small_dir, scratch, monkeypatch, expected):
    monkeypatch.setattr(ledger, "CHUNK_LINES", 40)
    draw = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(100))
    late = F.pmod(F.xxhash64("file_id"), F.lit(3)) == 0
    batches = [
        (draw < 60, ~late),  # lines of files that aren't registered yet wait
        (draw.between(50, 80), late & (F.col("upload_seq") % 2 == 0)),  # some lines come again
        (draw > 80, F.lit(True)),
    ]
    for i, (lines, files) in enumerate(batches):
        ledger.LedgerBatch(spark, scratch, i).add(arrived(spark, small_dir, lines, files))
    assert rows(ledger.current_ledger(spark, scratch)) == expected
    # A batch that ran before a stop isn't run again, and repeated lines book nothing.
    state = ledger.LedgerBatch(spark, scratch, 2)
    state.add(arrived(spark, small_dir, F.lit(True), F.lit(True)))
    assert not state.written
    repeated = ledger.LedgerBatch(spark, scratch, 3)
    repeated.add(arrived(spark, small_dir, draw < 9, F.lit(True)))
    assert not any("details" in name or "headers" in name for name in repeated.written)
    assert rows(ledger.current_ledger(spark, scratch)) == expected


def test_a_batch_rewrites_only_touched_entries(spark, small_dir, scratch, expected):
    files = read_table(spark, small_dir, "feed_files").where("feed = 'card'")
    lines = read_table(spark, small_dir, "card_lines").dropDuplicates(["file_id", "line_no"]).join(files.select("file_id", "upload_seq"), "file_id")
    signal = F.upper("type").isin("FL", "DO")
    held = lines.where(signal & F.col("invoice_no").isNotNull()).orderBy("upload_seq", "line_no").limit(20).collect()[-1]
    this = (F.col("file_id") == held.file_id) & (F.col("line_no") == held.line_no)
    ledger.LedgerBatch(spark, scratch, 0).add(arrived(spark, small_dir, ~this, F.lit(True)))
    before = ledger.LedgerBatch(spark, scratch, 1)
    before.add(arrived(spark, small_dir, this, F.lit(False)))
    anew = {name: spark.read.parquet(os.path.join(scratch, path)) for name, path in before.written.items()}
    assert [r._key for r in anew["card_headers"].collect()] == [held.invoice_no] * 2
    # The line itself, and at most the lines up to the next signal.
    after = (F.col("upload_seq") > held.upload_seq) | ((F.col("upload_seq") == held.upload_seq) & (F.col("line_no") > held.line_no))
    following = lines.where(after).orderBy("upload_seq", "line_no").select("upload_seq", "line_no", signal.alias("signal")).collect()
    stretch = next((i for i, r in enumerate(following) if r.signal), len(following))
    booked = {(r._seq, r._line) for r in anew["card_details"].collect()}
    assert (held.upload_seq, held.line_no) in booked
    assert booked <= {(held.upload_seq, held.line_no), *[(r.upload_seq, r.line_no) for r in following[:stretch]]}
    assert rows(ledger.current_ledger(spark, scratch)) == expected


def test_header_that_comes_late_books_a_hotel_feed_again(spark, small_dir, scratch):
    files = read_table(spark, small_dir, "feed_files")
    part = F.col("feed") != "hotel_expense"
    bare = files.withColumn("header", F.when(part, F.col("header")).otherwise(F.array_except("header", F.array(F.lit("Name"), F.lit("Netto(VerkW)")))))
    last = files.where(~part).orderBy(F.desc("upload_seq")).first().file_id
    merged = bare.where(F.col("file_id") != last).unionByName(files.where(F.col("file_id") == last))
    lines = [read_table(spark, small_dir, t).withColumn("_kind", F.lit(f)) for f, t in LINE_TABLES.items()]
    for i, rows_of_files in enumerate([F.col("file_id") != last, F.col("file_id") == last]):
        batch = [merged.where(rows_of_files).withColumn("_kind", F.lit("file"))] + (lines if i == 0 else [])
        ledger.LedgerBatch(spark, scratch, i).add(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batch))
    tables = f"{scratch}/tables"
    merged.write.parquet(f"{tables}/feed_files.parquet")
    for t in LINE_TABLES.values():
        read_table(spark, small_dir, t).write.parquet(f"{tables}/{t}.parquet")
    assert rows(ledger.current_ledger(spark, scratch)) == rows(jobs.ledger_union(spark, tables))


def test_stream_resumes_and_checks_headers(spark, small_dir, scratch, expected):
    source, state = f"{scratch}/source", f"{scratch}/state"
    read_table(spark, small_dir, "hotel_invoice_lines").write.parquet(f"{source}/hotel_invoice_lines.parquet")
    files = read_table(spark, small_dir, "feed_files")
    files.where("feed = 'card'").write.parquet(f"{source}/feed_files.parquet")
    for feed in ("card", "hotel_expense"):
        read_table(spark, small_dir, f"{feed}_lines").write.parquet(f"{source}/{feed}_lines.parquet")
    with pytest.raises(ValueError, match="lack required columns"):
        jobs.journal_stream_incremental(spark, source, state)
    files.where("feed <> 'card'").write.mode("append").parquet(f"{source}/feed_files.parquet")
    assert rows(jobs.journal_stream_incremental(spark, source, state)) == expected


def test_only_booked_cells_are_stored(spark, small_dir, scratch):
    ledger.LedgerBatch(spark, scratch, 0).add(arrived(spark, small_dir, F.col("line_no") < 3, F.lit(True)))
    stored = ledger.LedgerBatch(spark, scratch).read("card_lines")
    assert {"routing", "action_no"} < set(stored.columns) and not {"merchant", "place"} & set(stored.columns)
