"""Changes from day to day against the ledger booked anew for every upload day."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerkit import jobs
from ledgerkit.plans.review_sql import LEDGER_UNION_SQL
from ledgerkit.sources.tables import read_table


def expected_changes(base):
    """Books the ledger once per upload day in DuckDB and compares neighbouring days as bags."""
    con = oracle.duck(base)
    con.execute("CREATE TABLE every AS SELECT * FROM feed_files")
    days = [d for d, in con.sql("SELECT DISTINCT uploaded_at::DATE FROM every ORDER BY 1").fetchall()]
    before, out = Counter(), Counter()
    for day in days:
        con.execute(f"CREATE OR REPLACE VIEW feed_files AS SELECT * FROM every WHERE uploaded_at::DATE <= '{day}'")
        after = Counter(oracle.rows_of_duck(con, LEDGER_UNION_SQL))
        out.update({(day, "add", *row): n for row, n in (after - before).items()})
        for row, n in (before - after).items():
            negated = [-v if i in (7, 8) and v is not None else v for i, v in enumerate(row)]
            out[(day, "reverse", *negated)] += n
        before = after
    return out


def assert_changes(spark, base):
    got, wanted = Counter(oracle.rows_of_spark(jobs.ledger_daily_changes(spark, base))), expected_changes(base)
    assert not (got - wanted) and not (wanted - got), (list((got - wanted).items())[:4], list((wanted - got).items())[:4])
    return wanted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_booking_every_day_anew(spark, request, folder):
    assert_changes(spark, request.getfixturevalue(folder))


def test_files_in_any_order_and_late_headers(spark, small_dir, scratch):
    """Made-up uploads: shuffled days, few invoices and items, many lines without signal or date, headers that come late."""
    files = read_table(spark, small_dir, "feed_files")
    day = F.pmod(F.xxhash64("file_id"), F.lit(9)).cast("int")
    optional = F.array(*map(F.lit, ("Name", "Positionsnummer", "Netto(VerkW)")))
    late = F.when((day < 4) & (F.col("feed") != "card"), F.array_except("header", optional)).otherwise(F.col("header"))
    files.withColumns({"uploaded_at": F.timestamp_add("DAY", day, F.lit("2024-05-01 10:00:00").cast("timestamp")),
                       "header": late}).write.parquet(f"{scratch}/feed_files.parquet")
    pick = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no"), F.lit(n))
    card = read_table(spark, small_dir, "card_lines").withColumns({
        "invoice_no": F.concat(F.lit("R "), pick(5, 1).cast("string")), "item_no": pick(7, 2).cast("string"),
        "invoice_date": F.when(pick(3, 3) == 0, F.col("invoice_date")),
        "type": F.when((pick(40, 4) == 0) & (F.pmod("file_id", F.lit(2)) == 0), F.col("type")), "service_line2": F.lit(None).cast("string")})
    card.write.parquet(f"{scratch}/card_lines.parquet")
    for feed in ("hotel_invoice", "hotel_expense"):
        lines = read_table(spark, small_dir, f"{feed}_lines").withColumn("invoice_number", pick(6, 5).cast("string"))
        lines.write.parquet(f"{scratch}/{feed}_lines.parquet")
    wanted = assert_changes(spark, scratch)
    assert {feed for _, change, feed, *_ in wanted if change == "reverse"} == set(jobs.FEEDS)
