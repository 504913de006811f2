"""Released and held ledger entries: reasons recomputed invoice by invoice, and the laws they follow."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerkit import jobs
from ledgerkit.functions.cells import NULL_TOKENS
from ledgerkit.sources.tables import read_table

AMOUNTS = {"card": ("gross_amount", "tax_sc", "net_amount_sc")}
HOTEL_AMOUNTS = ("gross_bc", "vat_bc", "net_bc")


def line_faults(feed, line):
    cell = lambda name: None if line[name] in NULL_TOKENS else line[name]
    dots = "" if feed == "hotel_expense" else "."
    for name in AMOUNTS.get(feed, HOTEL_AMOUNTS):
        text = cell(name)
        if text is not None and not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text.replace(".", dots).replace(",", ".")):
            yield "amount"
    if feed == "card":
        if cell("invoice_date") is not None and not re.fullmatch(r"\d{1,2}\.\d{1,2}\.\d{4}", line["invoice_date"]):
            yield "date"
        if cell("action_no") is not None and not re.fullmatch(r"[+-]?\d+(\.0*)?", line["action_no"]):
            yield "account"


def expected_holds(spark, base, entries):
    holds, sums = defaultdict(set), Counter()
    for row in entries:
        sums[row.feed, row.invoice_number] += row.amount or 0
    for feed in jobs.FEEDS:
        for line in read_table(spark, base, f"{feed}_lines").collect():
            number = line["invoice_no" if feed == "card" else "invoice_number"]
            holds[feed, None if number in NULL_TOKENS else number].update(line_faults(feed, line))
    return {key: sorted(found | ({"balance"} if sums[key] else set())) for key, found in holds.items()}


def assert_release(spark, base):
    entries = jobs.ledger_release(spark, base).collect()
    wanted = expected_holds(spark, base, entries)
    for row in entries:
        if row.invoice_number is None:
            assert "no_invoice" in row.holds and "balance" not in row.holds and row.holds == sorted(set(row.holds))
        else:
            assert row.holds == wanted[row.feed, row.invoice_number], row
    return entries


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_is_the_ledger_with_reasons(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_release(spark, base)
    released = jobs.ledger_release(spark, base).drop("invoice_number", "holds")
    assert Counter(oracle.rows_of_spark(released)) == Counter(oracle.rows_of_spark(jobs.ledger_union(spark, base)))


def test_bad_cells_hold_back_their_invoices_only(spark, small_dir, scratch):
    """Made-up faults: some card lines get a date or an account that stops the card journal."""
    for name in ("feed_files", "hotel_invoice_lines", "hotel_expense_lines"):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    nth = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(60))
    read_table(spark, small_dir, "card_lines").withColumns({
        "invoice_date": F.when(nth == 0, "2024-05-01").otherwise(F.col("invoice_date")),
        "action_no": F.when(nth == 1, "63OO").otherwise(F.col("action_no")),
        "invoice_no": F.when(nth < 3, F.when(nth > 0, F.col("invoice_no"))).otherwise(F.col("invoice_no")),
    }).write.parquet(f"{scratch}/card_lines.parquet")
    entries = assert_release(spark, scratch)
    reasons = {tuple(row.holds) for row in entries if row.feed == "card"}
    assert ("date", "no_invoice") in reasons and any("account" in r for r in reasons)
    sums = Counter()
    for row in entries:
        if not row.holds:
            sums[row.feed, row.invoice_number] += row.amount or Decimal(0)
    assert sums and not any(sums.values())


def test_release_reads_stored_entries(spark, small_dir, monkeypatch):
    """An invoice's reasons come from all its entries, which are booked once for that."""
    seen = []
    with_holds = jobs.release.with_holds
    monkeypatch.setattr(jobs.release, "with_holds", lambda entries: seen.append(entries.inputFiles()) or with_holds(entries))
    jobs.ledger_release(spark, small_dir)
    assert len(seen) == 3 and all("-entries-" in file for files in seen for file in files)
