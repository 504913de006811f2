"""Validation checks and the failing journal, on made-up bad lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerkit.operators.legs import visible
from ledgerkit.plans import card as card_plan
from ledgerkit.plans import lines as lines_plan
from ledgerkit.sinks.tables import write_journal

CELLS = ["invoice_no", "invoice_date", "item_no", "gross_amount", "net_amount_sc", "tax_sc", "vat_rate", "type",
         "service_line2", "project_no", "action_no", "cost_centre", "name", "travel_date", "routing"]
HEADER = ["Invoice No", "Invoice Date", "Item No", "Gross Amount", "Net Amount (SC)", "Tax(SC)", "VAT Rate",
          "Type", "Service line2", "Project No", "Action No", "Cost Centre", "Name", "Travel Date", "Routing"]


def _lines(spark, rows):
    full = [(1, i, *r, *([None] * (len(CELLS) - len(r)))) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(full, ", ".join(["file_id bigint", "line_no bigint"] + [f"{c} string" for c in CELLS]))


def _files(spark):
    return spark.createDataFrame(
        [(1, "card", "a.csv", 1, dt.datetime(2024, 3, 1), HEADER)],
        "file_id bigint, feed string, file_name string, upload_seq bigint, uploaded_at timestamp, header array<string>",
    )


# Made-up lines: dates and supplied accounts, good and bad.
ROWS = [
    ("A", "31.02.2024", "1", "1,00", "1,00", "0,00", "0", None, None, None, "abc"),
    ("A", "2024-03-05", "2", "1,00", "1,00", "0,00", "0", None, None, None, "6300.0"),
    ("A", "nan", "3", "1,00", "1,00", "0,00", "0", None, None, None, "6300.5"),
    ("A", "5.3.2024", "4", "1,00", "1,00", "0,00", "0", None, None, None, "NA"),
    ("A", None, "5", "1,00", "1,00", "0,00", "0", None, None, None, "+4711"),
]


def test_date_and_account_checks(spark):
    lines = _lines(spark, ROWS)
    dates = {(r.line_no, r.invoice_date) for r in lines_plan.card_date_check(lines).collect()}
    accounts = {(r.line_no, r.action_no) for r in lines_plan.card_account_check(lines).collect()}
    assert dates == {(1, "31.02.2024"), (2, "2024-03-05")}
    assert accounts == {(1, "abc"), (3, "6300.5")}
    review = {(r.line_no, r.supplied) for r in lines_plan.supplied_account_review(lines).collect()}
    assert review == {(2, 6300), (5, 4711)}


def test_failing_journal_writes_nothing(spark, scratch):
    journal = visible(card_plan.card_journal(card_plan.load_card(_lines(spark, ROWS), _files(spark))))
    target = os.path.join(scratch, "journal")
    with pytest.raises(Exception):
        write_journal(journal, target)
    # Committed output lives outside the commit protocol's _temporary area.
    committed = [
        f for root, _, fs in os.walk(target) if "_temporary" not in root
        for f in fs if f.endswith(".parquet") or f == "_SUCCESS"
    ]
    assert committed == []


def test_good_lines_write_with_counts(spark, scratch):
    good = [r[:1] + ("5.3.2024",) + r[2:10] + ("6300",) for r in ROWS]
    journal = visible(card_plan.card_journal(card_plan.load_card(_lines(spark, good), _files(spark))))
    counts = write_journal(journal, os.path.join(scratch, "ok"))
    assert counts == {"payable_entries": 1, "tax_entries": 1, "detail_entries": 5, "total_entries": 7}
