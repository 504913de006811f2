"""A hand-checked card statement booked end to end, and split across files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerkit.operators.legs import visible
from ledgerkit.plans import card as card_plan

# Made-up card statement lines for the test: (line_no, cells...).
COLUMNS = ["invoice_no", "invoice_date", "item_no", "gross_amount", "net_amount_sc", "tax_sc",
           "vat_rate", "type", "service_line2", "project_no", "action_no", "cost_centre", "name",
           "travel_date", "routing"]
ROWS = [
    ("A 100", "05.03.2024", "1", "11,90", "10,00", "1,90", "19", "SO", "Entgelt", None, None, "K10", "Müller", None, None),
    ("A 100", "05.03.2024", "2", "226,00", "100,00", "19,00", "19", "FL", None, "P123456789012650", None, "K10", "Müller", "10.03.2024", "CGN-BER"),
    ("A 100", "05.03.2024", "2", "226,00", "100,00", "7,00", "7", None, None, "P1234567890123100", None, "K10", "Müller", None, "BER-CGN"),
    ("A 100", "05.03.2024", "3", "50,00", "50,00", "0,00", "0", "HO", None, " no ", "6300", "K11", None, None, None),
    ("B 200", None, "1", "5,00", "5,00", None, None, "SO", None, "X650", None, "K12", "Roth", None, None),
    ("B 200", "06.03.2024", "2", "1.070,00", "1.000,00", "70,00", "7", "SO", "SE Bahn", "NO", None, "K12", "Roth", "12.03.2024", None),
    ("B 200", "06.03.2024", "3", "21,40", "20,00", "1,40", "7", "DO", None, "NO", None, "K12", "Roth", "13.03.2024", None),
]
HEADER = ["Invoice No", "Invoice Date", "Item No", "Gross Amount", "Net Amount (SC)", "Tax(SC)",
          "VAT Rate", "Type", "Service line2", "Project No", "Action No", "Cost Centre", "Name",
          "Travel Date", "Routing"]

D = Decimal
EXPECTED = {
    (1300, None, None, None, "A100", dt.date(2024, 3, 5), D("-287.9000"), "A100 05.03.2024", None, "AP"),
    (1300, None, None, None, "B200", dt.date(2024, 3, 6), D("-26.4000"), "B200 06.03.2024", None, "AP"),
    (1910, None, None, None, "A100", dt.date(2024, 3, 5), D("27.9000"), "A100 05.03.2024", None, "GL"),
    (1910, None, None, None, "B200", dt.date(2024, 3, 6), D("71.4000"), "B200 06.03.2024", None, "GL"),
    (4301, "K10", None, None, "A100", dt.date(2024, 3, 5), D("10.0000"), "A100 POS1 Müller", "SP", "GL"),
    (4300, "K10", "P12345678901-02650", 100, "A100", dt.date(2024, 3, 5), D("100.0000"),
     "A100 POS2 Müller 10.03.2024 CGN-BER", "SP", "GL"),
    (4301, "K10", "P1234567890123-100", 100, "A100", dt.date(2024, 3, 5), D("100.0000"),
     "A100 POS2 Müller  BER-CGN", "PL", "GL"),
    (6300, "K11", "", None, "A100", dt.date(2024, 3, 5), D("50.0000"), "A100 POS3", "ZE", "GL"),
    (4300, "K12", "X650", 100, "B200", None, D("5.0000"), "B200 POS1 Roth", "ZE", "GL"),
    (4301, "K12", "", 101, "B200", dt.date(2024, 3, 6), None, "B200 POS2 Roth 12.03.2024", "PL", "GL"),
    (4301, "K12", "", 101, "B200", dt.date(2024, 3, 6), D("20.0000"), "B200 POS3 Roth 13.03.2024", "PL", "GL"),
}


def _frames(spark, split_after=None):
    files, lines = [], []
    for i, row in enumerate(ROWS, start=1):
        file_id = 1 if split_after is None or i <= split_after else 2
        line_no = i if file_id == 1 else i - split_after
        lines.append((file_id, line_no, *row))
    files.append((1, "card", "a.csv", 10, dt.datetime(2024, 3, 7), HEADER))
    if split_after is not None:
        files.append((2, "card", "b.csv", 11, dt.datetime(2024, 3, 8), HEADER))
    lines_df = spark.createDataFrame(lines, ["file_id", "line_no", *COLUMNS])
    files_df = spark.createDataFrame(
        files, "file_id bigint, feed string, file_name string, upload_seq bigint, uploaded_at timestamp, header array<string>"
    )
    return lines_df, files_df


def _booked(spark, **kw):
    lines, files = _frames(spark, **kw)
    journal = visible(card_plan.card_journal(card_plan.load_card(lines, files, chunk_lines=2)))
    out = set()
    for r in journal.collect():
        assert r.cur_amount == r.amount and r.supid == 41297
        out.add((r.account_code, r.cost_centre, r.project_no, r.activity_code, r.invoice_no,
                 r.invoice_date, r.amount, r.description, r.tax_code, r.posting_type))
    return out, journal.count()


def test_card_statement_books_as_checked(spark):
    booked, n = _booked(spark)
    assert n == 11
    assert booked == EXPECTED


def test_split_into_two_files_gives_same_journal(spark):
    booked, n = _booked(spark, split_after=4)
    assert n == 11
    assert booked == EXPECTED


def test_repeated_delivery_counts_once(spark):
    lines, files = _frames(spark)
    doubled = lines.unionByName(lines)
    journal = visible(card_plan.card_journal(card_plan.load_card(doubled, files)))
    assert journal.count() == 11


def test_invalid_date_fails_the_job(spark):
    lines, files = _frames(spark)
    bad = lines.withColumn("invoice_date", lines.invoice_date.substr(1, 0)).limit(0).unionByName(
        spark.createDataFrame([(1, 99, "C 1", "31.02.2024", "1", "1,00", "1,00", "0,00", "0", None,
                                None, None, None, "K1", None, None, None)], lines.schema)
    ).unionByName(lines)
    journal = visible(card_plan.card_journal(card_plan.load_card(bad, files)))
    import pytest

    with pytest.raises(Exception, match="invalid invoice date"):
        journal.collect()
