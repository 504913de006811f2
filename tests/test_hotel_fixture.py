"""Hand-checked hotel invoices and expense receipts booked end to end."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

from ledgerkit.operators.legs import visible
from ledgerkit.plans import hotel
from ledgerkit.sources.headers import LINE_COLUMNS

# Made-up uploads for the test.
INVOICES = """\
Rechnungsnummer;Rechnungsdatum;Positionsnummer;Name;Leistungsbeschreibung1;Kostenstelle;Projektnummer;Netto(AbrW);MwSt(AbrW);Brutto(AW);MwSt-Satz(%)
H1;10.04.2024;1;Weber;Übernachtung;K20;P123456789012650;100,00;7,00;107,00;7,00
H1;10.04.2024;2;Weber;Frühstück 20 €;K20;NO;20,00;3,80;23,80;19,00
H2;31.02.2024;1;;Storno;K21;;-50,00;;-50,00;
"""
EXPENSES = """\
Rechnungsnummer;Beleg;Zahlbelege;Leistungscode;Belegdatum;Positionsnummer;Name;Leistungsbeschreibung1;Kostenstelle;Netto(AbrW);MwSt(AbrW);Brutto(AW);Netto(VerkW);MwSt(VerkW);Brutto(VW);MwSt-Satz(%)
E1;B1;Z1;HTL;02.05.2024;1;;Zimmer;K30;1.000,00;70,00;1.070,00;999,00;69,93;1.068,93;7,00
E1;B2;Z2;PRK;03.05.2024;2;Koch;Parken;K30;;;;10,00;1,90;11,90;19,00
"""
D = Decimal


def _booked(spark, feed, text):
    header, *rows = csv.reader(text.splitlines(), delimiter=";")
    names = LINE_COLUMNS[feed]
    cells = [dict(zip(map(names.get, header), (x or None for x in row)), file_id=1, line_no=n) for n, row in enumerate(rows, 1)]
    schema = "file_id long, line_no long, " + ", ".join(f"{c} string" for c in dict.fromkeys(names.values()))
    files = spark.createDataFrame([(1, feed, 1, header)], "file_id long, feed string, upload_seq long, header array<string>")
    journal = visible(hotel.hotel_journal(hotel.load_hotel(spark.createDataFrame(cells, schema), files, feed)))
    day = "receipt_date" if feed == "hotel_expense" else "invoice_date"
    columns = ["account_code", "cost_centre", "project_no", "activity_code", "invoice_no", day, "amount", "description", "tax_code", "posting_type"]
    rows = journal.collect()
    assert all(r.cur_amount == r.amount and r.supid == 41253 for r in rows)
    return sorted((tuple(r[c] for c in columns) for r in rows), key=str)


def test_hotel_invoices(spark):
    day = dt.date(2024, 4, 10)
    assert _booked(spark, "hotel_invoice", INVOICES) == sorted([
        (1300, None, None, None, "H1", day, D("-130.80"), "H1 Total", None, "AP"),
        (1300, None, None, None, "H2", None, D("50.00"), "H2 Total", None, "AP"),
        (1910, None, None, None, "H1", day, D("10.80"), "H1 Tax liability ", None, "GL"),
        (1910, None, None, None, "H2", None, D("0.00"), "H2 Tax liability ", None, "GL"),
        (4301, "K20", "P12345678901-02650", 110, "H1", day, D("100.00"), "H1 POS 1 Weber Übernachtung", "PL", "GL"),
        (4300, "K20", "", 110, "H1", day, D("20.00"), "H1 POS 2 Weber Frühstück 20 €", "SP", "GL"),
        (6300, "K21", "", 110, "H2", None, D("-50.00"), "H2 POS 1 nan Storno", "ZE", "GL"),
    ], key=str)


def test_hotel_expenses(spark):
    first, second = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    whole = "B1 Z1 HTL POS 1 Koch Zimmer"  # the first value of each part
    assert _booked(spark, "hotel_expense", EXPENSES) == sorted([
        (1300, None, None, None, "B1 Z1 HTL", first, D("-1081.90"), whole, None, "AP"),
        (1910, None, None, None, "B1 Z1 HTL", first, D("71.90"), whole, None, "GL"),
        (6300, "K30", "", 110, "B1 Z1 HTL", first, D("1000.00"), "B1 Z1 HTL POS 1 nan Zimmer", "PL", "GL"),
        (6300, "K30", "", 110, "B2 Z2 PRK", second, D("10.00"), "B2 Z2 PRK POS 2 Koch Parken", "SP", "GL"),
    ], key=str)
