"""Uploaded semicolon files parse exactly and line up by header name."""

from __future__ import annotations

import datetime as dt
import os
from ledgerkit import jobs

# Made-up hotel invoice exports for the test. The second file reorders the
# columns, lacks Projektnummer, and holds a quoted ';', doubled quotes, a
# quoted line break, a blank line, a short last row and the euro sign.
FILE_A = (
    "Rechnungsnummer;Rechnungsdatum;Name;Projektnummer;Netto(AbrW)\r\n"
    "0001;05.03.2024;Weber;P1;100,00\r\n"
    "\r\n"
    "0001;05.03.2024;;NO;20,00\r\n"
)
FILE_B = (
    "Netto(AbrW);Name;Rechnungsnummer;Unbekannt\n"
    '"1.070,00";"Koch; ""Chef""";0002;x\n'
    '5,00;"Zeile\neins 20 €";0002;y\n'
    "7,00\n"
)
COLUMNS = {"Rechnungsnummer": "invoice_number", "Rechnungsdatum": "invoice_date", "Name": "name",
           "Projektnummer": "project_number", "Netto(AbrW)": "net_bc"}


def _uploads(spark):
    rows = [
        (1, "hotel_invoice", "a.csv", 1, FILE_A.encode("iso8859_15")),
        (2, "hotel_invoice", "b.csv", 2, FILE_B.encode("iso8859_15")),
    ]
    return spark.createDataFrame(rows, "file_id bigint, feed string, file_name string, upload_seq bigint, content binary")


def test_cleaner_takes_every_german_layout(spark, scratch):
    # Made-up exports: a column named like one of the cleaner's own, one empty in a single layout, and one empty in all.
    files = [
        (1, "hotel_invoice", "Rechnungsnummer;Name;Leer\r\n1;Weber;\r\n"),
        (2, "hotel_expense", "Beleg;Rechnungsnummer;Feed;Name\r\nB1;2;f;\r\n"),
        (3, "card_export", "Rechnungsnummer;Leer;A.I.D.A Nummer\r\n3;;7\r\n"),
        (4, "card", "Invoice No\r\n4\r\n"),
    ]
    rows = [(i, feed, "x.csv", i, text.encode("iso8859_15")) for i, feed, text in files]
    schema = "file_id bigint, feed string, file_name string, upload_seq bigint, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/feed_text.parquet")
    for job in (jobs.clean_feed, jobs.cleaned_feed_export):
        got = {r["file_id"]: {k: v for k, v in r.asDict().items() if v is not None} for r in job(spark, scratch).collect()}
        assert got == {
            1: {"feed": "hotel_invoice", "file_id": 1, "record_no": 1, "Invoice Number": "1", "Name": "Weber"},
            2: {"feed": "hotel_expense", "file_id": 2, "record_no": 1, "Invoice Number": "2", "Receipt": "B1", "Feed (2)": "f"},
            3: {"feed": "card_export", "file_id": 3, "record_no": 1, "Invoice Number": "3", "A.I.D.A Number": "7"},
        }
        assert "Leer" not in job(spark, scratch).columns
