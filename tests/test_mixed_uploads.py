"""Uploads booked by what their headers say."""

from __future__ import annotations

import pytest

import oracle
from ledgerkit import jobs
from ledgerkit.sources.headers import CARD_EXPORT_COLUMNS, CARD_EXPORT_REQUIRED

SCHEMA = "file_id bigint, feed string, file_name string, upload_seq bigint, content binary"


def write_uploads(spark, folder, *texts):
    rows = [(i, "card_export", "x.csv", i, text.encode("iso8859_15")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/feed_text.parquet")


def test_card_exports_are_booked_as_card_lines(spark, scratch):
    # Made-up exports: the second lacks the routing and changes the order of columns.
    write_uploads(spark, scratch,
                  "Rechnungsnummer;Rechnungsdatum;Dokumentennummer;Brutto(AW);Netto(AbrW);MwSt(AbrW);MwSt-Satz(%);Leistungsart;Routing;Sonst\r\n"
                  "KA 1;1.2.2024;7;119,00;100,00;19,00;19;FL;FRA-LHR;x\r\nKA 1;1.2.2024;7;119,00;100,00;19,00;19;FL;FRA-LHR;x\r\n",
                  "Rechnungsdatum;Rechnungsnummer;Dokumentennummer;MwSt(AbrW);Netto(AbrW);Brutto(AW);Aktionsnummer\r\n2.2.2024;KA 2;1;0;5,5;5,5;6300\r\n")
    rows = {(r.invoice_no, r.posting_type, r.account_code, r.activity_code, float(r.amount)) for r in jobs.card_export_journal(spark, scratch).collect()}
    assert rows == {("KA1", "AP", 1300, None, -119.0), ("KA1", "GL", 1910, None, 38.0), ("KA1", "GL", 4301, 100, 100.0),
                    ("KA2", "AP", 1300, None, -5.5), ("KA2", "GL", 1910, None, 0.0), ("KA2", "GL", 6300, 100, 5.5)}


def test_card_exports_need_their_headers_and_valid_dates(spark, scratch):
    write_uploads(spark, f"{scratch}/a", "Rechnungsnummer;Rechnungsdatum\r\nKA 1;1.2.2024\r\n")
    with pytest.raises(ValueError, match="lack required columns"):
        jobs.card_export_journal(spark, f"{scratch}/a")
    write_uploads(spark, f"{scratch}/b", ";".join(CARD_EXPORT_REQUIRED) + "\r\nKA 1;31.2.2024;1;1;1;1\r\n")
    with pytest.raises(Exception, match="invalid invoice date"):
        jobs.card_export_journal(spark, f"{scratch}/b").count()
    assert set(CARD_EXPORT_REQUIRED) < set(CARD_EXPORT_COLUMNS)


def test_mixed_folder_equals_the_single_jobs(spark, small_dir):
    ledger = jobs.mixed_uploads_to_ledger(spark, small_dir)
    jobs_of = {"card": jobs.card_files_to_journal, "card_export": jobs.card_export_journal,
               "hotel_invoice": jobs.hotel_invoice_files_to_journal, "hotel_expense": jobs.hotel_expense_files_to_journal}
    for feed, job in jobs_of.items():
        got = sorted(oracle.rows_of_spark(ledger.where(ledger.feed == feed).drop("feed")), key=repr)
        assert got == sorted(oracle.rows_of_spark(job(spark, small_dir)), key=repr)


def test_unknown_and_empty_files_are_set_aside(spark, scratch):
    write_uploads(spark, scratch, "A;B\r\n1;2\r\n", "")
    assert jobs.mixed_uploads_to_ledger(spark, scratch).count() == 0
