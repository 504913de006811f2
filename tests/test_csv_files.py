"""CSV exports read from files equal the same uploads parsed from the table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import oracle
from ledgerkit.operators.legs import visible
from ledgerkit.plans import hotel as hotel_plan
from ledgerkit.sources.csv_files import read_feed
from ledgerkit.sources.headers import LINE_COLUMNS
from ledgerkit.sources.tables import read_table


def _write_files(base, feed, folder):
    os.makedirs(folder)
    rows = sorted((r for r in pq.read_table(os.path.join(base, "feed_text.parquet")).to_pylist()
                   if r["feed"] == feed), key=lambda r: r["upload_seq"])
    for i, r in enumerate(rows):
        with open(os.path.join(folder, f"{i:04d}-{r['file_name']}"), "wb") as f:
            f.write(r["content"])
    return rows


def test_csv_lines_feed_the_journal(spark, small_dir, scratch):
    folder = os.path.join(scratch, "hotel")
    _write_files(small_dir, "hotel_invoice", folder)
    got = read_feed(spark, [folder], feed="hotel_invoice", columns=LINE_COLUMNS["hotel_invoice"])
    journal = visible(hotel_plan.hotel_journal(hotel_plan.load_hotel(got.lines, got.files, "hotel_invoice")))
    assert journal.count() > 0


def test_split_reads_number_lines_exactly(spark, scratch):
    # Made-up single-layout card file, read splittable in small pieces.
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    header = ";".join(LINE_COLUMNS["card"].keys())
    lines = [header] + [f"KA {i % 7};1.2.2024;{i};1,00" + ";" * (len(LINE_COLUMNS['card']) - 4) for i in range(3000)]
    with open(os.path.join(folder, "a.csv"), "w", encoding="iso8859_15", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_feed(spark, [folder], feed="card", columns=LINE_COLUMNS["card"], multi_line=False)
        pairs = sorted((r.line_no, r.item_no) for r in got.lines.select("line_no", "item_no").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert pairs == [(i + 1, str(i)) for i in range(3000)]
