"""Header reports and feed scans agree with a plain Python reading of the tables."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerkit import jobs
from ledgerkit.sources.headers import (
    CARD_HEADER_RENAMES,
    LINE_COLUMNS,
    REQUIRED_HEADERS,
    TRANSLATION_MAPS,
)


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _records(content):
    text = bytes(content).decode("iso8859_15")
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]


def _all_headers(base, feeds):
    out = []
    for r in _table(base, "feed_files"):
        if r["feed"] in feeds:
            out.append((r["file_id"], r["feed"], r["upload_seq"], list(r["header"])))
    for r in _table(base, "feed_text"):
        if r["feed"] in feeds:
            out.append((r["file_id"], r["feed"], r["upload_seq"], _records(r["content"])[0]))
    return out


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_required_column_check(spark, base):
    expected = set()
    for file_id, feed, _, header in _all_headers(base, REQUIRED_HEADERS):
        missing = sorted(h for h in REQUIRED_HEADERS[feed] if h not in header)
        expected.add((file_id, feed, tuple(missing), not missing))
    got = {(r.file_id, r.feed, tuple(r.missing), r.complete) for r in jobs.required_column_check(spark, base).collect()}
    assert got == expected


def test_schema_drift_report(spark, base):
    groups = defaultdict(list)
    for _, feed, seq, header in _all_headers(base, ("card", "hotel_invoice", "hotel_expense", "card_export")):
        groups[(feed, tuple(header))].append(seq)
    expected = {(f, h, len(s), min(s), max(s)) for (f, h), s in groups.items()}
    got = {(r.feed, tuple(r.header), r.file_count, r.first_upload_seq, r.last_upload_seq)
           for r in jobs.schema_drift_report(spark, base).collect()}
    assert got == expected


def test_card_header_rename(spark, base):
    expected = set()
    for file_id, _, _, header in _all_headers(base, ("card",)):
        for pos, raw in enumerate(header):
            name = raw
            for old, new in CARD_HEADER_RENAMES:
                name = name.replace(old, new)
            expected.add((file_id, pos, raw, name))
    got = {tuple(r) for r in jobs.card_header_rename(spark, base).collect()}
    assert got == expected


def test_translate_headers(spark, base):
    expected = set()
    for file_id, feed, _, header in _all_headers(base, ("hotel_invoice", "hotel_expense", "card_export")):
        mapping = TRANSLATION_MAPS[feed]
        for pos, raw in enumerate(header):
            english = f"Unnamed: {pos}" if raw == "" else mapping.get(raw, raw)
            expected.add((file_id, pos, raw, english))
    got = Counter(tuple(r) for r in jobs.translate_headers(spark, base).collect())
    assert set(got) == expected
    assert all(n == 1 for n in got.values())


@pytest.mark.parametrize("feed", ["card", "hotel_invoice", "hotel_expense"])
def test_feed_scans(spark, base, feed):
    columns = LINE_COLUMNS[feed]
    expected = set()
    for r in _table(base, "feed_text"):
        if r["feed"] != feed:
            continue
        records = _records(r["content"])
        header = records[0]
        for n, rec in enumerate(records[1:], start=1):
            row = []
            for col in columns.values():
                raw = next(h for h, c in columns.items() if c == col)
                i = header.index(raw) if raw in header else None
                value = rec[i] if i is not None and i < len(rec) else None
                row.append(value if value != "" else None)
            expected.add((r["file_id"], n, *row))
    scan = {"card": jobs.card_feed_scan, "hotel_invoice": jobs.hotel_invoice_feed_scan,
            "hotel_expense": jobs.hotel_expense_feed_scan}[feed]
    got = [tuple(r) for r in scan(spark, base).collect()]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected
