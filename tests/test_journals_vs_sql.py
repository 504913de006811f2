"""The three journals and their legs equal the reference SQL, row for row."""

from __future__ import annotations

import pytest

import oracle
from ledgerkit import jobs
from ledgerkit.plans import card_sql, hotel_sql

CASES = [
    ("card_payables", card_sql.CARD_PAYABLES_SQL),
    ("card_tax", card_sql.CARD_TAX_SQL),
    ("card_details", card_sql.CARD_DETAILS_SQL),
    ("card_journal", card_sql.CARD_JOURNAL_SQL),
    ("hotel_invoice_payables", hotel_sql.HOTEL_INVOICE_PAYABLES_SQL),
    ("hotel_invoice_tax", hotel_sql.HOTEL_INVOICE_TAX_SQL),
    ("hotel_invoice_details", hotel_sql.HOTEL_INVOICE_DETAILS_SQL),
    ("hotel_invoice_journal", hotel_sql.HOTEL_INVOICE_JOURNAL_SQL),
    ("hotel_expense_payables", hotel_sql.HOTEL_EXPENSE_PAYABLES_SQL),
    ("hotel_expense_tax", hotel_sql.HOTEL_EXPENSE_TAX_SQL),
    ("hotel_expense_details", hotel_sql.HOTEL_EXPENSE_DETAILS_SQL),
    ("hotel_expense_journal", hotel_sql.HOTEL_EXPENSE_JOURNAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, name, sql):
    base = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, base)
    oracle.assert_same(df, oracle.duck(base), sql)
