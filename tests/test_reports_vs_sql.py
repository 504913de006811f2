"""Line views, reports, audits and delivery order equal their reference SQL."""

from __future__ import annotations

import pytest

import oracle
from ledgerkit import jobs
from ledgerkit.plans import audits_sql, card_sql, review_sql

CASES = sorted(
    [(name[: -len("_SQL")].lower(), getattr(review_sql, name)) for name in dir(review_sql)
     if name.endswith("_SQL") and name not in ("NULL_TOKENS_SQL", "WS_SQL", "CARD_JOURNAL_SQL",
                                               "HOTEL_INVOICE_JOURNAL_SQL", "HOTEL_EXPENSE_JOURNAL_SQL")]
    + [(name[: -len("_SQL")].lower(), getattr(audits_sql, name)) for name in dir(audits_sql)
       if name.endswith("_SQL")]
    + [(n, getattr(card_sql, n.upper() + "_SQL"))
       for n in ("card_journal_basic", "journal_order", "journal_head", "journal_tail", "journal_slice")]
)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, sql):
    df = getattr(jobs, name)(spark, small_dir)
    oracle.assert_same(df, oracle.duck(small_dir), sql)


@pytest.mark.parametrize("name", ["journal_order", "card_item_dedup", "payables_report", "coding_review",
                                  "null_token_report", "journal_balance_check"])
def test_odd_tables(spark, odd_dir, name):
    sql = dict(CASES)[name]
    oracle.assert_same(getattr(jobs, name)(spark, odd_dir), oracle.duck(odd_dir), sql)
