"""Sales-currency amounts stand in only if one file lists both headers of the pair."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerkit.plans import hotel, lines

BILLING, SALES = "Netto(AbrW)", "Netto(VerkW)"


@pytest.mark.parametrize("headers, net", [
    ([[BILLING], [SALES]], None),
    ([[BILLING], [BILLING, SALES]], Decimal(7)),
])
def test_pair_within_one_file(spark, headers, net):
    files = spark.createDataFrame(
        [(i, "hotel_expense", i, h) for i, h in enumerate(headers)],
        "file_id long, feed string, upload_seq long, header array<string>")
    cells = ", ".join(f"{c} string" for c in hotel.EXPENSE_CELLS)
    line = {"file_id": 0, "line_no": 1, "net_sc": "7", "invoice_number": "E1"}
    expenses = spark.createDataFrame([line], f"file_id long, line_no long, {cells}")
    assert lines.expense_currency_fallback(expenses, files).first()["net_bc"] == net
    for scope in ((), ("upload_seq",)):
        feed = hotel.load_hotel(expenses, files, "hotel_expense", scope=scope, check_required=False)
        found = hotel.with_amounts(feed).first()["net_bc"]
        assert found == (None if scope else net)  # the line's own file never lists both
