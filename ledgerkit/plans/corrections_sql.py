"""Reference SQL (DuckDB dialect) for audit trail, unreadable amounts and repeated uploads."""

from __future__ import annotations

from .card_sql import clean_lines_sql
from .review_sql import _CARD_ORDERED, _card_project, _comma, _derived, _grouped, _has, _hotel_account, _whole


def _lost(cell: str) -> str:
    return f"CASE WHEN {_comma(cell)} IS NULL THEN {_grouped(cell)} END"


UNBOOKED_AMOUNTS_SQL = f"""
WITH {_CARD_ORDERED},
h AS ({clean_lines_sql('hotel_invoice_lines', 'hotel_invoice')}),
cells AS (
  SELECT 'card' AS feed, invoice_no AS invoice_number, CASE WHEN rn = 1 THEN gross_amount END AS gross, tax_sc AS tax, net_amount_sc AS net FROM ranked
  UNION ALL SELECT 'hotel_invoice', invoice_number, gross_bc, vat_bc, net_bc FROM h),
lost AS (
  SELECT feed, invoice_number, CASE WHEN invoice_number IS NOT NULL THEN {_lost('gross')} END AS gross,
    CASE WHEN invoice_number IS NOT NULL THEN {_lost('tax')} END AS tax, {_lost('net')} AS net FROM cells)
SELECT feed, invoice_number, count(gross) + count(tax) + count(net) AS lost_cells, coalesce(-sum(gross), 0)::DECIMAL(28,4) AS payable,
  coalesce(sum(tax), 0)::DECIMAL(28,4) AS tax, coalesce(sum(net), 0)::DECIMAL(28,4) AS expense
FROM lost GROUP BY feed, invoice_number HAVING count(gross) + count(tax) + count(net) > 0
"""


def _hotel_trail(feed: str) -> str:
    """Lines of a hotel feed with the amounts that its journal reads."""
    amount = lambda bc, sc, *headers: (
        _comma(bc) if feed == "hotel_invoice"
        else f"coalesce({_grouped(bc)}, CASE WHEN {_has(feed, *headers)} THEN {_grouped(sc)} END)")
    return f"""
  SELECT '{feed}' AS feed, file_id, line_no, invoice_number,
    {_hotel_account(feed)} AS account_code,
    {amount('net_bc', 'net_sc', 'Netto(AbrW)', 'Netto(VerkW)')} AS net,
    {amount('vat_bc', 'vat_sc', 'MwSt(AbrW)', 'MwSt(VerkW)')} AS tax,
    {amount('gross_bc', 'gross_sc', 'Brutto(AW)', 'Brutto(VW)')} AS gross, true AS counted
  FROM ({clean_lines_sql(feed + '_lines', feed)})"""


POSTING_AUDIT_TRAIL_SQL = f"""
WITH {_CARD_ORDERED},
lines AS (
  SELECT 'card' AS feed, file_id, line_no, invoice_no AS invoice_number,
    coalesce({_whole('action_no')}, {_derived(f"coalesce({_card_project('project_no')}, '')")}) AS account_code,
    {_comma('net_amount_sc')} AS net, {_comma('tax_sc')} AS tax, {_comma('gross_amount')} AS gross, rn = 1 AS counted
  FROM ranked
  UNION ALL {_hotel_trail('hotel_invoice')}
  UNION ALL {_hotel_trail('hotel_expense')})
SELECT feed, file_id, line_no, 'detail' AS entry, invoice_number, account_code, net::DECIMAL(28,4) AS amount FROM lines
UNION ALL SELECT feed, file_id, line_no, 'tax', invoice_number, 1910, tax FROM lines WHERE invoice_number IS NOT NULL
UNION ALL SELECT feed, file_id, line_no, 'payable', invoice_number, 1300, -gross FROM lines WHERE invoice_number IS NOT NULL AND counted
"""
