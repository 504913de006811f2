"""Reference SQL (DuckDB dialect) for the audit reports."""

from .review_sql import _clean, _comma, _date, _grouped

VAT_CONSISTENCY_CHECK_SQL = f"""
WITH l AS ({_clean('card_lines')}),
c AS (
  SELECT file_id, line_no, invoice_no, {_comma('net_amount_sc')}::DECIMAL(28,4) AS net_amount,
    {_comma('vat_rate')} AS vat_rate, {_comma('tax_sc')}::DECIMAL(28,4) AS tax,
    round_even({_comma('net_amount_sc')} * {_comma('vat_rate')} / 100, 2)::DECIMAL(28,4) AS expected_tax
  FROM l
)
SELECT *, (tax - expected_tax)::DECIMAL(28,4) AS difference FROM c
WHERE abs(tax - expected_tax) > 0.01
"""

FOREIGN_CURRENCY_RECEIPTS_SQL = f"""
WITH l AS ({_clean('hotel_expense_lines')}),
c AS (
  SELECT file_id, line_no, invoice_number, receipt,
    {_grouped('net_bc')}::DECIMAL(28,4) AS net_bc, {_grouped('net_sc')}::DECIMAL(28,4) AS net_sc,
    {_grouped('gross_bc')}::DECIMAL(28,4) AS gross_bc, {_grouped('gross_sc')}::DECIMAL(28,4) AS gross_sc
  FROM l
)
SELECT * FROM c WHERE coalesce(net_bc <> net_sc OR gross_bc <> gross_sc, false)
"""

STALE_INVOICE_DATES_SQL = f"""
WITH l AS ({_clean('card_lines')}),
f AS (SELECT file_id, CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_day FROM feed_files WHERE feed = 'card'),
d AS (
  SELECT file_id, line_no, invoice_no, {_date('invoice_date')} AS invoice_date, upload_day
  FROM l JOIN f USING (file_id)
)
SELECT *, datediff('day', invoice_date, upload_day)::INTEGER AS age_days FROM d
WHERE datediff('day', invoice_date, upload_day) > 90 OR datediff('day', invoice_date, upload_day) < 0
"""
