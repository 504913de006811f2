"""Reference SQL (DuckDB dialect) for the hotel invoice and hotel expense journals.

Queries run over ``hotel_invoice_lines``, ``hotel_expense_lines`` and
``feed_files`` registered as views. Which optional headers the feed's files
carry is read from ``feed_files.header`` into a one-row ``has`` table.
"""

from .card_sql import WS_SQL, clean_lines_sql

_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
)


def _comma(c: str) -> str:
    return f"TRY_CAST(replace({c}, ',', '.') AS DECIMAL(18,4))"


def _grouped(c: str) -> str:
    return f"TRY_CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(18,4))"


def _has(feed: str) -> str:
    return f"""has AS (
  SELECT
    coalesce(bool_or(list_contains(header, 'Positionsnummer')), false) AS pos,
    coalesce(bool_or(list_contains(header, 'Name')), false) AS nam,
    coalesce(bool_or(list_contains(header, 'Leistungsbeschreibung1')), false) AS svc,
    coalesce(bool_or(list_contains(header, 'Projektnummer')), false) AS prj,
    coalesce(bool_or(list_contains(header, 'Netto(AbrW)') AND list_contains(header, 'Netto(VerkW)')), false) AS net_pair,
    coalesce(bool_or(list_contains(header, 'MwSt(AbrW)') AND list_contains(header, 'MwSt(VerkW)')), false) AS vat_pair,
    coalesce(bool_or(list_contains(header, 'Brutto(AW)') AND list_contains(header, 'Brutto(VW)')), false) AS gross_pair
  FROM feed_files WHERE feed = '{feed}'
)"""


def _text(ref: str, pos: str, name: str, svc: str) -> str:
    return (
        f"coalesce({ref}, 'nan')"
        f" || CASE WHEN has.pos THEN ' POS ' || coalesce({pos}, 'nan') ELSE '' END"
        f" || CASE WHEN has.nam THEN ' ' || coalesce({name}, 'nan') ELSE '' END"
        f" || CASE WHEN has.svc THEN ' ' || coalesce({svc}, 'nan') ELSE '' END"
    )


_DETAIL_CODES = f"""
  CASE WHEN NOT has.prj OR project_number IS NULL THEN 6300
       WHEN ends_with(project_number, '650') THEN 4301
       WHEN regexp_full_match(project_number, '{WS_SQL}*') THEN 6300
       ELSE 4300 END::BIGINT AS account_code,
  cost_center AS cost_centre,
  CASE WHEN NOT has.prj OR project_number IS NULL OR project_number = 'NO' THEN ''
       WHEN length(project_number) = 16 THEN substr(project_number, 1, 12) || '-0' || substr(project_number, 13, 4)
       WHEN length(project_number) = 17 THEN substr(project_number, 1, 14) || '-' || substr(project_number, 15, 3)
       ELSE project_number END AS project_no,
  110::BIGINT AS activity_code"""


HOTEL_INVOICE_CTE = f"""
WITH lines AS ({clean_lines_sql('hotel_invoice_lines', 'hotel_invoice')}),
{_has('hotel_invoice')},
parsed AS (
  SELECT *, {_comma('net_bc')} AS net, {_comma('vat_bc')} AS vat, {_comma('gross_bc')} AS gross,
    {_comma('vat_rate')} AS rate, {_DATE.format(c='invoice_date')} AS d
  FROM lines
),
heads AS (
  SELECT invoice_number, coalesce(sum(gross), 0) AS gross, coalesce(sum(vat), 0) AS vat,
    first(d ORDER BY upload_seq, line_no) FILTER (WHERE d IS NOT NULL) AS d
  FROM parsed WHERE invoice_number IS NOT NULL GROUP BY invoice_number
)
"""

_HEADER_NULLS = (
    "NULL::VARCHAR AS cost_centre, NULL::VARCHAR AS project_no, NULL::BIGINT AS activity_code"
)

HOTEL_INVOICE_PAYABLES_SQL = HOTEL_INVOICE_CTE + f"""
SELECT 1300::BIGINT AS account_code, {_HEADER_NULLS}, invoice_number AS invoice_no, d AS invoice_date,
  (-gross)::DECIMAL(28,4) AS cur_amount, (-gross)::DECIMAL(28,4) AS amount,
  invoice_number || ' Total' AS description, NULL::VARCHAR AS tax_code, 'AP' AS posting_type,
  41253::BIGINT AS supid
FROM heads
"""

HOTEL_INVOICE_TAX_SQL = HOTEL_INVOICE_CTE + f"""
SELECT 1910::BIGINT AS account_code, {_HEADER_NULLS}, invoice_number AS invoice_no, d AS invoice_date,
  vat::DECIMAL(28,4) AS cur_amount, vat::DECIMAL(28,4) AS amount,
  invoice_number || ' Tax liability ' AS description, NULL::VARCHAR AS tax_code, 'GL' AS posting_type,
  41253::BIGINT AS supid
FROM heads
"""

HOTEL_INVOICE_DETAILS_SQL = HOTEL_INVOICE_CTE + f"""
SELECT {_DETAIL_CODES},
  invoice_number AS invoice_no, d AS invoice_date,
  net::DECIMAL(28,4) AS cur_amount, net::DECIMAL(28,4) AS amount,
  {_text('invoice_number', 'position_number', 'name', 'service_description_1')} AS description,
  CASE rate WHEN 19 THEN 'SP' WHEN 7 THEN 'PL' ELSE 'ZE' END AS tax_code,
  'GL' AS posting_type, 41253::BIGINT AS supid
FROM parsed, has
"""

HOTEL_INVOICE_JOURNAL_SQL = (
    "SELECT * FROM (" + HOTEL_INVOICE_PAYABLES_SQL + ") UNION ALL SELECT * FROM ("
    + HOTEL_INVOICE_TAX_SQL + ") UNION ALL SELECT * FROM (" + HOTEL_INVOICE_DETAILS_SQL + ")"
)

HOTEL_EXPENSE_CTE = f"""
WITH lines AS ({clean_lines_sql('hotel_expense_lines', 'hotel_expense')}),
{_has('hotel_expense')},
parsed AS (
  SELECT lines.*,
    coalesce({_grouped('net_bc')}, CASE WHEN has.net_pair THEN {_grouped('net_sc')} END) AS net,
    coalesce({_grouped('vat_bc')}, CASE WHEN has.vat_pair THEN {_grouped('vat_sc')} END) AS vat,
    coalesce({_grouped('gross_bc')}, CASE WHEN has.gross_pair THEN {_grouped('gross_sc')} END) AS gross,
    {_grouped('vat_rate')} AS rate, {_DATE.format(c='receipt_date')} AS d,
    coalesce(receipt, 'nan') || ' ' || coalesce(payment_receipts, 'nan') || ' '
      || coalesce(service_code, 'nan') AS ref
  FROM lines, has
),
heads AS (
  SELECT invoice_number, coalesce(sum(gross), 0) AS gross, coalesce(sum(vat), 0) AS vat,
    first(d ORDER BY upload_seq, line_no) FILTER (WHERE d IS NOT NULL) AS d,
    first(receipt ORDER BY upload_seq, line_no) FILTER (WHERE receipt IS NOT NULL) AS receipt,
    first(payment_receipts ORDER BY upload_seq, line_no) FILTER (WHERE payment_receipts IS NOT NULL) AS payment_receipts,
    first(service_code ORDER BY upload_seq, line_no) FILTER (WHERE service_code IS NOT NULL) AS service_code,
    first(position_number ORDER BY upload_seq, line_no) FILTER (WHERE position_number IS NOT NULL) AS position_number,
    first(name ORDER BY upload_seq, line_no) FILTER (WHERE name IS NOT NULL) AS name,
    first(service_description_1 ORDER BY upload_seq, line_no) FILTER (WHERE service_description_1 IS NOT NULL) AS service_description_1
  FROM parsed WHERE invoice_number IS NOT NULL GROUP BY invoice_number
),
head_refs AS (
  SELECT heads.*,
    coalesce(receipt, 'nan') || ' ' || coalesce(payment_receipts, 'nan') || ' '
      || coalesce(service_code, 'nan') AS ref
  FROM heads
)
"""

HOTEL_EXPENSE_PAYABLES_SQL = HOTEL_EXPENSE_CTE + f"""
SELECT 1300::BIGINT AS account_code, {_HEADER_NULLS}, ref AS invoice_no, d AS receipt_date,
  (-gross)::DECIMAL(28,4) AS cur_amount, (-gross)::DECIMAL(28,4) AS amount,
  {_text('ref', 'position_number', 'name', 'service_description_1')} AS description,
  NULL::VARCHAR AS tax_code, 'AP' AS posting_type, 41253::BIGINT AS supid
FROM head_refs, has
"""

HOTEL_EXPENSE_TAX_SQL = HOTEL_EXPENSE_CTE + f"""
SELECT 1910::BIGINT AS account_code, {_HEADER_NULLS}, ref AS invoice_no, d AS receipt_date,
  vat::DECIMAL(28,4) AS cur_amount, vat::DECIMAL(28,4) AS amount,
  {_text('ref', 'position_number', 'name', 'service_description_1')} AS description,
  NULL::VARCHAR AS tax_code, 'GL' AS posting_type, 41253::BIGINT AS supid
FROM head_refs, has
"""

HOTEL_EXPENSE_DETAILS_SQL = HOTEL_EXPENSE_CTE + f"""
SELECT {_DETAIL_CODES},
  ref AS invoice_no, d AS receipt_date,
  net::DECIMAL(28,4) AS cur_amount, net::DECIMAL(28,4) AS amount,
  {_text('ref', 'position_number', 'name', 'service_description_1')} AS description,
  CASE rate WHEN 19 THEN 'SP' WHEN 7 THEN 'PL' ELSE 'ZE' END AS tax_code,
  'GL' AS posting_type, 41253::BIGINT AS supid
FROM parsed, has
"""

HOTEL_EXPENSE_JOURNAL_SQL = (
    "SELECT * FROM (" + HOTEL_EXPENSE_PAYABLES_SQL + ") UNION ALL SELECT * FROM ("
    + HOTEL_EXPENSE_TAX_SQL + ") UNION ALL SELECT * FROM (" + HOTEL_EXPENSE_DETAILS_SQL + ")"
)
