"""Reference SQL (DuckDB dialect) for the line-level views and the reports.

Each constant is a self-contained query over the line tables and
``feed_files`` registered as views under their own names. They restate the
rules independently of the Spark plans and serve as checks of them.
"""

from .card_sql import CARD_JOURNAL_SQL, NULL_TOKENS_SQL, WS_SQL, clean_lines_sql
from .hotel_sql import HOTEL_EXPENSE_JOURNAL_SQL, HOTEL_INVOICE_JOURNAL_SQL


def _clean(table: str) -> str:
    """Distinct lines of ``table`` with null spellings read as null (no upload order)."""
    return f"""
  SELECT file_id, line_no,
    CASE WHEN COLUMNS(* EXCLUDE (file_id, line_no)) IN ({NULL_TOKENS_SQL}) THEN NULL
         ELSE COLUMNS(* EXCLUDE (file_id, line_no)) END
  FROM (SELECT DISTINCT * FROM {table})"""


def _comma(c: str) -> str:
    return f"TRY_CAST(replace({c}, ',', '.') AS DECIMAL(18,4))"


def _grouped(c: str) -> str:
    return f"TRY_CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(18,4))"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END")


def _dash(c: str) -> str:
    return (f"CASE WHEN length({c}) = 16 THEN substr({c}, 1, 12) || '-0' || substr({c}, 13, 4) "
            f"WHEN length({c}) = 17 THEN substr({c}, 1, 14) || '-' || substr({c}, 15, 3) ELSE {c} END")


def _card_project(c: str) -> str:
    return (f"CASE WHEN upper(regexp_replace({c}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')) = 'NO' THEN '' "
            f"ELSE {_dash(c)} END")


def _whole(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.]0*)?') "
            f"THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT) END")


def _derived(project: str) -> str:
    return f"(CASE WHEN ends_with({project}, '650') THEN 4300 ELSE 4301 END)::BIGINT"


def _tax_code(rate: str) -> str:
    return f"CASE {rate} WHEN 19 THEN 'SP' WHEN 7 THEN 'PL' ELSE 'ZE' END"


def _has(feed: str, *headers: str) -> str:
    """Whether one file of the feed lists all of the headers."""
    listed = " AND ".join(f"list_contains(header, '{h}')" for h in headers)
    return f"(SELECT coalesce(bool_or({listed}), false) FROM feed_files WHERE feed = '{feed}')"


def _signal(t: str, s: str) -> str:
    return (f"(CASE WHEN {t} = 'FL' THEN 100 WHEN {t} = 'DO' THEN 101 "
            f"WHEN {t} = 'SO' AND contains({s}, 'Flug') THEN 100 "
            f"WHEN {t} = 'SO' AND contains({s}, 'Bahn') THEN 101 END)::BIGINT")


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


# ---------------------------------------------------------------- parsing

PARSE_CARD_AMOUNTS_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no, {_comma('gross_amount')} AS gross_amount, {_comma('gross_amount_bc')} AS gross_amount_bc,
  {_comma('net_amount_sc')} AS net_amount_sc, {_comma('tax_sc')} AS tax_sc, {_comma('vat_rate')} AS vat_rate
FROM l
"""

PARSE_HOTEL_INVOICE_AMOUNTS_SQL = f"""
WITH l AS ({_clean('hotel_invoice_lines')})
SELECT file_id, line_no, {_comma('net_bc')} AS net_bc, {_comma('vat_bc')} AS vat_bc, {_comma('gross_bc')} AS gross_bc,
  {_comma('vat_rate')} AS vat_rate, {_comma('gross_amount')} AS gross_amount
FROM l
"""

PARSE_EXPENSE_AMOUNTS_SQL = f"""
WITH l AS ({_clean('hotel_expense_lines')})
SELECT file_id, line_no, {_grouped('net_bc')} AS net_bc, {_grouped('vat_bc')} AS vat_bc,
  {_grouped('gross_bc')} AS gross_bc, {_grouped('net_sc')} AS net_sc, {_grouped('vat_sc')} AS vat_sc,
  {_grouped('gross_sc')} AS gross_sc, {_grouped('vat_rate')} AS vat_rate, {_grouped('gross_amount')} AS gross_amount
FROM l
"""

PARSE_HOTEL_DATES_SQL = f"""
WITH i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'hotel_invoice' AS feed, file_id, line_no, {_date('invoice_date')} AS invoice_date, NULL::DATE AS receipt_date FROM i
UNION ALL
SELECT 'hotel_expense', file_id, line_no, {_date('invoice_date')}, {_date('receipt_date')} FROM e
"""

CARD_DATE_CHECK_SQL = f"""
SELECT DISTINCT file_id, line_no, invoice_date FROM card_lines
WHERE invoice_date IS NOT NULL AND invoice_date NOT IN ({NULL_TOKENS_SQL}) AND {_date('invoice_date')} IS NULL
"""

CARD_ACCOUNT_CHECK_SQL = f"""
SELECT DISTINCT file_id, line_no, action_no FROM card_lines
WHERE action_no IS NOT NULL AND action_no NOT IN ({NULL_TOKENS_SQL})
  AND NOT regexp_full_match(action_no, '[+-]?[0-9]+([.]0*)?')
"""

EXPENSE_CURRENCY_FALLBACK_SQL = f"""
WITH l AS ({_clean('hotel_expense_lines')})
SELECT file_id, line_no,
  coalesce({_grouped('net_bc')}, CASE WHEN {_has('hotel_expense', 'Netto(AbrW)', 'Netto(VerkW)')} THEN {_grouped('net_sc')} END) AS net_bc,
  coalesce({_grouped('vat_bc')}, CASE WHEN {_has('hotel_expense', 'MwSt(AbrW)', 'MwSt(VerkW)')} THEN {_grouped('vat_sc')} END) AS vat_bc,
  coalesce({_grouped('gross_bc')}, CASE WHEN {_has('hotel_expense', 'Brutto(AW)', 'Brutto(VW)')} THEN {_grouped('gross_sc')} END) AS gross_bc
FROM l
"""

# ---------------------------------------------------------------- codes and texts

CARD_PROJECT_CODES_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no, {_card_project('project_no')} AS project_no FROM l
"""

HOTEL_PROJECT_CODES_SQL = f"""
WITH i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'hotel_invoice' AS feed, file_id, line_no,
  CASE WHEN project_number IS NULL OR project_number = 'NO' THEN '' ELSE {_dash('project_number')} END AS project_no
FROM i
UNION ALL
SELECT 'hotel_expense', file_id, line_no,
  CASE WHEN project_number IS NULL OR project_number = 'NO' THEN '' ELSE {_dash('project_number')} END
FROM e
"""

INCOMPLETE_PROJECT_FLAGS_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no,
  CASE WHEN length(project_no) < 16 AND project_no <> 'NO' THEN project_no || ' PROJECT NUMBER INC'
       ELSE {_dash('project_no')} END AS project_no,
  coalesce(length(project_no) < 16 AND project_no <> 'NO', false) AS incomplete
FROM l
"""

CARD_LINE_DESCRIPTIONS_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no,
  {_strip("coalesce(replace(invoice_no, ' ', ''), 'nan') || ' POS' || coalesce(item_no, 'nan') || ' ' || coalesce(name, '') || ' ' || coalesce(travel_date, '') || ' ' || coalesce(routing, '')")} AS description
FROM l
"""


def _hotel_text(feed: str, ref: str) -> str:
    return (
        f"coalesce({ref}, 'nan')"
        f" || CASE WHEN {_has(feed, 'Positionsnummer')} THEN ' POS ' || coalesce(position_number, 'nan') ELSE '' END"
        f" || CASE WHEN {_has(feed, 'Name')} THEN ' ' || coalesce(name, 'nan') ELSE '' END"
        f" || CASE WHEN {_has(feed, 'Leistungsbeschreibung1')} THEN ' ' || coalesce(service_description_1, 'nan') ELSE '' END"
    )


_RECEIPT_REF = "coalesce(receipt, 'nan') || ' ' || coalesce(payment_receipts, 'nan') || ' ' || coalesce(service_code, 'nan')"

HOTEL_LINE_DESCRIPTIONS_SQL = f"""
WITH i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'hotel_invoice' AS feed, file_id, line_no, {_hotel_text('hotel_invoice', 'invoice_number')} AS description FROM i
UNION ALL
SELECT 'hotel_expense', file_id, line_no, {_hotel_text('hotel_expense', _RECEIPT_REF)} FROM e
"""

RECEIPT_REFERENCES_SQL = f"""
WITH l AS ({_clean('hotel_expense_lines')})
SELECT file_id, line_no, {_RECEIPT_REF} AS reference FROM l
"""

CARD_ACCOUNT_ASSIGNMENT_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no, coalesce({_whole('action_no')}, {_derived(_card_project('project_no'))}) AS account_code FROM l
"""


def _hotel_account(feed: str) -> str:
    return (f"(CASE WHEN NOT {_has(feed, 'Projektnummer')} OR project_number IS NULL THEN 6300 "
            f"WHEN ends_with(project_number, '650') THEN 4301 "
            f"WHEN regexp_full_match(project_number, '{WS_SQL}*') THEN 6300 ELSE 4300 END)::BIGINT")


HOTEL_ACCOUNT_ASSIGNMENT_SQL = f"""
WITH i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'hotel_invoice' AS feed, file_id, line_no, {_hotel_account('hotel_invoice')} AS account_code FROM i
UNION ALL
SELECT 'hotel_expense', file_id, line_no, {_hotel_account('hotel_expense')} FROM e
"""

TAX_CODE_ASSIGNMENT_SQL = f"""
WITH c AS ({_clean('card_lines')}), i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'card' AS feed, file_id, line_no, {_comma('vat_rate')} AS rate, {_tax_code(_comma('vat_rate'))} AS tax_code FROM c
UNION ALL
SELECT 'hotel_invoice', file_id, line_no, {_comma('vat_rate')}, {_tax_code(_comma('vat_rate'))} FROM i
UNION ALL
SELECT 'hotel_expense', file_id, line_no, {_grouped('vat_rate')}, {_tax_code(_grouped('vat_rate'))} FROM e
"""

ACTIVITY_SIGNAL_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT file_id, line_no, {_signal('type', 'service_line2')} AS signal,
  coalesce(type NOT IN ('FL', 'DO', 'SO'), false) AS blocked
FROM l
"""

ACTIVITY_CARRY_FORWARD_SQL = f"""
WITH l AS ({clean_lines_sql('card_lines', 'card')}),
s AS (SELECT *, {_signal('type', 'service_line2')} AS signal, coalesce(type NOT IN ('FL', 'DO', 'SO'), false) AS blocked FROM l)
SELECT file_id, line_no,
  CASE WHEN NOT blocked THEN last_value(signal IGNORE NULLS) OVER (
    ORDER BY upload_seq, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS activity_code
FROM s
"""

SUPPLIED_ACCOUNT_REVIEW_SQL = f"""
WITH l AS ({_clean('card_lines')}),
r AS (SELECT file_id, line_no, {_whole('action_no')} AS supplied, {_derived(_card_project('project_no'))} AS derived
      FROM l WHERE action_no IS NOT NULL AND regexp_full_match(action_no, '[+-]?[0-9]+([.]0*)?'))
SELECT file_id, line_no, supplied, derived, supplied <> derived AS differs, supplied = 1910 AS books_as_tax FROM r
"""

# ---------------------------------------------------------------- card invoices

_CARD_ORDERED = f"""l AS ({clean_lines_sql('card_lines', 'card')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, item_no ORDER BY upload_seq, line_no) AS rn,
    count(*) OVER (PARTITION BY invoice_no, item_no) AS item_lines
  FROM l
)"""

CARD_ITEM_DEDUP_SQL = f"""
WITH {_CARD_ORDERED}
SELECT file_id, line_no, invoice_no, item_no, gross_amount FROM ranked WHERE rn = 1
"""

REPEATED_ITEM_REPORT_SQL = f"""
WITH {_CARD_ORDERED},
sums AS (SELECT invoice_no, item_no, coalesce(sum({_comma('gross_amount')}), 0) AS all_gross
         FROM l WHERE invoice_no IS NOT NULL GROUP BY invoice_no, item_no)
SELECT r.invoice_no, r.item_no, r.item_lines AS lines,
  {_comma('r.gross_amount')}::DECIMAL(28,4) AS counted_gross, s.all_gross::DECIMAL(28,4) AS all_gross
FROM ranked r JOIN sums s ON r.invoice_no = s.invoice_no AND r.item_no IS NOT DISTINCT FROM s.item_no
WHERE r.rn = 1 AND r.item_lines >= 2 AND r.invoice_no IS NOT NULL
"""

COLLECTIVE_INVOICE_PROFILE_SQL = f"""
WITH {_CARD_ORDERED}
SELECT invoice_no, count(*) AS lines,
  (count(DISTINCT item_no) + max(CASE WHEN item_no IS NULL THEN 1 ELSE 0 END))::BIGINT AS items,
  count(DISTINCT file_id) AS files,
  round_even(coalesce(sum(CASE WHEN rn = 1 THEN {_comma('gross_amount')} END), 0), 2)::DECIMAL(28,4) AS gross
FROM ranked WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

CARD_INVOICE_COLLISIONS_SQL = f"""
WITH l AS ({_clean('card_lines')})
SELECT replace(invoice_no, ' ', '') AS compact_invoice_no, list_sort(list(DISTINCT invoice_no)) AS raw_values,
  count(*) AS line_count
FROM l WHERE invoice_no IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT invoice_no) >= 2
"""


def _first(c: str, src: str = "") -> str:
    return f"first({src}{c} ORDER BY upload_seq, line_no) FILTER (WHERE {src}{c} IS NOT NULL)"


PAYABLES_REPORT_SQL = f"""
WITH {_CARD_ORDERED},
kept AS (SELECT * FROM ranked WHERE rn = 1 AND invoice_no IS NOT NULL),
agg AS (
  SELECT invoice_no, {_first('invoice_date')} AS invoice_date, {_first('cardholder')} AS cardholder,
    {_first('place')} AS place, -round_even(coalesce(sum({_comma('gross_amount')}), 0), 2) AS gross_amount,
    {_first('account_no')} AS account_no, {_first('merchant')} AS merchant, {_first('sales_date')} AS sales_date
  FROM kept GROUP BY invoice_no
)
SELECT invoice_no, invoice_date, cardholder, place, gross_amount::DECIMAL(28,4) AS gross_amount, account_no,
  merchant, sales_date, 'AP' AS posting_type, '1300' AS account_code,
  invoice_no || ' ' || coalesce(invoice_date, 'nan') AS description
FROM agg
"""

PAYABLES_TOTAL_SQL = f"""
SELECT coalesce(sum(gross_amount), 0)::DECIMAL(28,4) AS total_amount, count(*) AS invoice_count
FROM ({PAYABLES_REPORT_SQL})
"""

TAX_REPORT_SQL = f"""
WITH l AS ({clean_lines_sql('card_lines', 'card')}),
agg AS (
  SELECT invoice_no, {_first('invoice_date')} AS invoice_date, {_first('place')} AS place,
    coalesce(sum({_comma('tax_sc')}), 0) AS tax, {_first('sales_date')} AS sales_date
  FROM l WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
SELECT invoice_no, invoice_date, place, tax::DECIMAL(28,4) AS tax, sales_date, 'GL' AS posting_type,
  '1910' AS account_code, invoice_no || ' ' || coalesce(invoice_date, 'nan') AS description
FROM agg
"""

CODING_REVIEW_SQL = f"""
WITH l AS ({clean_lines_sql('card_lines', 'card')}),
s AS (
  SELECT *, {_signal('type', 'service_line2')} AS signal, coalesce(type NOT IN ('FL', 'DO', 'SO'), false) AS blocked,
    CASE WHEN length(project_no) < 16 AND project_no <> 'NO' THEN project_no || ' PROJECT NUMBER INC'
         ELSE {_dash('project_no')} END AS flagged
  FROM l
)
SELECT file_id, line_no, invoice_no, invoice_date,
  coalesce({_whole('action_no')}, {_derived('flagged')}) AS account_code, cost_centre, flagged AS project_no,
  CASE WHEN NOT blocked THEN last_value(signal IGNORE NULLS) OVER (
    ORDER BY upload_seq, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS activity_code,
  'GL' AS posting_type,
  {_strip("coalesce(invoice_no, 'nan') || ' POS' || coalesce(item_no, 'nan') || ' ' || coalesce(name, '') || ' ' || coalesce(travel_date, '')")} AS description
FROM s
"""

INVOICE_FIRST_VALUES_SQL = f"""
WITH l AS ({clean_lines_sql('hotel_expense_lines', 'hotel_expense')})
SELECT invoice_number, {_first('receipt')} AS receipt, {_first('payment_receipts')} AS payment_receipts,
  {_first('service_code')} AS service_code, {_first('receipt_date')} AS receipt_date,
  {_first('position_number')} AS position_number, {_first('name')} AS name,
  {_first('service_description_1')} AS service_description_1, count(*) AS line_count
FROM l WHERE invoice_number IS NOT NULL GROUP BY invoice_number
"""

# ---------------------------------------------------------------- register and cells

DUPLICATE_UPLOAD_DETECTION_SQL = """
SELECT feed, file_name, count(*) AS uploads, list_sort(list(file_id)) AS file_ids,
  min(upload_seq) AS first_upload_seq, max(upload_seq) AS last_upload_seq
FROM feed_files GROUP BY feed, file_name HAVING count(*) >= 2
"""

UPLOAD_ORDER_ANOMALIES_SQL = """
WITH w AS (
  SELECT feed, file_id, upload_seq, uploaded_at,
    max(uploaded_at) OVER (PARTITION BY feed ORDER BY upload_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM feed_files
)
SELECT feed, file_id, upload_seq, uploaded_at,
  floor((epoch_us(latest) - epoch_us(uploaded_at)) / 1000000)::BIGINT AS lag_seconds
FROM w WHERE uploaded_at < latest
"""

FEED_PROFILE_SQL = """
WITH names AS (
  SELECT feed, list_sort(list(DISTINCT h)) AS column_names FROM (SELECT feed, unnest(header) AS h FROM feed_files)
  GROUP BY feed
),
files AS (SELECT feed, count(*) AS file_count FROM feed_files GROUP BY feed),
lines AS (
  SELECT 'card' AS feed, count(*) AS line_count FROM (SELECT DISTINCT file_id, line_no FROM card_lines)
  UNION ALL SELECT 'hotel_invoice', count(*) FROM (SELECT DISTINCT file_id, line_no FROM hotel_invoice_lines)
  UNION ALL SELECT 'hotel_expense', count(*) FROM (SELECT DISTINCT file_id, line_no FROM hotel_expense_lines)
)
SELECT f.feed, f.file_count, coalesce(l.line_count, 0)::BIGINT AS line_count, n.column_names
FROM files f LEFT JOIN lines l USING (feed) LEFT JOIN names n USING (feed)
WHERE f.feed IN ('card', 'hotel_invoice', 'hotel_expense')
"""


def _cell_report(table: str, measures: str) -> str:
    return f"""SELECT * FROM (
  WITH t AS (SELECT DISTINCT * FROM {table})
  SELECT '{table}' AS table_name, column_name, {measures}
  FROM t UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id, line_no))))
  GROUP BY column_name
)"""


_LINE_TABLES = ("card_lines", "hotel_invoice_lines", "hotel_expense_lines")

NULL_TOKEN_REPORT_SQL = " UNION ALL ".join(
    _cell_report(t, f"""count(*) FILTER (WHERE cell IN ({NULL_TOKENS_SQL})) AS token_cells,
  count(*) FILTER (WHERE cell IS NULL) AS null_cells""")
    for t in _LINE_TABLES
)

EMPTY_COLUMN_REPORT_SQL = " UNION ALL ".join(
    _cell_report(t, f"""count(*) FILTER (WHERE cell IS NOT NULL AND cell NOT IN ({NULL_TOKENS_SQL})) = 0 AS all_null,
  count(*) FILTER (WHERE cell IS NULL OR cell <> '') = 0 AS all_blank,
  count(*) FILTER (WHERE cell IS NOT NULL AND cell NOT IN ({NULL_TOKENS_SQL})) AS non_null_cells""")
    for t in _LINE_TABLES
)

LINES_WITHOUT_INVOICE_SQL = f"""
WITH c AS ({_clean('card_lines')}), i AS ({_clean('hotel_invoice_lines')}), e AS ({_clean('hotel_expense_lines')})
SELECT 'card' AS feed, count(*) AS lines, coalesce(sum({_comma('net_amount_sc')}), 0)::DECIMAL(28,4) AS net_amount
FROM c WHERE invoice_no IS NULL
UNION ALL
SELECT 'hotel_invoice', count(*), coalesce(sum({_comma('net_bc')}), 0)::DECIMAL(28,4)
FROM i WHERE invoice_number IS NULL
UNION ALL
SELECT 'hotel_expense', count(*),
  coalesce(sum(coalesce({_grouped('net_bc')}, CASE WHEN {_has('hotel_expense', 'Netto(AbrW)', 'Netto(VerkW)')} THEN {_grouped('net_sc')} END)), 0)::DECIMAL(28,4)
FROM e WHERE invoice_number IS NULL
"""

# ---------------------------------------------------------------- across journals


def _tagged(date_name: str, kind: bool) -> str:
    parts = []
    for feed, sql in (("card", CARD_JOURNAL_SQL), ("hotel_invoice", HOTEL_INVOICE_JOURNAL_SQL),
                      ("hotel_expense", HOTEL_EXPENSE_JOURNAL_SQL)):
        date_col = "receipt_date" if feed == "hotel_expense" else "invoice_date"
        kind_col = (
            "CASE WHEN posting_type = 'AP' THEN 'payable' "
            "WHEN posting_type = 'GL' AND account_code = 1910 THEN 'tax' ELSE 'detail' END AS kind, "
            if kind else ""
        )
        parts.append(
            f"SELECT '{feed}' AS feed, {kind_col}account_code, cost_centre, project_no, activity_code, invoice_no, "
            f"{date_col} AS {date_name}, cur_amount, amount, description, tax_code, posting_type, supid "
            f"FROM ({sql})"
        )
    return " UNION ALL ".join(parts)


POSTING_FILTER_SQL = _tagged("invoice_date", True)
LEDGER_UNION_SQL = _tagged("posting_date", False)

JOURNAL_SUMMARY_SQL = f"""
SELECT feed, count(*) FILTER (WHERE kind = 'payable') AS payable_entries,
  count(*) FILTER (WHERE kind = 'tax') AS tax_entries,
  count(*) FILTER (WHERE kind = 'detail') AS detail_entries, count(*) AS total_entries
FROM ({POSTING_FILTER_SQL}) GROUP BY feed
"""

TRIAL_BALANCE_SQL = f"""
SELECT feed, account_code, posting_type, tax_code, date_trunc('month', posting_date)::DATE AS month,
  coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount, count(*) AS entries
FROM ({LEDGER_UNION_SQL}) GROUP BY ALL
"""

COST_CENTRE_TOTALS_SQL = f"""
SELECT feed, cost_centre, account_code, coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount, count(*) AS lines,
  count(*) FILTER (WHERE amount IS NULL) AS unreadable
FROM ({POSTING_FILTER_SQL}) WHERE kind = 'detail' GROUP BY ALL
"""

TAX_CODE_TOTALS_SQL = f"""
SELECT feed, tax_code, date_trunc('month', invoice_date)::DATE AS month,
  coalesce(sum(amount), 0)::DECIMAL(28,4) AS net_amount, count(*) AS entries
FROM ({POSTING_FILTER_SQL}) WHERE kind = 'detail' GROUP BY ALL
"""

JOURNAL_BALANCE_CHECK_SQL = f"""
WITH c AS ({clean_lines_sql('card_lines', 'card')}),
cr AS (SELECT *, row_number() OVER (PARTITION BY invoice_no, item_no ORDER BY upload_seq, line_no) AS rn FROM c),
card AS (
  SELECT 'card' AS feed, invoice_no AS invoice_number,
    -round_even(coalesce(sum(CASE WHEN rn = 1 THEN {_comma('gross_amount')} END), 0), 2)
    + coalesce(sum({_comma('tax_sc')}), 0) + coalesce(sum({_comma('net_amount_sc')}), 0) AS imbalance
  FROM cr WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
i AS ({clean_lines_sql('hotel_invoice_lines', 'hotel_invoice')}),
inv AS (
  SELECT 'hotel_invoice' AS feed, invoice_number,
    -coalesce(sum({_comma('gross_bc')}), 0) + coalesce(sum({_comma('vat_bc')}), 0) + coalesce(sum({_comma('net_bc')}), 0) AS imbalance
  FROM i WHERE invoice_number IS NOT NULL GROUP BY invoice_number
),
e AS ({clean_lines_sql('hotel_expense_lines', 'hotel_expense')}),
ep AS (
  SELECT invoice_number,
    coalesce({_grouped('net_bc')}, CASE WHEN {_has('hotel_expense', 'Netto(AbrW)', 'Netto(VerkW)')} THEN {_grouped('net_sc')} END) AS net,
    coalesce({_grouped('vat_bc')}, CASE WHEN {_has('hotel_expense', 'MwSt(AbrW)', 'MwSt(VerkW)')} THEN {_grouped('vat_sc')} END) AS vat,
    coalesce({_grouped('gross_bc')}, CASE WHEN {_has('hotel_expense', 'Brutto(AW)', 'Brutto(VW)')} THEN {_grouped('gross_sc')} END) AS gross
  FROM e WHERE invoice_number IS NOT NULL
),
exp AS (
  SELECT 'hotel_expense' AS feed, invoice_number,
    -coalesce(sum(gross), 0) + coalesce(sum(vat), 0) + coalesce(sum(net), 0) AS imbalance
  FROM ep GROUP BY invoice_number
)
SELECT feed, invoice_number, imbalance::DECIMAL(28,4) AS imbalance
FROM (SELECT * FROM card UNION ALL SELECT * FROM inv UNION ALL SELECT * FROM exp)
WHERE imbalance <> 0
"""
