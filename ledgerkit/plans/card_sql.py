"""Reference SQL (DuckDB dialect) for the card journal and its legs.

Each constant is a self-contained query over the tables ``card_lines`` and
``feed_files`` registered as views. They restate the journal rules in plain
SQL, with a global window for the activity carry-forward, and serve as an
independent check of the Spark plans.
"""

# Spellings read as a missing value.
NULL_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# Python str.isspace() characters, as an RE2 class.
WS_SQL = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\pZ]"


def clean_lines_sql(table: str, feed: str) -> str:
    """CTE body: distinct, token-cleaned lines of ``table`` with their upload order."""
    return f"""
SELECT c.*, f.upload_seq FROM (
  SELECT file_id, line_no,
    CASE WHEN COLUMNS(* EXCLUDE (file_id, line_no)) IN ({NULL_TOKENS_SQL}) THEN NULL
         ELSE COLUMNS(* EXCLUDE (file_id, line_no)) END
  FROM (SELECT DISTINCT * FROM {table})
) c JOIN (SELECT file_id, upload_seq FROM feed_files WHERE feed = '{feed}') f USING (file_id)
"""


def _card_cte(loose_no: bool = True) -> str:
    no_test = (f"upper(regexp_replace(project_no, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')) = 'NO'" if loose_no
               else "project_no = 'NO'")
    return f"""
WITH lines AS ({clean_lines_sql('card_lines', 'card')}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, item_no ORDER BY upload_seq, line_no) AS rn
    FROM lines WHERE invoice_no IS NOT NULL
  ) WHERE rn = 1
),
pay AS (
  SELECT invoice_no,
    -round_even(coalesce(sum(TRY_CAST(replace(gross_amount, ',', '.') AS DECIMAL(18,4))), 0), 2) AS amount,
    first(invoice_date ORDER BY upload_seq, line_no) FILTER (WHERE invoice_date IS NOT NULL) AS raw_date
  FROM firsts GROUP BY invoice_no
),
tax AS (
  SELECT invoice_no,
    coalesce(sum(TRY_CAST(replace(tax_sc, ',', '.') AS DECIMAL(18,4))), 0) AS amount,
    first(invoice_date ORDER BY upload_seq, line_no) FILTER (WHERE invoice_date IS NOT NULL) AS raw_date
  FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
coded AS (
  SELECT *,
    CASE WHEN {no_test} THEN ''
         WHEN length(project_no) = 16 THEN substr(project_no, 1, 12) || '-0' || substr(project_no, 13, 4)
         WHEN length(project_no) = 17 THEN substr(project_no, 1, 14) || '-' || substr(project_no, 15, 3)
         ELSE project_no END AS project,
    CASE WHEN type = 'FL' THEN 100 WHEN type = 'DO' THEN 101
         WHEN type = 'SO' AND contains(service_line2, 'Flug') THEN 100
         WHEN type = 'SO' AND contains(service_line2, 'Bahn') THEN 101 END AS signal,
    coalesce(type NOT IN ('FL', 'DO', 'SO'), false) AS blocked
  FROM lines
),
details AS (
  SELECT *,
    CASE WHEN NOT blocked THEN last_value(signal IGNORE NULLS) OVER (
      ORDER BY upload_seq, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS activity
  FROM coded
)
"""


CARD_LINES_CTE = _card_cte()


def _date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d.%m.%Y') AS DATE) END"
    )


def _header_cols(account: int, posting: str, compact: bool = True, supplier: bool = True) -> str:
    inv = "replace(invoice_no, ' ', '')" if compact else "invoice_no"
    return f"""{account}::BIGINT AS account_code, NULL::VARCHAR AS cost_centre, NULL::VARCHAR AS project_no,
  NULL::BIGINT AS activity_code, {inv} AS invoice_no,
  {_date_sql('raw_date')} AS invoice_date,
  amount::DECIMAL(28,4) AS cur_amount, amount::DECIMAL(28,4) AS amount,
  {inv} || ' ' || coalesce(raw_date, 'nan') AS description,
  NULL::VARCHAR AS tax_code, '{posting}' AS posting_type""" + (", 41297::BIGINT AS supid" if supplier else "")


def _detail_cols(compact: bool = True, routing: bool = True, supplier: bool = True) -> str:
    inv = "replace(invoice_no, ' ', '')" if compact else "invoice_no"
    route = " || ' ' || coalesce(routing, '')" if routing else ""
    return f"""
  coalesce(
    CASE WHEN regexp_full_match(action_no, '[+-]?[0-9]+([.]0*)?')
         THEN TRY_CAST(TRY_CAST(action_no AS DECIMAL(38,0)) AS BIGINT) END,
    CASE WHEN ends_with(project, '650') THEN 4300 ELSE 4301 END)::BIGINT AS account_code,
  cost_centre, project AS project_no, activity::BIGINT AS activity_code,
  {inv} AS invoice_no,
  {_date_sql('invoice_date')} AS invoice_date,
  TRY_CAST(replace(net_amount_sc, ',', '.') AS DECIMAL(18,4))::DECIMAL(28,4) AS cur_amount,
  TRY_CAST(replace(net_amount_sc, ',', '.') AS DECIMAL(18,4))::DECIMAL(28,4) AS amount,
  regexp_replace(
    coalesce({inv}, 'nan') || ' POS' || coalesce(item_no, 'nan') || ' '
      || coalesce(name, '') || ' ' || coalesce(travel_date, ''){route},
    '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS description,
  CASE TRY_CAST(replace(vat_rate, ',', '.') AS DECIMAL(18,4)) WHEN 19 THEN 'SP' WHEN 7 THEN 'PL'
       ELSE 'ZE' END AS tax_code,
  'GL' AS posting_type""" + (", 41297::BIGINT AS supid" if supplier else "")


CARD_PAYABLES_SQL = CARD_LINES_CTE + f"SELECT {_header_cols(1300, 'AP')} FROM pay"
CARD_TAX_SQL = CARD_LINES_CTE + f"SELECT {_header_cols(1910, 'GL')} FROM tax"
CARD_DETAILS_SQL = CARD_LINES_CTE + f"SELECT {_detail_cols()} FROM details"

CARD_JOURNAL_SQL = CARD_LINES_CTE + f"""
SELECT {_header_cols(1300, 'AP')} FROM pay
UNION ALL SELECT {_header_cols(1910, 'GL')} FROM tax
UNION ALL SELECT {_detail_cols()} FROM details
"""

CARD_JOURNAL_BASIC_SQL = _card_cte(loose_no=False) + f"""
SELECT {_header_cols(1300, 'AP', compact=False, supplier=False)} FROM pay
UNION ALL SELECT {_header_cols(1910, 'GL', compact=False, supplier=False)} FROM tax
UNION ALL SELECT {_detail_cols(compact=False, routing=False, supplier=False)} FROM details
"""

# Card journal in delivery order: payables and tax lines by raw invoice number,
# then details in upload order, numbered from 1.
JOURNAL_ORDER_SQL = CARD_LINES_CTE + f""",
ordered AS (
  SELECT 0 AS leg, invoice_no AS k, NULL::BIGINT AS s, NULL::BIGINT AS ln, {_header_cols(1300, 'AP')} FROM pay
  UNION ALL
  SELECT 1, invoice_no, NULL, NULL, {_header_cols(1910, 'GL')} FROM tax
  UNION ALL
  SELECT 2, NULL, upload_seq, line_no, {_detail_cols()} FROM details
)
SELECT row_number() OVER (ORDER BY leg, k, s, ln) AS position,
  account_code, cost_centre, project_no, activity_code, invoice_no, invoice_date, cur_amount, amount,
  description, tax_code, posting_type, supid
FROM ordered
"""

JOURNAL_HEAD_SQL = f"SELECT * FROM ({JOURNAL_ORDER_SQL}) WHERE position <= 10"
JOURNAL_TAIL_SQL = (
    f"WITH o AS ({JOURNAL_ORDER_SQL}) SELECT * FROM o WHERE position > (SELECT count(*) FROM o) - 5"
)
JOURNAL_SLICE_SQL = f"SELECT * FROM ({JOURNAL_ORDER_SQL}) WHERE position - 1 >= 2 AND position - 1 < 7"
