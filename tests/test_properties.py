"""Property tests: random card feeds booked by Spark equal the reference SQL.

The feeds are made up for the test: invoice numbers with varying spaces,
null spellings, repeated items with other amounts, unreadable amounts,
repeated deliveries of a line and files uploaded in any order.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
from ledgerkit.operators.legs import visible
from ledgerkit.plans import card as card_plan
from ledgerkit.plans import hotel as hotel_plan
from ledgerkit.plans.card_sql import CARD_JOURNAL_SQL
from ledgerkit.plans.hotel_sql import HOTEL_EXPENSE_JOURNAL_SQL
from ledgerkit.sources.headers import CARD_COLUMNS, HOTEL_EXPENSE_COLUMNS, REQUIRED_HEADERS

CELLS = list(CARD_COLUMNS.values())

invoice = st.sampled_from(["KA 1", "KA1", "KA  1", "KB 2", "KS 9", None, "nan", ""])
item = st.sampled_from(["1", "2", "3", None])
amount = st.sampled_from(["1,00", "12,34", "-5,50", "1.070,00", "abc", None, "NA", "0,00"])
rate = st.sampled_from(["19", "7", "0", "19,00", None])
kind = st.sampled_from(["FL", "DO", "SO", "HO", "fl", None])
service = st.sampled_from(["SE Flug", "SE Bahn", "Entgelt", None])
project = st.sampled_from(["P123456789012650", "P1234567890123100", "X650", " no ", "NO", None, "P1"])
action = st.sampled_from([None, None, "6300", "1910"])
date = st.sampled_from(["5.3.2024", "05.03.2024", None, "nan"])

line = st.tuples(invoice, date, item, amount, amount, amount, rate, kind, service, project, action)


@st.composite
def feeds(draw):
    n_files = draw(st.integers(1, 3))
    seqs = draw(st.permutations(list(range(10, 10 + n_files))))
    rows, files = [], []
    for f in range(1, n_files + 1):
        files.append((f, seqs[f - 1]))
        for n, cells in enumerate(draw(st.lists(line, min_size=0, max_size=12)), start=1):
            rows.append((f, n, *cells))
    if rows and draw(st.booleans()):
        rows.append(rows[draw(st.integers(0, len(rows) - 1))])  # a repeated delivery
    return files, rows


def _frames(spark, files, rows):
    names = ["invoice_no", "invoice_date", "item_no", "gross_amount", "net_amount_sc", "tax_sc", "vat_rate",
             "type", "service_line2", "project_no", "action_no"]
    full = []
    for r in rows:
        cells = dict(zip(names, r[2:]))
        full.append((r[0], r[1], *[cells.get(c) for c in CELLS]))
    lines = pd.DataFrame(full, columns=["file_id", "line_no", *CELLS])
    register = pd.DataFrame({
        "file_id": [f for f, _ in files], "feed": "card", "file_name": [f"f{f}.csv" for f, _ in files],
        "upload_seq": [s for _, s in files], "uploaded_at": [dt.datetime(2024, 3, 1)] * len(files),
        "header": [list(CARD_COLUMNS)] * len(files),
    })
    schema = ", ".join(["file_id bigint", "line_no bigint"] + [f"{c} string" for c in CELLS])
    spark_lines = spark.createDataFrame(lines.astype(object).where(lines.notna(), None).values.tolist(), schema)
    spark_files = spark.createDataFrame(
        [(f, "card", f"f{f}.csv", seq, dt.datetime(2024, 3, 1), list(CARD_COLUMNS)) for f, seq in files],
        "file_id bigint, feed string, file_name string, upload_seq bigint, uploaded_at timestamp, header array<string>",
    )
    con = duckdb.connect()
    con.register("card_lines_df", lines)
    con.register("feed_files_df", register)
    con.execute(f"CREATE VIEW card_lines AS SELECT file_id::BIGINT AS file_id, line_no::BIGINT AS line_no, "
                f"{', '.join(f'{c}::VARCHAR AS {c}' for c in CELLS)} FROM card_lines_df")
    con.execute("CREATE VIEW feed_files AS SELECT file_id::BIGINT AS file_id, feed, file_name, "
                "upload_seq::BIGINT AS upload_seq, uploaded_at, header::VARCHAR[] AS header FROM feed_files_df")
    return spark_lines, spark_files, con


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds())
def test_card_journal_matches_sql_and_invariants(spark, data):
    files, rows = data
    lines, register, con = _frames(spark, files, rows)
    journal = visible(card_plan.card_journal(card_plan.load_card(lines, register, chunk_lines=2)))
    got = oracle.rows_of_spark(journal)
    assert sorted(got, key=repr) == sorted(oracle.rows_of_duck(con, CARD_JOURNAL_SQL), key=repr)

    distinct_lines = {(r[0], r[1]) for r in rows}
    tokens = {"nan", "", "NA"}
    invoices = {r[2] for r in set(rows) if r[2] is not None and r[2] not in tokens}
    assert len(got) == len(distinct_lines) + 2 * len(invoices)
    assert all(r[6] == r[7] for r in got)  # cur_amount equals amount

    whole = visible(card_plan.card_journal(card_plan.load_card(lines.repartition(3), register)))
    assert sorted(oracle.rows_of_spark(whole), key=repr) == sorted(got, key=repr)


# ---------------------------------------------------------------- hotel expense

EXPENSE_CELLS = list(HOTEL_EXPENSE_COLUMNS.values())
OPTIONAL = [h for h in HOTEL_EXPENSE_COLUMNS if h not in REQUIRED_HEADERS["hotel_expense"]]
money = st.sampled_from(["1.070,00", "7,00", "12.5", "-3,10", None, "x", "0,00"])
expense_line = st.fixed_dictionaries({
    "invoice_number": st.sampled_from(["E1", "E2", None, "nan"]),
    "receipt": st.sampled_from(["B1", "B2", None]),
    "payment_receipts": st.sampled_from(["Z1", None]),
    "service_code": st.sampled_from(["HTL", "PRK", None]),
    "receipt_date": st.sampled_from(["2.5.2024", "31.02.2024", None]),
    "position_number": st.sampled_from(["1", "2", None]),
    "name": st.sampled_from(["Koch", None, "NA"]),
    "service_description_1": st.sampled_from(["Zimmer", None]),
    "cost_center": st.sampled_from(["K1", None]),
    "project_number": st.sampled_from(["P123456789012650", "NO", " no", None, "   ", "X650"]),
    "net_bc": money, "vat_bc": money, "gross_bc": money,
    "net_sc": money, "vat_sc": money, "gross_sc": money,
    "vat_rate": st.sampled_from(["19", "7,00", None, "0"]),
})


@st.composite
def expense_feeds(draw):
    n_files = draw(st.integers(1, 3))
    files, rows = [], []
    for f in range(1, n_files + 1):
        optional = draw(st.lists(st.sampled_from(OPTIONAL), unique=True))
        header = REQUIRED_HEADERS["hotel_expense"] + optional
        files.append((f, 100 - f, header))
        present = {HOTEL_EXPENSE_COLUMNS[h] for h in header}
        for n, cells in enumerate(draw(st.lists(expense_line, max_size=8)), start=1):
            rows.append((f, n, *[cells.get(c) if c in present else None for c in EXPENSE_CELLS]))
    return files, rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(expense_feeds())
def test_hotel_expense_journal_matches_sql(spark, data):
    files, rows = data
    schema = ", ".join(["file_id bigint", "line_no bigint"] + [f"{c} string" for c in EXPENSE_CELLS])
    lines = spark.createDataFrame(rows, schema)
    register = spark.createDataFrame(
        [(f, "hotel_expense", f"f{f}.csv", seq, dt.datetime(2024, 5, 1), h) for f, seq, h in files],
        "file_id bigint, feed string, file_name string, upload_seq bigint, uploaded_at timestamp, header array<string>",
    )
    journal = visible(hotel_plan.hotel_journal(hotel_plan.load_hotel(lines, register, "hotel_expense")))
    con = duckdb.connect()
    con.register("l_df", pd.DataFrame(rows, columns=["file_id", "line_no", *EXPENSE_CELLS]).astype(object))
    con.register("f_df", pd.DataFrame([(f, "hotel_expense", seq, h) for f, seq, h in files],
                                      columns=["file_id", "feed", "upload_seq", "header"]))
    con.execute("CREATE VIEW hotel_expense_lines AS SELECT file_id::BIGINT AS file_id, line_no::BIGINT AS line_no, "
                + ", ".join(f"{c}::VARCHAR AS {c}" for c in EXPENSE_CELLS) + " FROM l_df")
    con.execute("CREATE VIEW feed_files AS SELECT file_id::BIGINT AS file_id, feed, upload_seq::BIGINT AS upload_seq, "
                "header::VARCHAR[] AS header FROM f_df")
    got = oracle.rows_of_spark(journal)
    assert sorted(got, key=repr) == sorted(oracle.rows_of_duck(con, HOTEL_EXPENSE_JOURNAL_SQL), key=repr)
