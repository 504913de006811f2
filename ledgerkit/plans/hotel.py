"""Hotel invoice and hotel expense journals.

Hotel invoices book, per invoice number, a payable credit of the gross and a
tax line of the VAT; every invoice position becomes an expense line coded
from its raw project (4301 for ``...650``, 4300 for another project, 6300
without one). Hotel expense exports group receipts under collective invoices:
their header legs are labelled with the first receipt's reference, while
each expense line carries its own.

Both header legs come from one aggregate per invoice, expanded into two rows
with ``inline``; detail lines need no shuffle beyond the line
de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coding import (
    HOTEL_ACTIVITY,
    HOTEL_SUPPLIER,
    LEDGER_POSTING,
    PAYABLE_ACCOUNT,
    PAYABLE_POSTING,
    TAX_ACCOUNT,
    hotel_account,
    hotel_line_text,
    hotel_project,
    receipt_reference,
    tax_code,
)
from ..functions.numbers import TOTAL_TYPE, parse_amount, parse_day_month_year
from ..operators.legs import DETAIL_LEG, PAYABLE_LEG, TAX_LEG, conform, stack_legs
from ..sources.tables import CHUNK_LINES, FeedLines, feed_lines

INVOICE_CELLS = (
    "invoice_number", "invoice_date", "position_number", "name", "service_description_1",
    "cost_center", "project_number", "net_bc", "vat_bc", "gross_bc", "vat_rate",
)
EXPENSE_CELLS = (
    "invoice_number", "receipt", "payment_receipts", "service_code", "receipt_date",
    "position_number", "name", "service_description_1", "cost_center", "project_number",
    "net_bc", "vat_bc", "gross_bc", "net_sc", "vat_sc", "gross_sc", "vat_rate",
)

# Description parts: (separator, line-table column, raw header that must be listed).
DESCRIPTION_PARTS = (
    (" POS ", "position_number", "Positionsnummer"),
    (" ", "name", "Name"),
    (" ", "service_description_1", "Leistungsbeschreibung1"),
)

# Billing-currency amount, its sales-currency fallback, and the raw headers that one file must list for it.
FALLBACK_PAIRS = (
    ("net_bc", "net_sc", ("Netto(AbrW)", "Netto(VerkW)")),
    ("vat_bc", "vat_sc", ("MwSt(AbrW)", "MwSt(VerkW)")),
    ("gross_bc", "gross_sc", ("Brutto(AW)", "Brutto(VW)")),
)

AMOUNT_STYLE = {"hotel_invoice": "comma", "hotel_expense": "grouped"}


# Optional raw headers whose presence changes how lines are booked.
OPTIONAL_HEADERS = (
    "Positionsnummer", "Name", "Leistungsbeschreibung1", "Projektnummer",
    *[both for *_, both in FALLBACK_PAIRS],
)


def load_hotel(lines: DataFrame, files: DataFrame, feed: str, *, scope: Sequence[str] = (),
               chunk_lines: int = CHUNK_LINES, columns: Sequence[str] | None = None,
               check_required: bool = True) -> FeedLines:
    """Distinct lines of a hotel feed with upload order, cells token-cleaned."""
    if columns is None:
        columns = INVOICE_CELLS if feed == "hotel_invoice" else EXPENSE_CELLS
    return feed_lines(lines, files, feed, columns, scope=scope, chunk_lines=chunk_lines,
                      check_required=check_required, flags=OPTIONAL_HEADERS)


def description_parts(feed: FeedLines, values: dict[str, Column] | None = None):
    """(separator, column, present) triples for the description parts.

    ``present`` is a boolean column (a constant unless presence varies by
    scope): a part is printed only when some file of the feed lists it.
    """
    values = values or {}
    return [(sep, values.get(col, F.col(col)), feed.flag(raw)) for sep, col, raw in DESCRIPTION_PARTS]


def with_amounts(feed: FeedLines) -> DataFrame:
    """Parsed amounts and rate; expense billing amounts fall back to sales currency.

    A pair falls back only when one file lists both of its headers. The
    sales value is taken unchanged: there is no exchange rate.
    """
    style = AMOUNT_STYLE[feed.feed]
    df = feed.lines
    cols = {}
    for bc in ("net_bc", "vat_bc", "gross_bc", "vat_rate"):
        cols[bc] = parse_amount(F.col(bc), style)
    if feed.feed == "hotel_expense":
        for bc, sc, both in FALLBACK_PAIRS:
            cols[bc] = F.coalesce(cols[bc], F.when(feed.flag(both), parse_amount(F.col(sc), style)))
    return df.withColumns(cols)


def reference(feed: FeedLines) -> Column:
    """What stands as invoice number on a line: raw number, or the receipt reference."""
    if feed.feed == "hotel_expense":
        return receipt_reference(F.col("receipt"), F.col("payment_receipts"), F.col("service_code"))
    return F.col("invoice_number")


def date_column(feed: FeedLines) -> str:
    return "receipt_date" if feed.feed == "hotel_expense" else "invoice_date"


def hotel_details(feed: FeedLines, amounts: DataFrame | None = None) -> DataFrame:
    """Expense leg: one coded line per distinct hotel line."""
    df = amounts if amounts is not None else with_amounts(feed)
    ref = reference(feed)
    raw_project = F.when(feed.flag("Projektnummer"), F.col("project_number"))
    date = date_column(feed)
    net = F.col("net_bc").cast(TOTAL_TYPE)
    out = df.select(
        *feed.scope,
        hotel_account(raw_project).alias("account_code"),
        F.col("cost_center").alias("cost_centre"),
        hotel_project(raw_project).alias("project_no"),
        F.lit(HOTEL_ACTIVITY).cast("bigint").alias("activity_code"),
        ref.alias("invoice_no"),
        parse_day_month_year(F.col(date)).alias(date),
        net.alias("cur_amount"),
        net.alias("amount"),
        hotel_line_text(ref, description_parts(feed)).alias("description"),
        tax_code(F.col("vat_rate")).alias("tax_code"),
        F.lit(LEDGER_POSTING).alias("posting_type"),
        F.lit(HOTEL_SUPPLIER).cast("bigint").alias("supid"),
        F.lit(DETAIL_LEG).alias("_leg"),
        F.col("upload_seq").alias("_seq"),
        F.col("line_no").alias("_line"),
    )
    return conform(out, date_column=date, keep=feed.scope)


# Header fields chosen independently as the first non-null value per invoice.
EXPENSE_FIRST_FIELDS = (
    "receipt", "payment_receipts", "service_code", "position_number", "name",
    "service_description_1",
)


def first_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the earliest row (by ``order``) whose value is non-null, as a struct with the value in ``v``."""
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))


def invoice_states(feed: FeedLines, amounts: DataFrame | None = None) -> DataFrame:
    """What the header legs need to know of each raw invoice number.

    That is gross and VAT sums, and the first rows with a date and with each header field.
    """
    df = amounts if amounts is not None else with_amounts(feed)
    order = F.struct(F.col("upload_seq"), F.col("line_no"))
    firsts = {"first_date": parse_day_month_year(F.col(date_column(feed)))}
    if feed.feed == "hotel_expense":
        firsts |= {c: F.col(c) for c in EXPENSE_FIRST_FIELDS}
    # Lines without an invoice number leave by a test on an aggregate, which
    # Catalyst cannot push below the line shuffle the detail leg shares.
    return df.groupBy(*feed.scope, *feed.flag_columns, "invoice_number").agg(
        F.sum("gross_bc").alias("gross"), F.sum("vat_bc").alias("vat"),
        *[first_non_null(value, order).alias(name) for name, value in firsts.items()],
        F.count("invoice_number").alias("_numbered"),
    )


def merged_invoice_states(states: DataFrame) -> DataFrame:
    """One state per invoice number from states of separate sets of lines."""
    sums = ("gross", "vat", "_numbered")
    return states.groupBy("invoice_number").agg(
        *[(F.sum(c) if c in sums else F.min(c)).alias(c) for c in states.columns if c != "invoice_number"])


def invoice_totals(feed: FeedLines, amounts: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """Per raw invoice number: gross and VAT sums, first parsed date, first header fields."""
    if states is None:
        states = invoice_states(feed, amounts)
    firsts = [c for c in ("first_date", *EXPENSE_FIRST_FIELDS) if c in states.columns]
    totals = states.where(F.col("_numbered") > 0).drop("_numbered")
    return totals.withColumns({c: F.col(c).getField("v") for c in firsts})


def hotel_header_legs(feed: FeedLines, amounts: DataFrame | None = None,
                      legs: Sequence[int] = (PAYABLE_LEG, TAX_LEG),
                      totals: DataFrame | None = None) -> DataFrame:
    """Payable and/or tax legs, one row per leg and raw invoice number."""
    if totals is None:
        totals = invoice_totals(feed, amounts)
    date = date_column(feed)
    zero = F.lit(0).cast(TOTAL_TYPE)
    if feed.feed == "hotel_expense":
        ref = reference(feed)
        firsts = {c: F.col(c) for c in EXPENSE_FIRST_FIELDS}
        text = hotel_line_text(ref, description_parts(feed, firsts))
        texts = {PAYABLE_LEG: text, TAX_LEG: text}
    else:
        ref = F.col("invoice_number")
        texts = {
            PAYABLE_LEG: F.concat(ref, F.lit(" Total")),
            TAX_LEG: F.concat(ref, F.lit(" Tax liability ")),
        }

    def leg(kind: int):
        if kind == PAYABLE_LEG:
            amount = -F.coalesce(F.col("gross"), zero)
            account, posting = PAYABLE_ACCOUNT, PAYABLE_POSTING
        else:
            amount = F.coalesce(F.col("vat"), zero)
            account, posting = TAX_ACCOUNT, LEDGER_POSTING
        amount = amount.cast(TOTAL_TYPE)
        return F.struct(
            F.lit(account).cast("bigint").alias("account_code"),
            ref.alias("invoice_no"),
            F.col("first_date").alias(date),
            amount.alias("cur_amount"),
            amount.alias("amount"),
            texts[kind].alias("description"),
            F.lit(posting).alias("posting_type"),
            F.lit(HOTEL_SUPPLIER).cast("bigint").alias("supid"),
            F.lit(kind).alias("_leg"),
            F.col("invoice_number").alias("_key"),
        )

    structs = [leg(k) for k in legs]
    if len(structs) == 1:
        out = totals.select(*feed.scope, structs[0].alias("r")).select(*feed.scope, "r.*")
    else:
        out = totals.select(*feed.scope, F.inline(F.array(*structs)))
    return conform(out, date_column=date, keep=feed.scope)


def hotel_journal(feed: FeedLines) -> DataFrame:
    """All three legs with hidden ordering columns."""
    amounts = with_amounts(feed)
    return stack_legs(hotel_header_legs(feed, amounts), hotel_details(feed, amounts))
