"""Which ledger entries can be posted, and why the others can't.

The journals stop at a card date or account they can't read. Here such a cell
counts as missing, and the invoice it stands on is held back with a reason, as
are invoices with unreadable amounts and invoices that don't balance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import invalid_day_month_year, parse_amount, parse_whole_number
from ..operators.legs import DETAIL_LEG, ORDER_COLUMNS
from ..sources.tables import CHUNK_LINES, FeedLines
from . import card, hotel

# Raw invoice number of an entry's lines, and the faults of an expense entry's own line.
INVOICE, FAULTS = "invoice_key", "line_faults"


def _faults(style: str, amounts: Sequence[str], **others: Column) -> Column:
    """Names of what is wrong with a line's cells."""
    unreadable = [F.col(c).isNotNull() & parse_amount(F.col(c), style).isNull() for c in amounts]
    tests = others | {"amount": F.greatest(*unreadable)}
    return F.array_compact(F.array(*[F.when(test, name) for name, test in tests.items()]))


def card_entries(feed: FeedLines) -> DataFrame:
    """The card journal with unreadable dates and accounts read as missing."""
    date, account = F.col("invoice_date"), F.col("action_no")
    bad_date, bad_account = invalid_day_month_year(date), account.isNotNull() & parse_whole_number(account).isNull()
    cells = {
        INVOICE: F.col("invoice_no"),
        FAULTS: _faults("comma", ("gross_amount", "tax_sc", "net_amount_sc"), account=bad_account, date=bad_date),
        "invoice_date": F.when(~bad_date, date), "action_no": F.when(~bad_account, account)}
    headers = card.card_header_legs(replace(feed, lines=feed.lines.withColumns(cells), scope=(INVOICE,)))
    details = card.card_details(replace(feed, lines=card.with_activity(feed.lines).withColumns(cells), scope=(INVOICE, FAULTS)))
    return headers.unionByName(details, allowMissingColumns=True)


def hotel_entries(feed: FeedLines) -> DataFrame:
    """A hotel journal with the faults of its lines."""
    faults = _faults(hotel.AMOUNT_STYLE[feed.feed], ("gross_bc", "vat_bc", "net_bc"))
    lines = feed.lines.withColumns({INVOICE: F.col("invoice_number"), FAULTS: faults})
    headers = hotel.hotel_header_legs(replace(feed, lines=lines, scope=(INVOICE,)))
    return headers.unionByName(hotel.hotel_details(replace(feed, lines=lines, scope=(INVOICE, FAULTS))), allowMissingColumns=True)


def with_holds(entries: DataFrame) -> DataFrame:
    """Add ``invoice_number`` and ``holds``, the sorted reasons why an entry can't be posted.

    Entries of one invoice share their reasons. Expense entries get them by
    invoice and stretch of lines, so that an invoice with very many lines is
    spread over as many tasks as it has stretches.
    """
    found = lambda name: F.coalesce(F.bool_or(F.array_contains(FAULTS, name)), F.lit(False))
    numbered = entries.where(F.col(INVOICE).isNotNull())
    invoices = numbered.groupBy(INVOICE).agg(F.array_compact(F.array(
        *[F.when(found(name), name) for name in ("account", "amount")],
        F.when(F.coalesce(F.sum("amount"), F.lit(0)) != 0, "balance"), F.when(found("date"), "date"))).alias("holds"))
    is_detail = F.col("_leg") == DETAIL_LEG
    stretch = [F.col("_seq"), F.expr(f"_line div {CHUNK_LINES}").alias("_chunk")]
    details = entries.where(is_detail).select("*", stretch[1])
    stretches = numbered.where(is_detail).select(INVOICE, *stretch).distinct().join(invoices, INVOICE)
    headers = entries.where(~is_detail).join(invoices, INVOICE)
    own = F.array_sort(F.array_append(FAULTS, F.lit("no_invoice")))
    details = details.join(stretches, [INVOICE, "_seq", "_chunk"], "left").withColumn("holds", F.coalesce("holds", own))
    both = headers.unionByName(details.drop("_chunk"))
    return both.withColumnRenamed(INVOICE, "invoice_number").drop(FAULTS, *ORDER_COLUMNS)
