"""Card statement journal.

Card statements list flights, rail tickets and service fees. Per statement
invoice the journal books one payable credit (the gross, counting each
(invoice, item) once, rounded to cents) and one input-tax line (all lines'
tax). Every line becomes one coded expense line: account from the supplied
code or the project rule, activity carried forward from the latest flight or
rail line in upload order, tax code from the VAT rate.

Plan shape: lines are de-duplicated on a ``(file_id, chunk)`` hash
partitioning that the activity window reuses; both header legs come from one
two-level aggregate ((invoice, item), then invoice) whose partial step runs
map-side, so a collective invoice holding a large share of all lines never
lands in one task un-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import NULL_TEXT, or_text
from ..functions.coding import (
    CARD_SUPPLIER,
    LEDGER_POSTING,
    PAYABLE_ACCOUNT,
    PAYABLE_POSTING,
    TAX_ACCOUNT,
    activity_blocked,
    activity_signal,
    card_account,
    card_line_text,
    card_project,
    compact_invoice,
    tax_code,
)
from ..functions.numbers import (
    TOTAL_TYPE,
    parse_comma_amount,
    strict_day_month_year,
    strict_whole_number,
)
from ..operators.carry import carry_forward
from ..operators.positions import chunk_positions, with_positions
from ..session import checkpoint_dir
from ..operators.legs import DETAIL_LEG, PAYABLE_LEG, TAX_LEG, conform, stack_legs
from ..sources.tables import CHUNK_LINES, FeedLines, feed_lines

# Cell columns the card journal reads.
JOURNAL_CELLS = (
    "invoice_no", "invoice_date", "item_no", "gross_amount", "net_amount_sc", "tax_sc",
    "vat_rate", "type", "service_line2", "project_no", "action_no", "cost_centre",
    "name", "travel_date", "routing",
)


@dataclass(frozen=True)
class CardProfile:
    """Settings that distinguish the card journal variants."""

    compact_invoice: bool = True  # print invoice numbers without spaces
    loose_no: bool = True  # blank 'NO' in any case and padding, not just exact 'NO'
    routing: bool = True  # end detail descriptions with the routing
    supplier: bool = True  # add the supplier id column


STANDARD = CardProfile()
BASIC = CardProfile(compact_invoice=False, loose_no=False, routing=False, supplier=False)


def load_card(lines: DataFrame, files: DataFrame, *, scope: Sequence[str] = (),
              chunk_lines: int = CHUNK_LINES, columns: Sequence[str] = JOURNAL_CELLS,
              check_required: bool = True) -> FeedLines:
    """Distinct card lines with upload order, cells token-cleaned."""
    return feed_lines(lines, files, "card", columns, scope=scope, chunk_lines=chunk_lines,
                      check_required=check_required)


def with_activity(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``activity_code``: carried flight/rail signal, null on blocked lines."""
    df = df.withColumn("_blocked", activity_blocked(F.col("type")))
    signal = F.when(~F.col("_blocked"), activity_signal(F.col("type"), F.col("service_line2")))
    df = carry_forward(df, signal, "_carried", scope=scope)
    return df.withColumn(
        "activity_code", F.when(~F.col("_blocked"), F.col("_carried")).cast("bigint")
    ).drop("_blocked", "_carried")


def printed_invoice(raw, profile: CardProfile):
    return compact_invoice(raw) if profile.compact_invoice else raw


def card_details(feed: FeedLines, profile: CardProfile = STANDARD, *,
                 numbered: bool = False) -> DataFrame:
    """Expense leg: one coded line per distinct card line.

    ``numbered`` adds ``_pos``, each line's 1-based position in upload order.
    Lines that already have an ``activity_code`` keep it.
    """
    df = feed.lines if "activity_code" in feed.lines.columns else with_activity(feed.lines, feed.scope)
    if numbered:
        df = chunk_positions(df, "_pos", scope=feed.scope)
    project = card_project(F.col("project_no"), profile.loose_no)
    invoice = printed_invoice(F.col("invoice_no"), profile)
    amount = parse_comma_amount(F.col("net_amount_sc")).cast(TOTAL_TYPE)
    out = df.select(
        *feed.scope,
        card_account(strict_whole_number(F.col("action_no"), "account code"), project)
        .alias("account_code"),
        F.col("cost_centre"),
        project.alias("project_no"),
        F.col("activity_code"),
        invoice.alias("invoice_no"),
        strict_day_month_year(F.col("invoice_date"), "invoice date").alias("invoice_date"),
        amount.alias("cur_amount"),
        amount.alias("amount"),
        card_line_text(
            invoice, F.col("item_no"), F.col("name"), F.col("travel_date"),
            F.col("routing") if profile.routing else None,
        ).alias("description"),
        tax_code(parse_comma_amount(F.col("vat_rate"))).alias("tax_code"),
        F.lit(LEDGER_POSTING).alias("posting_type"),
        F.lit(CARD_SUPPLIER).cast("bigint").alias("supid"),
        F.lit(DETAIL_LEG).alias("_leg"),
        F.col("upload_seq").alias("_seq"),
        F.col("line_no").alias("_line"),
        *([F.col("_pos")] if numbered else []),
    )
    return conform(out, supplier=profile.supplier, keep=(*feed.scope, *(["_pos"] if numbered else [])))


def item_states(feed: FeedLines) -> DataFrame:
    """What the header legs need to know of each raw (invoice, item).

    That is the item's first line (gross and date), its tax and net sums and
    its first dated line. ``min`` over (upload_seq, line_no, ...) structs picks
    first lines without sorting the input.
    """
    seq, line = F.col("upload_seq"), F.col("line_no")
    date = F.col("invoice_date")
    return (
        feed.lines.select(
            *feed.scope, "invoice_no", "item_no",
            parse_comma_amount(F.col("gross_amount")).alias("gross"),
            parse_comma_amount(F.col("tax_sc")).alias("tax"),
            parse_comma_amount(F.col("net_amount_sc")).alias("net"),
            seq.alias("seq"), line.alias("line"), date.alias("date"),
        )
        .groupBy(*feed.scope, "invoice_no", "item_no")
        .agg(
            F.min(F.struct("seq", "line", "gross", "date")).alias("first"),
            F.sum("tax").alias("tax"),
            F.sum("net").alias("net"),
            F.min(F.when(F.col("date").isNotNull(), F.struct("seq", "line", "date"))).alias("dated"),
        )
    )


def merged_item_states(states: DataFrame) -> DataFrame:
    """One state per (invoice, item) from states of separate sets of lines."""
    return states.groupBy("invoice_no", "item_no").agg(
        F.min("first").alias("first"), F.sum("tax").alias("tax"), F.sum("net").alias("net"), F.min("dated").alias("dated"))


def invoice_totals(feed: FeedLines, items: DataFrame | None = None) -> DataFrame:
    """Per raw invoice: counted gross, tax, net and the two chosen raw dates.

    Lines meet by (invoice, item) first and items by invoice then, so a
    collective invoice never lands in one task line by line.

    Lines without an invoice number are dropped only after aggregating, by a
    test on an aggregate: a filter on the raw column would be pushed below
    the shared line shuffle and force a second shuffle of all lines.
    """
    if items is None:
        items = item_states(feed)
    first = F.col("first")
    totals = items.groupBy(*feed.scope, "invoice_no").agg(
        F.sum(first.getField("gross")).alias("gross"),
        F.min(F.when(first.getField("date").isNotNull(), first)).getField("date").alias("payable_date"),
        F.sum("tax").alias("tax"),
        F.sum("net").alias("net"),
        F.min("dated").getField("date").alias("tax_date"),
        F.count("invoice_no").alias("_numbered"),
    )
    return totals.where(F.col("_numbered") > 0).drop("_numbered")


def card_header_legs(feed: FeedLines, profile: CardProfile = STANDARD,
                     legs: Sequence[int] = (PAYABLE_LEG, TAX_LEG),
                     totals: DataFrame | None = None) -> DataFrame:
    """Payable and/or tax legs from one aggregate, one row per leg and invoice."""
    if totals is None:
        totals = invoice_totals(feed)
    invoice = printed_invoice(F.col("invoice_no"), profile)
    zero = F.lit(0).cast(TOTAL_TYPE)

    def leg(kind: int):
        if kind == PAYABLE_LEG:
            raw_date = F.col("payable_date")
            amount = -F.bround(F.coalesce(F.col("gross"), zero), 2)
            account, posting = PAYABLE_ACCOUNT, PAYABLE_POSTING
        else:
            raw_date = F.col("tax_date")
            amount = F.coalesce(F.col("tax"), zero)
            account, posting = TAX_ACCOUNT, LEDGER_POSTING
        amount = amount.cast(TOTAL_TYPE)
        return F.struct(
            F.lit(account).cast("bigint").alias("account_code"),
            invoice.alias("invoice_no"),
            strict_day_month_year(raw_date, "invoice date").alias("invoice_date"),
            amount.alias("cur_amount"),
            amount.alias("amount"),
            F.concat(invoice, F.lit(" "), or_text(raw_date, NULL_TEXT)).alias("description"),
            F.lit(posting).alias("posting_type"),
            F.lit(CARD_SUPPLIER).cast("bigint").alias("supid"),
            F.lit(kind).alias("_leg"),
            F.col("invoice_no").alias("_key"),
        )

    structs = [leg(k) for k in legs]
    if len(structs) == 1:
        out = totals.select(*feed.scope, structs[0].alias("r")).select(*feed.scope, "r.*")
    else:
        out = totals.select(*feed.scope, F.inline(F.array(*structs)))
    return conform(out, supplier=profile.supplier, keep=feed.scope)


def card_journal(feed: FeedLines, profile: CardProfile = STANDARD) -> DataFrame:
    """All three legs with hidden ordering columns (see :func:`visible`)."""
    return stack_legs(card_header_legs(feed, profile), card_details(feed, profile))


def card_journal_in_order(feed: FeedLines, profile: CardProfile = STANDARD,
                          name: str = "position") -> DataFrame:
    """The journal numbered in delivery order, without sorting it.

    Payables come first by raw invoice number, then tax lines in the same
    order, then details in upload order. Invoice ranks come from a
    distributed ranking of the invoice table alone (one row per invoice);
    detail positions come from per-chunk counts. With P invoices, a payable
    sits at its rank, a tax line at P + rank and a detail line at 2P + its
    upload position.
    """
    # The invoice table is computed once (one pass over the lines) and kept,
    # because both the ranking and the header legs read it.
    checkpoint_dir(feed.lines.sparkSession)
    totals = invoice_totals(feed).checkpoint(eager=True)
    headers = card_header_legs(feed, profile, totals=totals)
    ranked = with_positions(totals.select(F.col("invoice_no").alias("_rank_key")), [F.col("_rank_key")],
                            name="_rank")
    n_invoices = totals.count()
    positioned_headers = headers.join(ranked, headers["_key"] == ranked["_rank_key"]).withColumn(
        name, (F.col("_rank") + F.when(F.col("_leg") == TAX_LEG, F.lit(n_invoices)).otherwise(F.lit(0)))
        .cast("bigint")
    ).drop("_rank", "_rank_key")
    details = card_details(feed, profile, numbered=True).withColumn(
        name, (F.col("_pos") + F.lit(2 * n_invoices)).cast("bigint")
    ).drop("_pos")
    return stack_legs(positioned_headers, details)
