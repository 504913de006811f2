"""Review reports over the feeds and the journals.

Reports that look at invoices aggregate in two levels ((invoice, item), then
invoice) like the journals, so a collective invoice is pre-aggregated
map-side. Reports that look at the journals read them as built by the plan
functions, so they inherit the journals' rules exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import NULL_TEXT, is_null_token, or_text
from ..functions.coding import (
    LEDGER_POSTING,
    PAYABLE_POSTING,
    TAX_ACCOUNT,
    card_line_text,
    derived_card_account,
    flagged_project,
    compact_invoice,
)
from ..functions.numbers import TOTAL_TYPE, parse_amount, parse_comma_amount, strict_whole_number
from ..operators.legs import posting_kind, visible
from ..operators.prefix import prior_chunks
from ..sources.headers import LINE_COLUMNS, LINE_TABLES
from ..sources.tables import FeedLines, distinct_lines, feed_headers
from . import card as card_plan
from . import hotel as hotel_plan
from .card import with_activity

FEEDS = ("card", "hotel_invoice", "hotel_expense")


def _zero():
    return F.lit(0).cast(TOTAL_TYPE)


def _order() -> Column:
    return F.struct(F.col("upload_seq"), F.col("line_no"))


def _first_non_null(value: Column, order: Column) -> Column:
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))).getField("v")


# ---------------------------------------------------------------- upload register


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Files uploaded two or more times under the same name within a feed."""
    return (
        files.groupBy("feed", "file_name")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.min("upload_seq").alias("first_upload_seq"),
            F.max("upload_seq").alias("last_upload_seq"),
        )
        .where(F.col("uploads") >= 2)
    )


def upload_order_anomalies(files: DataFrame) -> DataFrame:
    """Uploads registered earlier than some upload before them in sequence.

    The register has one row per file; the running latest upload time is taken
    in blocks of upload positions and then across blocks, so no task holds a
    whole feed's register.
    """
    df = prior_chunks(files.select("feed", "file_id", "upload_seq", "uploaded_at"), "uploaded_at",
                      "_latest", "max", chunk_order=["upload_seq"], scope=["feed"])
    lag = F.floor((F.unix_micros("_latest") - F.unix_micros("uploaded_at")) / F.lit(1_000_000))
    return df.where(F.col("uploaded_at") < F.col("_latest")).select(
        "feed", "file_id", "upload_seq", "uploaded_at", lag.cast("bigint").alias("lag_seconds")
    )


def feed_profile(files: DataFrame, line_tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed: files, distinct lines and every raw header name seen."""
    names = (
        files.select("feed", F.explode("header").alias("name")).distinct()
        .groupBy("feed").agg(F.array_sort(F.collect_list("name")).alias("column_names"))
    )
    file_counts = files.groupBy("feed").agg(F.count(F.lit(1)).alias("file_count"))
    line_counts = None
    for feed in FEEDS:
        n = line_tables[feed].select("file_id", "line_no").distinct().agg(
            F.count(F.lit(1)).alias("line_count")
        ).select(F.lit(feed).alias("feed"), "line_count")
        line_counts = n if line_counts is None else line_counts.unionByName(n)
    return (
        file_counts.where(F.col("feed").isin(*FEEDS))
        .join(line_counts, "feed", "left")
        .join(names, "feed", "left")
        .select(
            "feed", "file_count",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            F.coalesce("column_names", F.array().cast("array<string>")).alias("column_names"),
        )
    )


# ---------------------------------------------------------------- cell quality


def _cell_stats(lines: DataFrame, feed: str, measures) -> DataFrame:
    """One aggregate over a line table, unpivoted to one row per column."""
    cols = list(LINE_COLUMNS[feed].values())
    df = lines.select("file_id", "line_no", *cols).distinct()
    aggs = []
    for c in cols:
        for name, expr in measures(F.col(c)):
            aggs.append(expr.alias(f"{c}\u0001{name}"))
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"`{c}\u0001{name}`").alias(name) for name, _ in measures(F.col(c))])
            for c in cols
        ]))
    )
    return stacked.select(F.lit(LINE_TABLES[feed]).alias("table_name"), "*")


def null_token_report(line_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: cells holding a null spelling, and null cells."""
    def measures(c):
        return [("token_cells", F.count_if(is_null_token(c))),
                ("null_cells", F.count_if(c.isNull()))]
    out = None
    for feed in FEEDS:
        part = _cell_stats(line_tables[feed], feed, measures)
        out = part if out is None else out.unionByName(part)
    return out


def empty_column_report(line_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: all null (or tokens), all exactly blank, and filled cells."""
    def measures(c):
        filled = c.isNotNull() & ~is_null_token(c)
        return [("all_null", F.count_if(filled) == 0),
                ("all_blank", F.count_if(c.isNull() | (c != "")) == 0),
                ("non_null_cells", F.count_if(filled))]
    out = None
    for feed in FEEDS:
        part = _cell_stats(line_tables[feed], feed, measures)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- card invoices


def card_invoice_collisions(card_lines: DataFrame) -> DataFrame:
    """Compact invoice numbers shared by two or more raw spellings."""
    df = distinct_lines(card_lines, ["invoice_no"]).where(F.col("invoice_no").isNotNull())
    per_raw = df.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "compact_invoice_no", compact_invoice(F.col("invoice_no"))
    )
    return (
        per_raw.groupBy("compact_invoice_no")
        .agg(F.array_sort(F.collect_list("invoice_no")).alias("raw_values"),
             F.sum("n").alias("line_count"))
        .where(F.size("raw_values") >= 2)
    )


def _card_items(feed: FeedLines, fields: Sequence[str] = ()) -> DataFrame:
    """Per (invoice, item): first line (with ``fields``), lines, gross over all lines."""
    df = feed.lines.where(F.col("invoice_no").isNotNull()).withColumn(
        "_gross", parse_comma_amount(F.col("gross_amount"))
    )
    first = F.struct(F.col("upload_seq").alias("seq"), F.col("line_no").alias("line"),
                     F.col("_gross").alias("gross"), *[F.col(f) for f in fields])
    return df.groupBy("invoice_no", "item_no").agg(
        F.min(first).alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_gross").alias("all_gross"),
    )


def repeated_items(feed: FeedLines) -> DataFrame:
    """Card items with two or more lines: counted (first) gross against all gross."""
    return _card_items(feed).where(F.col("lines") >= 2).select(
        "invoice_no", "item_no", "lines",
        F.col("first.gross").cast(TOTAL_TYPE).alias("counted_gross"),
        F.coalesce(F.col("all_gross"), _zero()).cast(TOTAL_TYPE).alias("all_gross"),
    )


def collective_invoice_profile(feed: FeedLines) -> DataFrame:
    """Per raw card invoice: lines, items, files and the payable's gross."""
    per_invoice = _card_items(feed).groupBy("invoice_no").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("items"),
        F.bround(F.coalesce(F.sum("first.gross"), _zero()), 2).cast(TOTAL_TYPE).alias("gross"),
    )
    files = (
        feed.lines.where(F.col("invoice_no").isNotNull())
        .select("invoice_no", "file_id").distinct()
        .groupBy("invoice_no").agg(F.count(F.lit(1)).alias("files"))
    )
    return per_invoice.join(files, "invoice_no").select("invoice_no", "lines", "items", "files", "gross")


def card_item_dedup(feed: FeedLines) -> DataFrame:
    """The earliest line per raw (invoice, item); nulls equal."""
    first = F.struct(F.col("upload_seq"), F.col("line_no"), F.col("file_id"), F.col("gross_amount"))
    return feed.lines.groupBy("invoice_no", "item_no").agg(F.min(first).alias("f")).select(
        F.col("f.file_id").alias("file_id"), F.col("f.line_no").alias("line_no"),
        "invoice_no", "item_no", F.col("f.gross_amount").alias("gross_amount"),
    )


PAYABLE_REPORT_FIELDS = ("invoice_date", "cardholder", "place", "account_no", "merchant", "sales_date")
TAX_REPORT_FIELDS = ("invoice_date", "place", "sales_date")


def payables_report(feed: FeedLines) -> DataFrame:
    """One credit per raw card invoice with first values from its counted lines."""
    items = _card_items(feed, PAYABLE_REPORT_FIELDS)
    first = F.col("first")
    aggs = [F.sum(first.getField("gross")).alias("_gross")]
    for f in PAYABLE_REPORT_FIELDS:
        order = F.struct(first.getField("seq"), first.getField("line"))
        aggs.append(_first_non_null(first.getField(f), order).alias(f))
    per_invoice = items.groupBy("invoice_no").agg(*aggs)
    return per_invoice.select(
        "invoice_no", "invoice_date", "cardholder", "place",
        (-F.bround(F.coalesce(F.col("_gross"), _zero()), 2)).cast(TOTAL_TYPE).alias("gross_amount"),
        "account_no", "merchant", "sales_date",
        F.lit(PAYABLE_POSTING).alias("posting_type"),
        F.lit("1300").alias("account_code"),
        F.concat(F.col("invoice_no"), F.lit(" "), or_text(F.col("invoice_date"), NULL_TEXT)).alias("description"),
    )


def payables_total(report: DataFrame) -> DataFrame:
    return report.agg(
        F.coalesce(F.sum("gross_amount"), _zero()).cast(TOTAL_TYPE).alias("total_amount"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def tax_report(feed: FeedLines) -> DataFrame:
    """Per raw card invoice: summed input tax and first date, place and sales date."""
    df = feed.lines.where(F.col("invoice_no").isNotNull()).withColumn(
        "_tax", parse_comma_amount(F.col("tax_sc"))
    )
    # Level one per (invoice, item) keeps the aggregate partial for a collective invoice.
    fields = TAX_REPORT_FIELDS
    items = df.groupBy("invoice_no", "item_no").agg(
        F.sum("_tax").alias("_tax"),
        *[F.min(F.when(F.col(f).isNotNull(), F.struct(_order().alias("o"), F.col(f).alias("v")))).alias(f)
          for f in fields],
    )
    per_invoice = items.groupBy("invoice_no").agg(
        F.sum("_tax").alias("_tax"), *[F.min(f).getField("v").alias(f) for f in fields]
    )
    return per_invoice.select(
        "invoice_no", "invoice_date", "place",
        F.coalesce(F.col("_tax"), _zero()).cast(TOTAL_TYPE).alias("tax"),
        "sales_date",
        F.lit(LEDGER_POSTING).alias("posting_type"),
        F.lit("1910").alias("account_code"),
        F.concat(F.col("invoice_no"), F.lit(" "), or_text(F.col("invoice_date"), NULL_TEXT)).alias("description"),
    )


def coding_review(feed: FeedLines) -> DataFrame:
    """Per card line: supplied or derived account, flagged project, carried activity."""
    df = with_activity(feed.lines, feed.scope)
    project = flagged_project(F.col("project_no"))
    account = F.coalesce(strict_whole_number(F.col("action_no"), "account code"),
                         derived_card_account(project))
    return df.select(
        "file_id", "line_no", "invoice_no", "invoice_date",
        account.alias("account_code"), "cost_centre", project.alias("project_no"),
        "activity_code", F.lit(LEDGER_POSTING).alias("posting_type"),
        card_line_text(F.col("invoice_no"), F.col("item_no"), F.col("name"),
                       F.col("travel_date"), None).alias("description"),
    )


# ---------------------------------------------------------------- hotel invoices


def invoice_first_values(feed: FeedLines) -> DataFrame:
    """Per hotel expense invoice: first non-null value of each header field."""
    fields = ("receipt", "payment_receipts", "service_code", "receipt_date", "position_number",
              "name", "service_description_1")
    return (
        feed.lines.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(*[_first_non_null(F.col(f), _order()).alias(f) for f in fields],
             F.count(F.lit(1)).alias("line_count"))
    )


# ---------------------------------------------------------------- journals


def tagged_journals(journals: dict[str, DataFrame], date_name: str = "invoice_date",
                    with_kind: bool = False) -> DataFrame:
    """All journals stacked with a ``feed`` column and one common date column."""
    out = None
    for feed, journal in journals.items():
        j = visible(journal)
        if "receipt_date" in j.columns:
            j = j.withColumnRenamed("receipt_date", date_name)
        elif date_name != "invoice_date":
            j = j.withColumnRenamed("invoice_date", date_name)
        cols = [F.lit(feed).alias("feed")]
        if with_kind:
            cols.append(posting_kind(F.col("posting_type"), F.col("account_code")).alias("kind"))
        j = j.select(*cols, *j.columns)
        out = j if out is None else out.unionByName(j)
    return out


def journal_summary(feeds: dict[str, FeedLines]) -> DataFrame:
    """Entry counts per journal, taken from the lines' keys without booking them.

    Every invoice number has a payable and a tax entry, every line a detail
    entry. A card line with the tax account as its supplied account counts as
    tax. Lines meet by invoice first, so the counts pass no hot group.
    """
    out = None
    for feed, loaded in feeds.items():
        key = "invoice_no" if feed == "card" else "invoice_number"
        account = strict_whole_number(F.col("action_no"), "account code") if feed == "card" else F.lit(None)
        per_invoice = loaded.lines.groupBy(key).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(account == TAX_ACCOUNT).alias("supplied_tax"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        counts = per_invoice.agg(F.count(key).alias("invoices"), total("lines").alias("lines"), total("supplied_tax").alias("tax"))
        part = counts.select(
            F.lit(feed).alias("feed"), F.col("invoices").alias("payable_entries"),
            (F.col("invoices") + F.col("tax")).alias("tax_entries"),
            (F.col("lines") - F.col("tax")).alias("detail_entries"),
            (2 * F.col("invoices") + F.col("lines")).alias("total_entries"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def detail_rows(journals: dict[str, DataFrame]) -> DataFrame:
    posted = tagged_journals(journals, with_kind=True)
    return posted.where(F.col("kind") == "detail")


def cost_centre_totals(journals: dict[str, DataFrame]) -> DataFrame:
    return detail_rows(journals).groupBy("feed", "cost_centre", "account_code").agg(
        F.coalesce(F.sum("amount"), _zero()).cast(TOTAL_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"),
    )


def tax_code_totals(journals: dict[str, DataFrame]) -> DataFrame:
    return (
        detail_rows(journals)
        .withColumn("month", F.trunc("invoice_date", "month"))
        .groupBy("feed", "tax_code", "month")
        .agg(F.coalesce(F.sum("amount"), _zero()).cast(TOTAL_TYPE).alias("net_amount"),
             F.count(F.lit(1)).alias("entries"))
    )


def trial_balance(ledger: DataFrame) -> DataFrame:
    return (
        ledger.withColumn("month", F.trunc("posting_date", "month"))
        .groupBy("feed", "account_code", "posting_type", "tax_code", "month")
        .agg(F.coalesce(F.sum("amount"), _zero()).cast(TOTAL_TYPE).alias("amount"),
             F.count(F.lit(1)).alias("entries"))
    )


def _card_balance(feed: FeedLines) -> DataFrame:
    totals = card_plan.invoice_totals(feed)
    balance = (
        -F.bround(F.coalesce(F.col("gross"), _zero()), 2)
        + F.coalesce(F.col("tax"), _zero())
        + F.coalesce(F.col("net"), _zero())
    )
    return totals.select(
        F.lit("card").alias("feed"), F.col("invoice_no").alias("invoice_number"),
        balance.cast(TOTAL_TYPE).alias("imbalance"),
    )


def _hotel_balance(feed: FeedLines) -> DataFrame:
    df = hotel_plan.with_amounts(feed).where(F.col("invoice_number").isNotNull())
    sums = df.groupBy("invoice_number").agg(
        F.sum("gross_bc").alias("gross"), F.sum("vat_bc").alias("vat"), F.sum("net_bc").alias("net")
    )
    balance = (
        -F.coalesce(F.col("gross"), _zero()) + F.coalesce(F.col("vat"), _zero())
        + F.coalesce(F.col("net"), _zero())
    )
    return sums.select(F.lit(feed.feed).alias("feed"), "invoice_number",
                       balance.cast(TOTAL_TYPE).alias("imbalance"))


def journal_balance_check(card: FeedLines, invoice: FeedLines, expense: FeedLines) -> DataFrame:
    """Raw invoices whose payable, tax and detail amounts do not sum to zero."""
    out = _card_balance(card).unionByName(_hotel_balance(invoice)).unionByName(_hotel_balance(expense))
    return out.where(F.col("imbalance") != 0)


def lines_without_invoice(line_tables: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Per feed: lines with no invoice number and their summed detail amount."""
    specs = {
        "card": ("invoice_no", "net_amount_sc", "comma"),
        "hotel_invoice": ("invoice_number", "net_bc", "comma"),
        "hotel_expense": ("invoice_number", "net_bc", "grouped"),
    }
    out = None
    for feed, (key, amount_col, style) in specs.items():
        cols = [key, amount_col]
        amount = parse_amount(F.col(amount_col), style)
        if feed == "hotel_expense":
            both = ("Netto(AbrW)", "Netto(VerkW)")
            if both in feed_headers(files, feed, [both]):
                cols.append("net_sc")
                amount = F.coalesce(amount, parse_amount(F.col("net_sc"), style))
        df = distinct_lines(line_tables[feed], cols).where(F.col(key).isNull())
        part = df.agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(amount), _zero()).cast(TOTAL_TYPE).alias("net_amount"),
        ).select(F.lit(feed).alias("feed"), "lines", "net_amount")
        out = part if out is None else out.unionByName(part)
    return out
