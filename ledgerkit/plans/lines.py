"""Line-level views of the booking rules, one row per distinct line.

These expose each normalisation and coding step on its own so a reviewer can
see, per ``(file_id, line_no)``, what the journals will book: parsed amounts
and dates, formatted projects, accounts, tax codes, activity signals,
descriptions and references. All are narrow projections over a
de-duplicated line table; none needs upload order except the carried
activity, which reuses the journal's two-level carry-forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import is_null_token
from ..functions.coding import (
    TAX_ACCOUNT,
    activity_blocked,
    activity_signal,
    card_account,
    card_line_text,
    card_project,
    compact_invoice,
    derived_card_account,
    flagged_project,
    hotel_account,
    hotel_line_text,
    hotel_project,
    is_flagged_project,
    receipt_reference,
    tax_code,
)
from ..functions.numbers import (
    invalid_day_month_year,
    is_whole_number,
    parse_amount,
    parse_day_month_year,
    parse_grouped_amount,
    parse_whole_number,
    strict_whole_number,
)
from ..sources.tables import distinct_lines, feed_headers
from .card import load_card, with_activity
from .hotel import AMOUNT_STYLE, DESCRIPTION_PARTS, FALLBACK_PAIRS

CARD_AMOUNTS = ("gross_amount", "gross_amount_bc", "net_amount_sc", "tax_sc", "vat_rate")
HOTEL_INVOICE_AMOUNTS = ("net_bc", "vat_bc", "gross_bc", "vat_rate", "gross_amount")
EXPENSE_AMOUNTS = (
    "net_bc", "vat_bc", "gross_bc", "net_sc", "vat_sc", "gross_sc", "vat_rate", "gross_amount",
)


def parsed_amounts(lines: DataFrame, columns, style: str) -> DataFrame:
    """``file_id``, ``line_no`` and each amount column parsed in ``style``."""
    df = distinct_lines(lines, columns)
    return df.select("file_id", "line_no", *[parse_amount(F.col(c), style).alias(c) for c in columns])


def card_project_codes(card_lines: DataFrame) -> DataFrame:
    df = distinct_lines(card_lines, ["project_no"])
    return df.select("file_id", "line_no", card_project(F.col("project_no")).alias("project_no"))


def incomplete_project_flags(card_lines: DataFrame) -> DataFrame:
    df = distinct_lines(card_lines, ["project_no"])
    p = F.col("project_no")
    return df.select("file_id", "line_no", flagged_project(p).alias("project_no"),
                     is_flagged_project(p).alias("incomplete"))


def card_line_descriptions(card_lines: DataFrame) -> DataFrame:
    df = distinct_lines(card_lines, ["invoice_no", "item_no", "name", "travel_date", "routing"])
    text = card_line_text(compact_invoice(F.col("invoice_no")), F.col("item_no"), F.col("name"),
                          F.col("travel_date"), F.col("routing"))
    return df.select("file_id", "line_no", text.alias("description"))


def card_account_assignment(card_lines: DataFrame) -> DataFrame:
    """Supplied account or the project rule; a non-integer supplied code fails the job."""
    df = distinct_lines(card_lines, ["action_no", "project_no"])
    account = card_account(strict_whole_number(F.col("action_no"), "account code"),
                           card_project(F.col("project_no")))
    return df.select("file_id", "line_no", account.alias("account_code"))


def card_account_check(card_lines: DataFrame) -> DataFrame:
    """Lines whose supplied account is no whole number, or too long for one."""
    raw = card_lines.select("file_id", "line_no", "action_no").distinct()
    a = F.col("action_no")
    return raw.where(a.isNotNull() & ~is_null_token(a) & parse_whole_number(a).isNull())


def card_date_check(card_lines: DataFrame) -> DataFrame:
    """Lines whose invoice date is present but not a valid day.month.year date."""
    raw = card_lines.select("file_id", "line_no", "invoice_date").distinct()
    d = F.col("invoice_date")
    return raw.where(~is_null_token(d) & invalid_day_month_year(d))


def supplied_account_review(card_lines: DataFrame) -> DataFrame:
    """Lines with a supplied integer account, against the account the rule would give."""
    df = distinct_lines(card_lines, ["action_no", "project_no"])
    supplied = parse_whole_number(F.col("action_no"))
    derived = derived_card_account(card_project(F.col("project_no")))
    return (
        df.where(F.col("action_no").isNotNull() & is_whole_number(F.col("action_no")))
        .select(
            "file_id", "line_no",
            supplied.alias("supplied"),
            derived.alias("derived"),
            (supplied != derived).alias("differs"),
            (supplied == TAX_ACCOUNT).alias("books_as_tax"),
        )
    )


def activity_signals(card_lines: DataFrame) -> DataFrame:
    df = distinct_lines(card_lines, ["type", "service_line2"])
    return df.select(
        "file_id", "line_no",
        activity_signal(F.col("type"), F.col("service_line2")).alias("signal"),
        activity_blocked(F.col("type")).alias("blocked"),
    )


def activity_carry_forward(card_lines: DataFrame, files: DataFrame) -> DataFrame:
    feed = load_card(card_lines, files, columns=["type", "service_line2"], check_required=False)
    return with_activity(feed.lines).select("file_id", "line_no", "activity_code")


def receipt_references(expense_lines: DataFrame) -> DataFrame:
    df = distinct_lines(expense_lines, ["receipt", "payment_receipts", "service_code"])
    ref = receipt_reference(F.col("receipt"), F.col("payment_receipts"), F.col("service_code"))
    return df.select("file_id", "line_no", ref.alias("reference"))


def expense_currency_fallback(expense_lines: DataFrame, files: DataFrame) -> DataFrame:
    present = feed_headers(files, "hotel_expense", [both for *_, both in FALLBACK_PAIRS])
    cols = [c for pair in FALLBACK_PAIRS for c in pair[:2]]
    df = distinct_lines(expense_lines, cols)
    out = []
    for bc, sc, both in FALLBACK_PAIRS:
        value = parse_grouped_amount(F.col(bc))
        if both in present:
            value = F.coalesce(value, parse_grouped_amount(F.col(sc)))
        out.append(value.alias(bc))
    return df.select("file_id", "line_no", *out)


def _hotel_union(invoice_lines: DataFrame, expense_lines: DataFrame, build) -> DataFrame:
    """Apply ``build(lines, feed)`` to both hotel tables and stack the results."""
    return build(invoice_lines, "hotel_invoice").unionByName(build(expense_lines, "hotel_expense"))


def parse_hotel_dates(invoice_lines: DataFrame, expense_lines: DataFrame) -> DataFrame:
    def build(lines, feed):
        cols = ["invoice_date"] + (["receipt_date"] if feed == "hotel_expense" else [])
        df = distinct_lines(lines, cols)
        receipt = (parse_day_month_year(F.col("receipt_date")) if feed == "hotel_expense"
                   else F.lit(None).cast("date"))
        return df.select(F.lit(feed).alias("feed"), "file_id", "line_no",
                         parse_day_month_year(F.col("invoice_date")).alias("invoice_date"),
                         receipt.alias("receipt_date"))
    return _hotel_union(invoice_lines, expense_lines, build)


def hotel_project_codes(invoice_lines: DataFrame, expense_lines: DataFrame) -> DataFrame:
    def build(lines, feed):
        df = distinct_lines(lines, ["project_number"])
        return df.select(F.lit(feed).alias("feed"), "file_id", "line_no",
                         hotel_project(F.col("project_number")).alias("project_no"))
    return _hotel_union(invoice_lines, expense_lines, build)


def hotel_account_assignment(invoice_lines: DataFrame, expense_lines: DataFrame,
                             files: DataFrame) -> DataFrame:
    def build(lines, feed):
        df = distinct_lines(lines, ["project_number"])
        present = feed_headers(files, feed)
        raw = F.col("project_number") if "Projektnummer" in present else F.lit(None).cast("string")
        return df.select(F.lit(feed).alias("feed"), "file_id", "line_no",
                         hotel_account(raw).alias("account_code"))
    return _hotel_union(invoice_lines, expense_lines, build)


def hotel_line_descriptions(invoice_lines: DataFrame, expense_lines: DataFrame,
                            files: DataFrame) -> DataFrame:
    def build(lines, feed):
        present = feed_headers(files, feed)
        parts = [(sep, col) for sep, col, raw in DESCRIPTION_PARTS if raw in present]
        cols = [c for _, c in parts]
        if feed == "hotel_expense":
            df = distinct_lines(lines, ["receipt", "payment_receipts", "service_code", *cols])
            ref = receipt_reference(F.col("receipt"), F.col("payment_receipts"), F.col("service_code"))
        else:
            df = distinct_lines(lines, ["invoice_number", *cols])
            ref = F.col("invoice_number")
        text = hotel_line_text(ref, [(sep, F.col(c)) for sep, c in parts])
        return df.select(F.lit(feed).alias("feed"), "file_id", "line_no", text.alias("description"))
    return _hotel_union(invoice_lines, expense_lines, build)


def tax_code_assignment(card_lines: DataFrame, invoice_lines: DataFrame,
                        expense_lines: DataFrame) -> DataFrame:
    def build(lines, feed, style):
        df = distinct_lines(lines, ["vat_rate"])
        rate = parse_amount(F.col("vat_rate"), style)
        return df.select(F.lit(feed).alias("feed"), "file_id", "line_no", rate.alias("rate"),
                         tax_code(rate).alias("tax_code"))
    return (
        build(card_lines, "card", "comma")
        .unionByName(build(invoice_lines, "hotel_invoice", AMOUNT_STYLE["hotel_invoice"]))
        .unionByName(build(expense_lines, "hotel_expense", AMOUNT_STYLE["hotel_expense"]))
    )
