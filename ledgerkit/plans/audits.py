"""Audit reports that look for suspicious lines before posting.

These are plain filters over the de-duplicated lines, so they run as one
narrow scan and a projection (plus the line de-duplication shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import TOTAL_TYPE, parse_comma_amount, parse_day_month_year, parse_grouped_amount
from ..sources.tables import distinct_lines, file_register

# A card line's tax may differ from net x rate by at most one cent.
VAT_TOLERANCE = "0.01"
# Card invoice dates older than this many days at upload, or later than the upload, are flagged.
STALE_AFTER_DAYS = 90


def vat_consistency(card_lines: DataFrame) -> DataFrame:
    """Card lines whose tax is not their net amount times the VAT rate, to the cent.

    Only lines where net, rate and tax all read as numbers are checked. The
    expected tax is rounded half-even to cents, like the payable amounts.
    """
    df = distinct_lines(card_lines, ["invoice_no", "net_amount_sc", "vat_rate", "tax_sc"])
    net = parse_comma_amount(F.col("net_amount_sc"))
    rate = parse_comma_amount(F.col("vat_rate"))
    tax = parse_comma_amount(F.col("tax_sc"))
    expected = F.bround(net * rate / F.lit(100), 2).cast(TOTAL_TYPE)
    checked = df.select(
        "file_id", "line_no", "invoice_no",
        net.cast(TOTAL_TYPE).alias("net_amount"), rate.alias("vat_rate"), tax.cast(TOTAL_TYPE).alias("tax"),
        expected.alias("expected_tax"),
    ).withColumn("difference", (F.col("tax") - F.col("expected_tax")).cast(TOTAL_TYPE))
    return checked.where(
        F.col("difference").isNotNull() & (F.abs("difference") > F.lit(VAT_TOLERANCE).cast(TOTAL_TYPE))
    )


def foreign_currency_receipts(expense_lines: DataFrame) -> DataFrame:
    """Expense lines booked in another sales currency: billing and sales amounts differ.

    The billing-currency fallback copies sales amounts without an exchange
    rate, so these are the lines where a missing billing amount would be
    booked in the wrong currency.
    """
    cols = ["invoice_number", "receipt", "net_bc", "net_sc", "gross_bc", "gross_sc"]
    df = distinct_lines(expense_lines, cols)
    amounts = {c: parse_grouped_amount(F.col(c)).cast(TOTAL_TYPE) for c in cols[2:]}
    out = df.select("file_id", "line_no", "invoice_number", "receipt",
                    *[v.alias(k) for k, v in amounts.items()])
    differs = (F.col("net_bc") != F.col("net_sc")) | (F.col("gross_bc") != F.col("gross_sc"))
    return out.where(F.coalesce(differs, F.lit(False)))


def stale_invoice_dates(card_lines: DataFrame, files: DataFrame,
                        max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Card lines dated long before their file's upload day, or after it."""
    register = file_register(files, "card", ("upload_day",)).select("file_id", "upload_day")
    df = distinct_lines(card_lines, ["invoice_no", "invoice_date"]).join(register, "file_id")
    dated = df.select(
        "file_id", "line_no", "invoice_no",
        parse_day_month_year(F.col("invoice_date")).alias("invoice_date"), "upload_day",
    ).withColumn("age_days", F.datediff("upload_day", "invoice_date"))
    return dated.where((F.col("age_days") > max_age_days) | (F.col("age_days") < 0))
