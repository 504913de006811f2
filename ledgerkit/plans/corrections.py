"""What is booked twice, what isn't booked at all, and which lines stand behind each entry."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import null_if_token
from ..functions.coding import PAYABLE_ACCOUNT, TAX_ACCOUNT, activity_blocked, activity_signal, card_account, card_project, hotel_account
from ..functions.numbers import (
    TOTAL_TYPE,
    invalid_day_month_year,
    parse_amount,
    parse_comma_amount,
    strict_day_month_year,
    strict_whole_number,
)
from ..operators.bags import bag_changes
from ..operators.carry import carry_forward
from ..operators.legs import stack_legs
from ..sinks.tables import stored
from ..sources.headers import LINE_COLUMNS
from ..sources.tables import FeedLines
from . import card, hotel
from .hotel import with_amounts

# ---------------------------------------------------------------- repeated uploads


def content_marks(lines: DataFrame, feed: str) -> DataFrame:
    """Per file: the number of its lines and 128 bits that depend on every cell, not on row order.

    Copies of a line count once. Only the marks of the lines are shuffled.
    """
    cells = [F.col(c) for c in LINE_COLUMNS[feed].values()]
    # Hashes pass over nulls, so which cells are null is hashed as well.
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in cells])
    marks = [F.xxhash64(F.lit(seed), "line_no", nulls, *cells).alias(f"mark{seed}") for seed in (0, 1)]
    return lines.select("file_id", "line_no", *marks).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.bit_xor(f"mark{seed}").alias(f"mark{seed}") for seed in (0, 1)])


def repeated_uploads(files: DataFrame, line_tables: Mapping[str, DataFrame]) -> DataFrame:
    """``file_id`` of files that repeat an earlier upload: same feed, name, header and lines."""
    marks = None
    for feed, lines in line_tables.items():
        part = content_marks(lines, feed)
        marks = part if marks is None else marks.unionByName(part)
    alike = Window.partitionBy("feed", "file_name", "header", "lines", "mark0", "mark1")
    marked = files.join(marks, "file_id", "left")
    first = marked.withColumn("_first", F.min("upload_seq").over(alike))
    return first.where(F.col("upload_seq") > F.col("_first")).select("file_id")


def _affected_card_details(lines: DataFrame, files: DataFrame, repeats: DataFrame) -> DataFrame:
    """Expense entries that repeated uploads add or change, with ``right`` telling whether they stay without them.

    A repeated upload may carry its last flight or rail signal into the files after it.
    """
    register = files.join(repeats.withColumn("repeated", F.lit(True)), "file_id", "left").fillna(False, ["repeated"])
    feed = card.load_card(lines, register, scope=("repeated",), check_required=False)
    blocked = activity_blocked(F.col("type"))
    signal = F.when(~blocked, activity_signal(F.col("type"), F.col("service_line2"))).cast("bigint")
    coded = carry_forward(carry_forward(feed.lines, signal, "_booked"), F.when(~F.col("repeated"), signal), "_right")
    code = lambda name: F.when(~blocked, F.col(name))
    changed = coded.where(F.col("repeated") | ~code("_booked").eqNullSafe(code("_right")))
    versions = F.array_compact(F.array(
        F.struct(F.lit(False).alias("right"), code("_booked").alias("activity_code")),
        F.when(~F.col("repeated"), F.struct(F.lit(True).alias("right"), code("_right").alias("activity_code")))))
    booked = changed.withColumn("_version", F.explode(versions)).select("*", "_version.*")
    return card.card_details(replace(feed, lines=booked, scope=("right",)))


def _check_card_cells(lines: DataFrame, files: DataFrame) -> None:
    """Fail on the dates and accounts that stop the card journal, in any line."""
    known = lines.join(files.where(F.col("feed") == "card").select("file_id"), "file_id", "left_semi")
    date, account = (null_if_token(F.col(c)) for c in ("invoice_date", "action_no"))
    known.select(strict_day_month_year(date, "invoice date").alias("date"), strict_whole_number(account, "account code").alias("account")).write.format(
        "noop").mode("overwrite").save()


def affected_entries(files: DataFrame, line_tables: Mapping[str, DataFrame], repeats: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Journal entries that ``repeats`` may affect, booked with these files and without them.

    All other entries are the same in both ledgers. Payable and tax entries
    change only for invoices with lines in a repeated file, so only the lines of
    these invoices are booked. Repeated files list the headers of their
    originals, so what the feed's files list stays the same.
    """
    booked, right = {}, {}
    first = files.join(repeats, "file_id", "left_anti")
    for feed, lines in line_tables.items():
        key = "invoice_no" if feed == "card" else "invoice_number"
        again = lines.join(repeats, "file_id", "left_semi")
        touched = stored(again.select(key).where(F.col(key).isNotNull()).distinct(), f"{feed}-invoices")
        others = lines.join(repeats, "file_id", "left_anti").join(touched, key, "left_semi").select(*lines.columns)
        affected = again.unionByName(others)
        if feed == "card":
            _check_card_cells(lines, files)
            details = stored(_affected_card_details(lines, files, repeats), "card-details")
            for journals, register, stays in ((booked, files, False), (right, first, True)):
                headers = card.card_header_legs(card.load_card(affected, register))
                journals[feed] = stack_legs(headers, details.where(F.col("right") == stays).drop("right"))
        else:
            for journals, register in ((booked, files), (right, first)):
                journals[feed] = hotel.hotel_journal(hotel.load_hotel(affected, register, feed))
    return booked, right


def correction_entries(booked: DataFrame, right: DataFrame) -> DataFrame:
    """Entries that turn the ledger ``booked`` into ``right``: surplus ones with negated amounts, missing ones as they are."""
    changes = bag_changes(right, booked)
    signed = {c: F.when(F.col("_added"), F.col(c)).otherwise(-F.col(c)).cast(TOTAL_TYPE) for c in ("cur_amount", "amount")}
    return changes.withColumns(signed).drop("_added")


# ---------------------------------------------------------------- audit trail


def _trail(feed: str, lines: DataFrame, invoice: str, *entries: tuple[str, Column, Column, Column]) -> DataFrame:
    """One row per line and entry, given by its name, when it exists, its account and its amount."""
    rows = F.array(*[
        F.when(exists, F.struct(F.lit(name).alias("entry"), account.cast("bigint").alias("account_code"), amount.cast(TOTAL_TYPE).alias("amount")))
        for name, exists, account, amount in entries])
    return lines.select("file_id", "line_no", F.col(invoice).alias("invoice_number"), F.explode(F.array_compact(rows)).alias("e")).select(
        F.lit(feed).alias("feed"), "file_id", "line_no", "e.entry", "invoice_number", "e.account_code", "e.amount")


def card_trail(feed: FeedLines) -> DataFrame:
    """The lines behind the card journal's entries. An item's payable comes from its first line alone.

    Fails on the dates and accounts that stop the journal.
    """
    net, tax, gross = (parse_comma_amount(F.col(c)) for c in ("net_amount_sc", "tax_sc", "gross_amount"))
    bad_date = invalid_day_month_year(F.col("invoice_date"))
    net = F.when(bad_date, F.raise_error(F.concat(F.lit("invalid invoice date: "), "invoice_date")).cast(TOTAL_TYPE)).otherwise(net)
    account = card_account(strict_whole_number(F.col("action_no"), "account code"), card_project(F.col("project_no"), True))
    numbered = F.col("invoice_no").isNotNull()
    booked = _trail("card", feed.lines, "invoice_no", ("detail", F.lit(True), account, net), ("tax", numbered, F.lit(TAX_ACCOUNT), tax))
    first = feed.lines.groupBy("invoice_no", "item_no").agg(
        F.min(F.struct("upload_seq", "line_no", "file_id", gross.alias("gross"))).alias("first"))
    first = first.where(numbered).select("invoice_no", "first.*")
    return booked.unionByName(_trail("card", first, "invoice_no", ("payable", F.lit(True), F.lit(PAYABLE_ACCOUNT), -F.col("gross"))))


def hotel_trail(feed: FeedLines) -> DataFrame:
    """The lines behind a hotel journal's entries."""
    numbered = F.col("invoice_number").isNotNull()
    project = F.when(feed.flag("Projektnummer"), F.col("project_number"))
    return _trail(
        feed.feed, with_amounts(feed), "invoice_number",
        ("detail", F.lit(True), hotel_account(project), F.col("net_bc")),
        ("tax", numbered, F.lit(TAX_ACCOUNT), F.col("vat_bc")),
        ("payable", numbered, F.lit(PAYABLE_ACCOUNT), -F.col("gross_bc")),
    )


# ---------------------------------------------------------------- unreadable amounts


def _lost(cell: Column) -> Column:
    """The amount of a cell that the comma rule can't read but the grouped rule can."""
    return F.when(parse_comma_amount(cell).isNull(), parse_amount(cell, "grouped"))


def unbooked_amounts(feed: FeedLines) -> DataFrame:
    """Per raw invoice number: amounts that are missing from the journal because of thousands dots.

    Only cells that an entry counts are looked at: tax and gross of lines with
    an invoice number, and the card gross of an item's first line.
    """
    is_card = feed.feed == "card"
    key, gross, tax, net = ("invoice_no", "gross_amount", "tax_sc", "net_amount_sc") if is_card else ("invoice_number", "gross_bc", "vat_bc", "net_bc")
    lost = feed.lines.select(F.col(key).alias("invoice_number"), *(["item_no", "upload_seq", "line_no"] if is_card else []),
                             *[_lost(F.col(c)).alias(n) for c, n in ((gross, "gross"), (tax, "tax"), (net, "net"))])
    sums = lambda *names: [f(n).alias(f"{n}{end}") for n in names for f, end in ((F.sum, ""), (F.count, "_cells"))]
    if is_card:
        items = lost.groupBy("invoice_number", "item_no").agg(F.min(F.struct("upload_seq", "line_no", "gross"))["gross"].alias("gross"), *sums("tax", "net"))
        total = items.groupBy("invoice_number").agg(*sums("gross"), *[F.sum(c).alias(c) for n in ("tax", "net") for c in (n, f"{n}_cells")])
    else:
        total = lost.groupBy("invoice_number").agg(*sums("gross", "tax", "net"))
    numbered = F.col("invoice_number").isNotNull()
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(TOTAL_TYPE)
    cells = F.col("net_cells") + F.when(numbered, F.col("gross_cells") + F.col("tax_cells")).otherwise(0)
    return total.select(
        F.lit(feed.feed).alias("feed"), "invoice_number", cells.alias("lost_cells"),
        amount(F.when(numbered, -F.col("gross"))).alias("payable"), amount(F.when(numbered, F.col("tax"))).alias("tax"), amount(F.col("net")).alias("expense"),
    ).where(F.col("lost_cells") > 0)
