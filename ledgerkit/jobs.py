"""Runnable jobs over a folder of stored tables.

Every function here takes a ``SparkSession`` and a folder holding the tables
as ``{name}.parquet`` (``feed_files``, ``card_lines``, ``hotel_invoice_lines``,
``hotel_expense_lines``, ``feed_text``) and returns a ``DataFrame``. Jobs
that must persist results (journal tables, exports, per-day partitions,
streams) write below the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.legs import JOURNAL_HEADINGS, ORDER_COLUMNS, PAYABLE_LEG, TAX_LEG, visible
from .operators.positions import head, slice_rows, tail
from .plans import audits
from .plans import card as card_plan
from .plans import corrections
from .plans import files as files_plan
from .plans import history
from .plans import hotel as hotel_plan
from .plans import lines as lines_plan
from .plans import release, reports
from .session import scratch_path
from .sinks.delivery import deliver
from .sinks.tables import publish_version, read_published, stored, write_journal
from .sinks.workbook import SHEET_ROW_LIMIT, export_workbooks, list_workbooks
from .sources.headers import CARD_HEADER_RENAMES, LINE_TABLES, TRANSLATION_MAPS
from .sources.tables import read_table
from .sources.uploads import header_frame, incomplete_files
from .streaming import ledger as ledger_stream
from .streaming.journals import run_until_caught_up

FEEDS = ("card", "hotel_invoice", "hotel_expense")

log = logging.getLogger("ledgerkit")


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _card(spark, base_dir, columns=card_plan.JOURNAL_CELLS, **kw):
    return card_plan.load_card(_t(spark, base_dir, "card_lines"), _t(spark, base_dir, "feed_files"),
                               columns=columns, **kw)


def _hotel(spark, base_dir, feed, **kw):
    return hotel_plan.load_hotel(_t(spark, base_dir, LINE_TABLES[feed]),
                                 _t(spark, base_dir, "feed_files"), feed, **kw)


def _journal(spark, base_dir, feed) -> DataFrame:
    """Journal of ``feed`` with hidden ordering columns."""
    if feed == "card":
        return card_plan.card_journal(_card(spark, base_dir))
    return hotel_plan.hotel_journal(_hotel(spark, base_dir, feed))


def _journals(spark, base_dir) -> dict[str, DataFrame]:
    return {f: _journal(spark, base_dir, f) for f in FEEDS}


def _line_tables(spark, base_dir) -> dict[str, DataFrame]:
    return {f: _t(spark, base_dir, LINE_TABLES[f]) for f in FEEDS}


def _written_journal(spark, base_dir, feed) -> DataFrame:
    """Build, write (with counts) and read back one journal."""
    path = scratch_path(spark, f"{feed}_journal")
    write_journal(visible(_journal(spark, base_dir, feed)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- journals and legs


def card_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card journal: validated, written as a table, entry counts logged."""
    return _written_journal(spark, base_dir, "card")


def hotel_invoice_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel invoice journal: checked, written as a table, entry counts logged."""
    return _written_journal(spark, base_dir, "hotel_invoice")


def hotel_expense_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel expense journal: checked, written as a table, entry counts logged."""
    return _written_journal(spark, base_dir, "hotel_expense")


def card_journal_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older card journal variant (no supplier id, raw invoice numbers), written as a table."""
    journal = visible(card_plan.card_journal(_card(spark, base_dir), card_plan.BASIC))
    path = scratch_path(spark, "card_journal_basic")
    write_journal(journal, path)
    return spark.read.parquet(path)


# Cells the header legs read; loading only these keeps the line shuffle narrow.
CARD_HEADER_CELLS = ("invoice_no", "invoice_date", "item_no", "gross_amount", "tax_sc", "net_amount_sc")
HOTEL_HEADER_CELLS = {
    "hotel_invoice": ("invoice_number", "invoice_date", "net_bc", "vat_bc", "gross_bc", "vat_rate"),
    "hotel_expense": ("invoice_number", "receipt", "payment_receipts", "service_code", "receipt_date",
                      "position_number", "name", "service_description_1", "net_bc", "vat_bc", "gross_bc",
                      "net_sc", "vat_sc", "gross_sc", "vat_rate"),
}


def card_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable leg of the card journal: one credit per card invoice, each item counted once."""
    feed = _card(spark, base_dir, columns=CARD_HEADER_CELLS)
    return visible(card_plan.card_header_legs(feed, legs=(PAYABLE_LEG,)))


def card_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax leg of the card journal: one input-tax line per card invoice over all its lines."""
    feed = _card(spark, base_dir, columns=CARD_HEADER_CELLS)
    return visible(card_plan.card_header_legs(feed, legs=(TAX_LEG,)))


def card_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense leg of the card journal: one coded line per card line."""
    return visible(card_plan.card_details(_card(spark, base_dir)))


def _hotel_legs(spark, base_dir, feed, kind):
    if kind == "details":
        return visible(hotel_plan.hotel_details(_hotel(spark, base_dir, feed)))
    feed_lines = _hotel(spark, base_dir, feed, columns=HOTEL_HEADER_CELLS[feed])
    leg = PAYABLE_LEG if kind == "payables" else TAX_LEG
    return visible(hotel_plan.hotel_header_legs(feed_lines, legs=(leg,)))


def hotel_invoice_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable leg of the hotel invoice journal: one credit per hotel invoice."""
    return _hotel_legs(spark, base_dir, feed="hotel_invoice", kind="payables")

def hotel_invoice_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax leg of the hotel invoice journal: one tax line per hotel invoice."""
    return _hotel_legs(spark, base_dir, feed="hotel_invoice", kind="tax")

def hotel_invoice_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense leg of the hotel invoice journal: one coded line per invoice position."""
    return _hotel_legs(spark, base_dir, feed="hotel_invoice", kind="details")

def hotel_expense_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable leg of the hotel expense journal, labelled by the first receipt."""
    return _hotel_legs(spark, base_dir, feed="hotel_expense", kind="payables")

def hotel_expense_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax leg of the hotel expense journal: one tax line per collective invoice."""
    return _hotel_legs(spark, base_dir, feed="hotel_expense", kind="tax")

def hotel_expense_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense leg of the hotel expense journal: one line per receipt line, own reference."""
    return _hotel_legs(spark, base_dir, feed="hotel_expense", kind="details")


# ---------------------------------------------------------------- line-level rules


def parse_card_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card amounts read the comma way: thousands dots make a value unreadable."""
    return lines_plan.parsed_amounts(_t(spark, base_dir, "card_lines"), lines_plan.CARD_AMOUNTS, "comma")


def parse_hotel_invoice_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel invoice amounts read the comma way."""
    return lines_plan.parsed_amounts(_t(spark, base_dir, "hotel_invoice_lines"),
                                     lines_plan.HOTEL_INVOICE_AMOUNTS, "comma")


def parse_expense_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel expense amounts read the grouped way: thousands dots dropped first."""
    return lines_plan.parsed_amounts(_t(spark, base_dir, "hotel_expense_lines"),
                                     lines_plan.EXPENSE_AMOUNTS, "grouped")


def parse_hotel_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel invoice and receipt dates as dates; invalid text becomes null."""
    return lines_plan.parse_hotel_dates(_t(spark, base_dir, "hotel_invoice_lines"),
                                        _t(spark, base_dir, "hotel_expense_lines"))


def card_date_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card lines whose invoice date would stop the card journal."""
    return lines_plan.card_date_check(_t(spark, base_dir, "card_lines"))


def card_account_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card lines whose supplied account is not a whole number and would stop the journal."""
    return lines_plan.card_account_check(_t(spark, base_dir, "card_lines"))


def expense_currency_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense billing amounts with missing values taken from sales currency."""
    return lines_plan.expense_currency_fallback(_t(spark, base_dir, "hotel_expense_lines"),
                                                _t(spark, base_dir, "feed_files"))


def card_project_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card project numbers as booked: NO blanked, long numbers dashed."""
    return lines_plan.card_project_codes(_t(spark, base_dir, "card_lines"))


def hotel_project_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel project numbers as booked: exact NO and missing blanked, long numbers dashed."""
    return lines_plan.hotel_project_codes(_t(spark, base_dir, "hotel_invoice_lines"),
                                          _t(spark, base_dir, "hotel_expense_lines"))


def incomplete_project_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card project numbers as the coding review prints them, short ones flagged."""
    return lines_plan.incomplete_project_flags(_t(spark, base_dir, "card_lines"))


def card_line_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking text of every card line."""
    return lines_plan.card_line_descriptions(_t(spark, base_dir, "card_lines"))


def hotel_line_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking text of every hotel invoice and expense line."""
    return lines_plan.hotel_line_descriptions(_t(spark, base_dir, "hotel_invoice_lines"),
                                              _t(spark, base_dir, "hotel_expense_lines"),
                                              _t(spark, base_dir, "feed_files"))


def receipt_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt reference that stands as invoice number on expense lines."""
    return lines_plan.receipt_references(_t(spark, base_dir, "hotel_expense_lines"))


def card_account_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense account of every card line."""
    return lines_plan.card_account_assignment(_t(spark, base_dir, "card_lines"))


def hotel_account_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense account of every hotel line, from the raw project."""
    return lines_plan.hotel_account_assignment(_t(spark, base_dir, "hotel_invoice_lines"),
                                               _t(spark, base_dir, "hotel_expense_lines"),
                                               _t(spark, base_dir, "feed_files"))


def tax_code_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax code of every line of the three feeds from its VAT rate."""
    return lines_plan.tax_code_assignment(_t(spark, base_dir, "card_lines"),
                                          _t(spark, base_dir, "hotel_invoice_lines"),
                                          _t(spark, base_dir, "hotel_expense_lines"))


def activity_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight or rail signal of every card line, and whether it is blocked."""
    return lines_plan.activity_signals(_t(spark, base_dir, "card_lines"))


def activity_carry_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card activity codes carried forward over the whole ordered card input."""
    return lines_plan.activity_carry_forward(_t(spark, base_dir, "card_lines"),
                                             _t(spark, base_dir, "feed_files"))


def supplied_account_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card lines whose supplied account overrides the project rule."""
    return lines_plan.supplied_account_review(_t(spark, base_dir, "card_lines"))


# ---------------------------------------------------------------- card reports


def card_item_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first line of every card (invoice, item): the lines the payable counts."""
    return reports.card_item_dedup(_card(spark, base_dir, columns=("invoice_no", "item_no", "gross_amount"),
                                         check_required=False))


def repeated_item_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card items spanning several lines, counted gross against all gross."""
    return reports.repeated_items(_card(spark, base_dir, columns=("invoice_no", "item_no", "gross_amount"),
                                        check_required=False))


def collective_invoice_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and gross of every card invoice, to see collective statements."""
    return reports.collective_invoice_profile(
        _card(spark, base_dir, columns=("invoice_no", "item_no", "gross_amount"), check_required=False)
    )


def card_invoice_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card invoice numbers that print alike once spaces are removed."""
    return reports.card_invoice_collisions(_t(spark, base_dir, "card_lines"))


def payables_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payables review: one credit per card invoice with first cardholder, place and merchant."""
    cols = ("invoice_no", "item_no", "gross_amount", *reports.PAYABLE_REPORT_FIELDS)
    return reports.payables_report(_card(spark, base_dir, columns=cols, check_required=False))


def payables_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total and count of the payables review."""
    return reports.payables_total(payables_report(spark, base_dir))


def tax_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax review: card input tax per invoice with first date, place and sales date."""
    cols = ("invoice_no", "item_no", "tax_sc", *reports.TAX_REPORT_FIELDS)
    return reports.tax_report(_card(spark, base_dir, columns=cols, check_required=False))


def coding_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-coding review of card lines before posting."""
    cols = ("invoice_no", "invoice_date", "item_no", "type", "service_line2", "project_no",
            "action_no", "cost_centre", "name", "travel_date")
    return reports.coding_review(_card(spark, base_dir, columns=cols, check_required=False))


def invoice_first_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """First non-null header field values per hotel expense invoice."""
    return reports.invoice_first_values(_hotel(spark, base_dir, "hotel_expense", check_required=False))


# ---------------------------------------------------------------- register and cells


def duplicate_upload_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files uploaded more than once under the same name."""
    return reports.duplicate_uploads(_t(spark, base_dir, "feed_files"))


def upload_order_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads registered earlier than an upload before them in sequence."""
    return reports.upload_order_anomalies(_t(spark, base_dir, "feed_files"))


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, lines and header names seen per feed."""
    return reports.feed_profile(_t(spark, base_dir, "feed_files"), _line_tables(spark, base_dir))


def null_token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells holding a null spelling, and null cells, per table and column."""
    return reports.null_token_report(_line_tables(spark, base_dir))


def empty_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns null in every line or blank in every line."""
    return reports.empty_column_report(_line_tables(spark, base_dir))


def lines_without_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without an invoice number and their detail amount, per feed."""
    return reports.lines_without_invoice(_line_tables(spark, base_dir), _t(spark, base_dir, "feed_files"))


def _all_headers(spark, base_dir, feeds) -> DataFrame:
    """(file_id, feed, upload_seq, header) of register files and parsed uploads."""
    registered = _t(spark, base_dir, "feed_files").select("file_id", "feed", "upload_seq", "header")
    uploaded = header_frame(_t(spark, base_dir, "feed_text")).select("file_id", "feed", "upload_seq", "header")
    return registered.unionByName(uploaded).where(F.col("feed").isin(*feeds))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header layouts per feed with their file counts and upload range."""
    headers = _all_headers(spark, base_dir, FEEDS + ("card_export",))
    return headers.groupBy("feed", "header").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("upload_seq").alias("first_upload_seq"),
        F.max("upload_seq").alias("last_upload_seq"),
    )


def required_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required headers each uploaded or registered file lacks."""
    return incomplete_files(_all_headers(spark, base_dir, FEEDS))


def card_header_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card headers with Order No and Action No renamed by substring."""
    headers = _all_headers(spark, base_dir, ("card",))
    name = F.col("raw_header")
    for old, new in CARD_HEADER_RENAMES:
        name = F.replace(name, F.lit(old), F.lit(new))
    return headers.select("file_id", F.posexplode("header").alias("position", "raw_header")).select(
        "file_id", F.col("position").cast("int"), "raw_header", name.alias("name")
    )


def translate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel and export headers translated to English."""
    registered = _t(spark, base_dir, "feed_files").select("file_id", "feed", "header").where(
        F.col("feed").isin("hotel_invoice", "hotel_expense")
    )
    uploaded = header_frame(_t(spark, base_dir, "feed_text")).select("file_id", "feed", "header").where(
        F.col("feed").isin("hotel_invoice", "hotel_expense", "card_export")
    )
    exploded = registered.unionByName(uploaded).select(
        "file_id", "feed", F.posexplode("header").alias("position", "raw_header")
    )
    english = F.lit(None).cast("string")
    for feed, mapping in TRANSLATION_MAPS.items():
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        english = F.when(F.col("feed") == feed, F.element_at(m, F.col("raw_header"))).otherwise(english)
    name = (
        F.when(F.col("raw_header") == "", F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
        .otherwise(F.coalesce(english, F.col("raw_header")))
    )
    return exploded.select("file_id", F.col("position").cast("int"), "raw_header",
                           name.alias("english_name"))


# ---------------------------------------------------------------- across journals


def journal_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable, tax, detail and total entry counts of each journal."""
    return reports.journal_summary({
        "card": _card(spark, base_dir, columns=("invoice_no", "action_no")),
        **{f: _hotel(spark, base_dir, f, columns=("invoice_number",)) for f in ("hotel_invoice", "hotel_expense")},
    })


def posting_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """All journal rows with their feed and kind (payable, tax or detail)."""
    return reports.tagged_journals(_journals(spark, base_dir), with_kind=True)


def ledger_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All journals as one ledger, written as a table and read back."""
    return _written_ledger(spark, _journals(spark, base_dir))


def _written_ledger(spark, journals) -> DataFrame:
    path = scratch_path(spark, "ledger")
    ledger = reports.tagged_journals(journals, date_name="posting_date")
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def reupload_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries that take files uploaded twice out of the ledger, written as a table."""
    files, lines = _t(spark, base_dir, "feed_files"), _line_tables(spark, base_dir)
    path = scratch_path(spark, "repeated_uploads")
    corrections.repeated_uploads(files, lines).write.parquet(path)
    repeats = spark.read.schema("file_id bigint").parquet(path)
    booked, right = corrections.affected_entries(files, lines, repeats)
    out = scratch_path(spark, "reupload_corrections")
    entries = corrections.correction_entries(*(reports.tagged_journals(j, date_name="posting_date") for j in (booked, right)))
    entries.write.parquet(out)
    return spark.read.schema(entries.schema).parquet(out)


def ledger_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries to add to and reverse in the general ledger after each upload day, written with one partition a day."""
    changes = history.daily_changes(_line_tables(spark, base_dir), _t(spark, base_dir, "feed_files"))
    path = scratch_path(spark, "ledger_daily_changes")
    changes.write.partitionBy("upload_day").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def ledger_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger entry with the reasons that hold it back; none for entries that can be posted.

    Card dates and accounts that would stop the journal count as missing. The
    entries are written as two tables: ``held=false``, the ledger to load, and
    ``held=true``, the quarantine.
    """
    entries = {f: release.card_entries(_card(spark, base_dir)) if f == "card" else release.hotel_entries(_hotel(spark, base_dir, f))
               for f in FEEDS}
    # An invoice's reasons come from all its entries, so entries are read several times.
    entries = {f: stored(e, f"{f}-entries") for f, e in entries.items()}
    ledger = reports.tagged_journals({f: release.with_holds(e) for f, e in entries.items()}, date_name="posting_date")
    ledger = ledger.select(*[c for c in ledger.columns if c not in ("invoice_number", "holds")], "invoice_number", "holds")
    path = scratch_path(spark, "ledger_release")
    ledger.withColumn("held", F.size("holds") > 0).write.partitionBy("held").parquet(path)
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger.columns)


def posting_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger entry's statement lines, with what each adds to its amount."""
    trail = corrections.card_trail(_card(spark, base_dir))
    for feed in ("hotel_invoice", "hotel_expense"):
        trail = trail.unionByName(corrections.hotel_trail(_hotel(spark, base_dir, feed)))
    return trail


def unbooked_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money per invoice that the comma rule can't read and the journals therefore lack."""
    card = _card(spark, base_dir, columns=("invoice_no", "item_no", "gross_amount", "tax_sc", "net_amount_sc"), check_required=False)
    hotel = _hotel(spark, base_dir, "hotel_invoice", columns=("invoice_number", "gross_bc", "vat_bc", "net_bc"), check_required=False)
    return corrections.unbooked_amounts(card).unionByName(corrections.unbooked_amounts(hotel))


def trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per feed, account, posting type, tax code and month."""
    ledger = reports.tagged_journals(_journals(spark, base_dir), date_name="posting_date")
    return reports.trial_balance(ledger)


def cost_centre_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail totals per feed, cost centre and account."""
    return reports.cost_centre_totals(_journals(spark, base_dir))


def tax_code_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail totals and entries per feed, tax code and month."""
    return reports.tax_code_totals(_journals(spark, base_dir))


def journal_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw invoices whose journal lines do not sum to zero."""
    return reports.journal_balance_check(
        _card(spark, base_dir, columns=("invoice_no", "item_no", "gross_amount", "tax_sc",
                                        "net_amount_sc", "invoice_date"), check_required=False),
        _hotel(spark, base_dir, "hotel_invoice", check_required=False),
        _hotel(spark, base_dir, "hotel_expense", check_required=False),
    )


# ---------------------------------------------------------------- delivery order


def _order():
    """Delivery order: payables, then tax lines (by raw invoice), then details."""
    return [F.col(c) for c in ORDER_COLUMNS]


def journal_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card journal numbered in delivery order (payables, tax lines, details)."""
    numbered = card_plan.card_journal_in_order(_card(spark, base_dir))
    return _positioned(numbered)


def _positioned(df):
    return visible(df).select("position", *[c for c in visible(df).columns if c != "position"])


def journal_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten rows of the card journal in delivery order."""
    return _positioned(head(_journal(spark, base_dir, "card"), _order(), 10))


def journal_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last five rows of the card journal in delivery order."""
    return _positioned(tail(_journal(spark, base_dir, "card"), _order(), 5))


def journal_slice(spark: SparkSession, base_dir: str, start: int = 2, stop: int = 7) -> DataFrame:
    """Rows at zero-based positions [start, stop) of the card journal in delivery order."""
    return _positioned(slice_rows(_journal(spark, base_dir, "card"), _order(), start, stop))


# ---------------------------------------------------------------- uploads


def _scan(spark, base_dir, feed):
    out = scratch_path(spark, f"{feed}_scan")
    scanned = files_plan.scan_uploads(spark, _t(spark, base_dir, "feed_text"), feed, out)
    return spark.read.parquet(scanned.lines_path)


def card_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded card files read into lines and written as a table."""
    return _scan(spark, base_dir, feed="card")

def hotel_invoice_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded hotel invoice files read into lines and written as a table."""
    return _scan(spark, base_dir, feed="hotel_invoice")

def hotel_expense_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded hotel expense files read into lines and written as a table."""
    return _scan(spark, base_dir, feed="hotel_expense")


def _files_to_journal(spark, base_dir, feed):
    out = scratch_path(spark, f"{feed}_files_to_journal")
    run = files_plan.files_to_journal(spark, _t(spark, base_dir, "feed_text"), feed, out)
    return spark.read.parquet(run.journal_path)


def card_files_to_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole card job from uploaded files: read, check, book, write, export, count."""
    return _files_to_journal(spark, base_dir, feed="card")

def hotel_invoice_files_to_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole hotel invoice job from uploaded files."""
    return _files_to_journal(spark, base_dir, feed="hotel_invoice")

def hotel_expense_files_to_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole hotel expense job from uploaded files."""
    return _files_to_journal(spark, base_dir, feed="hotel_expense")


def card_export_journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide German card exports booked as a card journal, written as a table."""
    out = scratch_path(spark, "card_export_journal")
    log.info("card export journal: %s", files_plan.book_card_exports(spark, _t(spark, base_dir, "feed_text"), out))
    return spark.read.parquet(f"{out}/journal")


def mixed_uploads_to_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """All uploads booked to one ledger; each file's header tells its feed, and unknown files are set aside."""
    out = scratch_path(spark, "mixed_uploads")
    journals = files_plan.book_uploads(spark, _t(spark, base_dir, "feed_text"), out)
    if not journals:
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in ledger_stream.LEDGER_TYPES))
    return _written_ledger(spark, journals)


def clean_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All German exports with English headers and without empty columns."""
    return files_plan.clean_feeds(spark, _t(spark, base_dir, "feed_text"))


def cleaned_feed_export(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the cleaned feeds in ``folder`` in place of what it held, and read them back.

    Without a folder a fresh one is taken.
    """
    folder = folder or scratch_path(spark, "cleaned_feed")
    publish_version(clean_feed(spark, base_dir), folder)
    return read_published(spark, folder)


def journal_export(spark: SparkSession, base_dir: str, rows_per_book: int = SHEET_ROW_LIMIT - 1) -> DataFrame:
    """Export all three journals as workbooks; returns one row per written workbook."""
    root = scratch_path(spark, "journal_export")
    out = None
    for feed in FEEDS:
        sheet = files_plan.SHEETS[feed]
        export_workbooks(stored(_journal(spark, base_dir, feed), f"{feed}-export"), f"{root}/{feed}", sheet, _order(),
                         headings=JOURNAL_HEADINGS, rows_per_book=rows_per_book)
        books = list_workbooks(spark, f"{root}/{feed}").select(
            F.lit(feed).alias("feed"), F.lit(sheet).alias("sheet"), "path", F.col("length").alias("bytes"))
        out = books if out is None else out.union(books)
    return out


def journal_delivery(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Deliver all journals as workbooks in ``folder`` and return what was delivered.

    The delivery replaces the folder's earlier one as a whole, or not at all if
    a journal fails. Without a folder a fresh one is taken.
    """
    return deliver(_journals(spark, base_dir), files_plan.SHEETS, folder or scratch_path(spark, "delivery"))


# ---------------------------------------------------------------- per upload day


def _daily(spark, base_dir, feed):
    """Each upload day's files journaled alone, written partitioned by day."""
    scope = ("upload_day",)
    if feed == "card":
        journal = card_plan.card_journal(_card(spark, base_dir, scope=scope))
    else:
        journal = hotel_plan.hotel_journal(_hotel(spark, base_dir, feed, scope=scope))
    path = scratch_path(spark, f"daily_{feed}")
    write_journal(visible(journal), path, partition_by=scope)
    written = spark.read.parquet(path)
    return written.select("upload_day", *[c for c in written.columns if c != "upload_day"])


def daily_card_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card journal per upload day, each day's files booked alone."""
    return _daily(spark, base_dir, feed="card")

def daily_hotel_invoice_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel invoice journal per upload day, each day's files booked alone."""
    return _daily(spark, base_dir, feed="hotel_invoice")

def daily_hotel_expense_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel expense journal per upload day, each day's files booked alone."""
    return _daily(spark, base_dir, feed="hotel_expense")


# ---------------------------------------------------------------- streams


def _stream(spark, base_dir, feed, state_dir):
    """Run the feed's journal stream over the tables until caught up.

    A run with an earlier run's ``state_dir`` resumes where that one stopped;
    without one, a fresh folder is taken and everything is read.
    """
    return run_until_caught_up(spark, base_dir, feed, state_dir or scratch_path(spark, f"{feed}_journal_stream"))


def card_journal_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Card journal kept current by a restartable stream over arriving lines and files."""
    return _stream(spark, base_dir, "card", state_dir)


def hotel_invoice_journal_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hotel invoice journal kept current by a restartable stream."""
    return _stream(spark, base_dir, "hotel_invoice", state_dir)


def hotel_expense_journal_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hotel expense journal kept current by a restartable stream."""
    return _stream(spark, base_dir, "hotel_expense", state_dir)


def journal_stream_incremental(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """One ledger of all feeds, kept current by a restartable stream that redoes only what new lines touch.

    A run with an earlier run's ``state_dir`` resumes where that one stopped.
    """
    return ledger_stream.run_until_caught_up(spark, base_dir, state_dir or scratch_path(spark, "ledger_stream"))


# ---------------------------------------------------------------- audits


def vat_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card lines whose tax is not net times VAT rate to the cent."""
    return audits.vat_consistency(_t(spark, base_dir, "card_lines"))


def foreign_currency_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense lines whose billing and sales-currency amounts differ."""
    return audits.foreign_currency_receipts(_t(spark, base_dir, "hotel_expense_lines"))


def stale_invoice_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card lines dated more than 90 days before their upload day, or after it."""
    return audits.stale_invoice_dates(_t(spark, base_dir, "card_lines"), _t(spark, base_dir, "feed_files"))
