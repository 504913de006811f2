"""Booking rules: project codes, accounts, tax codes, activity signals and texts.

Each rule is a function from input columns to one output column. The feeds
disagree on purpose in places (the ``650`` rule books 4300 for card lines and
4301 for hotel lines); those differences are part of the chart of accounts
these journals feed and are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cells import NULL_TEXT, is_blank, or_text, remove_spaces, strip_ws

# Ledger accounts and posting constants of the journals.
PAYABLE_ACCOUNT = 1300
TAX_ACCOUNT = 1910
CARD_PROJECT_ACCOUNT = 4300  # card line with a project ending in 650
CARD_DEFAULT_ACCOUNT = 4301  # any other card line
HOTEL_650_ACCOUNT = 4301  # hotel line with a project ending in 650
HOTEL_PROJECT_ACCOUNT = 4300  # hotel line with any other project
HOTEL_NO_PROJECT_ACCOUNT = 6300  # hotel line without a project
HOTEL_ACTIVITY = 110
FLIGHT_ACTIVITY = 100
RAIL_ACTIVITY = 101
CARD_SUPPLIER = 41297
HOTEL_SUPPLIER = 41253
PAYABLE_POSTING = "AP"
LEDGER_POSTING = "GL"

# VAT rate to tax code; any other rate or none gives ZE.
TAX_CODES = {19: "SP", 7: "PL"}
ZERO_TAX_CODE = "ZE"

INCOMPLETE_SUFFIX = " PROJECT NUMBER INC"


def dash_project(p: Column) -> Column:
    """Put the dash into long project numbers.

    16 characters: first 12, ``-0``, last 4. 17 characters: first 14, ``-``,
    last 3. Both give 18 characters; other lengths are unchanged.
    """
    n = F.length(p)
    return (
        F.when(n == 16, F.concat(F.substring(p, 1, 12), F.lit("-0"), F.substring(p, 13, 4)))
        .when(n == 17, F.concat(F.substring(p, 1, 14), F.lit("-"), F.substring(p, 15, 3)))
        .otherwise(p)
    )


def card_project(p: Column, loose_no: bool = True) -> Column:
    """Card project: ``NO`` becomes ``''``, then long numbers get the dash.

    ``loose_no`` matches ``NO`` in any case and with any padding; otherwise
    only the exact text ``NO`` is blanked. Null stays null.
    """
    if loose_no:
        is_no = F.upper(strip_ws(p)) == "NO"
    else:
        is_no = p == "NO"
    return F.when(is_no, F.lit("")).otherwise(dash_project(p))


def hotel_project(p: Column) -> Column:
    """Hotel project: null or exactly ``NO`` becomes ``''``, then the dash rule."""
    return F.when(p.isNull() | (p == "NO"), F.lit("")).otherwise(dash_project(p))


def flagged_project(p: Column) -> Column:
    """Review project: dash rule, and short values other than ``NO`` flagged."""
    return F.when(
        (F.length(p) < 16) & (p != "NO"), F.concat(p, F.lit(INCOMPLETE_SUFFIX))
    ).otherwise(dash_project(p))


def is_flagged_project(p: Column) -> Column:
    return F.coalesce((F.length(p) < 16) & (p != "NO"), F.lit(False))


def derived_card_account(formatted_project: Column) -> Column:
    """Card rule without a supplied account: 4300 for ``...650``, else 4301."""
    return F.when(
        formatted_project.endswith(F.lit("650")), F.lit(CARD_PROJECT_ACCOUNT)
    ).otherwise(F.lit(CARD_DEFAULT_ACCOUNT)).cast("bigint")


def card_account(supplied: Column, formatted_project: Column) -> Column:
    """Supplied account (already an integer column) or the card rule."""
    return F.coalesce(supplied, derived_card_account(formatted_project))


def hotel_account(raw_project: Column) -> Column:
    """Hotel rule on the raw project: 4301 for ``...650``, 4300 otherwise, 6300 if blank."""
    return (
        F.when(raw_project.endswith(F.lit("650")), F.lit(HOTEL_650_ACCOUNT))
        .when(~is_blank(raw_project), F.lit(HOTEL_PROJECT_ACCOUNT))
        .otherwise(F.lit(HOTEL_NO_PROJECT_ACCOUNT))
        .cast("bigint")
    )


def tax_code(rate: Column) -> Column:
    """``SP`` for 19, ``PL`` for 7, ``ZE`` for anything else or null."""
    out = F.when(F.lit(False), F.lit(None))
    for value, code in TAX_CODES.items():
        out = out.when(rate == value, F.lit(code))
    return out.otherwise(F.lit(ZERO_TAX_CODE))


def activity_signal(type_: Column, service: Column) -> Column:
    """Flight (100) or rail (101) signal of a card line, or null.

    ``FL`` is a flight and ``DO`` rail. ``SO`` (service) is a flight when the
    service text contains ``Flug`` (tested first) and rail when it contains
    ``Bahn``. Tests are case-sensitive.
    """
    return (
        F.when(type_ == "FL", F.lit(FLIGHT_ACTIVITY))
        .when(type_ == "DO", F.lit(RAIL_ACTIVITY))
        .when((type_ == "SO") & service.contains("Flug"), F.lit(FLIGHT_ACTIVITY))
        .when((type_ == "SO") & service.contains("Bahn"), F.lit(RAIL_ACTIVITY))
        .cast("bigint")
    )


def activity_blocked(type_: Column) -> Column:
    """True for a line of another known type: it gets no activity and carries none."""
    return F.coalesce(~type_.isin("FL", "DO", "SO"), F.lit(False))


def card_line_text(
    invoice: Column,
    item: Column,
    name: Column,
    travel_date: Column,
    routing: Column | None,
) -> Column:
    """``{invoice} POS{item} {name} {travel date} {routing}``, stripped at both ends.

    A missing invoice or item prints ``nan``; a missing name, travel date or
    routing prints nothing, so inner double spaces can remain.
    """
    parts = [
        or_text(invoice, NULL_TEXT),
        F.lit(" POS"),
        or_text(item, NULL_TEXT),
        F.lit(" "),
        or_text(name, ""),
        F.lit(" "),
        or_text(travel_date, ""),
    ]
    if routing is not None:
        parts += [F.lit(" "), or_text(routing, "")]
    return strip_ws(F.concat(*parts))


def hotel_line_text(reference: Column, parts: Sequence[tuple]) -> Column:
    """``{reference} POS {position} {name} {service}`` with ``nan`` for gaps.

    ``parts`` lists (separator, column) or (separator, column, present)
    tuples; a part is left out where ``present`` is false, that is where no
    file of the feed carries its header.
    """
    pieces = [or_text(reference, NULL_TEXT)]
    for part in parts:
        sep, col = part[0], part[1]
        piece = F.concat(F.lit(sep), or_text(col, NULL_TEXT))
        if len(part) > 2:
            piece = F.when(part[2], piece).otherwise(F.lit(""))
        pieces.append(piece)
    return F.concat(*pieces)


def receipt_reference(receipt: Column, payment: Column, service_code: Column) -> Column:
    """``{receipt} {payment receipt} {service code}`` with ``nan`` for gaps."""
    return F.concat_ws(
        " ",
        or_text(receipt, NULL_TEXT),
        or_text(payment, NULL_TEXT),
        or_text(service_code, NULL_TEXT),
    )


def compact_invoice(c: Column) -> Column:
    """Card invoice number as printed: every space removed."""
    return remove_spaces(c)
