"""Column rules on small made-up values, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions import cells, coding, numbers


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens(spark):
    got = _eval(spark, ["nan", "NA", "", " ", "None", "x", None, "N/A", "null", "NULL "], cells.null_if_token)
    assert got == [None, None, None, " ", None, "x", None, None, None, "NULL "]


def test_comma_amounts(spark):
    got = _eval(spark, ["226,00", "-50,00", "19,00", "1.070,00", "abc", None, "7"], numbers.parse_comma_amount)
    assert got == [Decimal("226.0000"), Decimal("-50.0000"), Decimal("19.0000"), None, None, None,
                   Decimal("7.0000")]


def test_grouped_amounts(spark):
    got = _eval(spark, ["1.070,00", "7,00", "19", "12.5", "-1.234.567,89"], numbers.parse_grouped_amount)
    assert got == [Decimal("1070.0000"), Decimal("7.0000"), Decimal("19.0000"), Decimal("125.0000"),
                   Decimal("-1234567.8900")]


def test_lenient_dates(spark):
    import datetime as dt

    got = _eval(spark, ["5.3.2024", "05.03.2024", "31.02.2024", "2024-03-05", "1.2.24", None],
                numbers.parse_day_month_year)
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None]


def test_whole_numbers(spark):
    got = _eval(spark, ["6300", "+12", "6300.0", "6300.5", "abc", "-7"], numbers.parse_whole_number)
    assert got == [6300, 12, 6300, None, None, -7]


def test_card_projects(spark):
    got = _eval(spark, ["P123456789012650", "P1234567890123100", " no ", "NO ", "No", "X650", None, "  "],
                coding.card_project)
    assert got == ["P12345678901-02650", "P1234567890123-100", "", "", "", "X650", None, "  "]


def test_exact_no_projects(spark):
    got = _eval(spark, ["NO", " no ", None], lambda c: coding.card_project(c, loose_no=False))
    assert got == ["", " no ", None]


def test_hotel_projects_and_accounts(spark):
    values = ["P123456789012650", "NO", " no", None, "   ", "X650", "P1"]
    assert _eval(spark, values, coding.hotel_project) == [
        "P12345678901-02650", "", " no", "", "   ", "X650", "P1"]
    assert _eval(spark, values, coding.hotel_account) == [4301, 4300, 4300, 6300, 6300, 4301, 4300]


def test_flagged_projects(spark):
    got = _eval(spark, ["X650", "NO", "P123456789012650", None, "P12345678901234567890"], coding.flagged_project)
    assert got == ["X650 PROJECT NUMBER INC", "NO", "P12345678901-02650", None, "P12345678901234567890"]


def test_tax_codes(spark):
    got = _eval(spark, [Decimal("19"), Decimal("7.00"), Decimal("0"), None, Decimal("19.5")], coding.tax_code,
                "decimal(18,4)")
    assert got == ["SP", "PL", "ZE", "ZE", "ZE"]


@pytest.mark.parametrize("type_,service,signal,blocked", [
    ("FL", None, 100, False), ("DO", "x", 101, False), ("SO", "SE Flug Bahn", 100, False),
    ("SO", "SE Bahn", 101, False), ("SO", "flug", None, False), ("HO", "Flug", None, True),
    ("fl", None, None, True), (None, "Flug", None, False),
])
def test_activity_signal(spark, type_, service, signal, blocked):
    df = spark.createDataFrame([(type_, service)], "t string, s string")
    row = df.select(coding.activity_signal(F.col("t"), F.col("s")).alias("a"),
                    coding.activity_blocked(F.col("t")).alias("b")).first()
    assert (row.a, row.b) == (signal, blocked)


def test_card_line_text_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("A 100", "2", "Müller", None, "BER-CGN"), (None, None, None, None, None)],
                               "i string, p string, n string, t string, r string")
    got = [r[0] for r in df.select(coding.card_line_text(
        coding.compact_invoice(F.col("i")), F.col("p"), F.col("n"), F.col("t"), F.col("r"))).collect()]
    assert got == ["A100 POS2 Müller  BER-CGN", "nan POSnan"]


def test_receipt_reference(spark):
    df = spark.createDataFrame([("B1", None, "HTL")], "a string, b string, c string")
    assert df.select(coding.receipt_reference(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "B1 nan HTL"
