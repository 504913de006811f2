"""Money, rate, code and date parsing.

Two amount styles exist. The *comma* style (card and hotel invoice feeds)
turns every ``,`` into ``.`` and reads the result, so a value with thousands
dots (``1.070,00``) becomes unreadable and null. The *grouped* style (hotel
expense feed) first drops every ``.``, so ``1.070,00`` is 1070 and ``12.5``
is 125. Money is exact: ``decimal(18,4)`` per cell, sums in ``decimal(28,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# day.month.year with one or two digits for day and month and four for the year.
_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
# An optional sign, digits and an optional all-zero fraction.
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def parse_comma_amount(c: Column) -> Column:
    """Comma style: ``,`` becomes ``.``, then a signed decimal or null."""
    return F.translate(c, ",", ".").try_cast(AMOUNT_TYPE)


def parse_grouped_amount(c: Column) -> Column:
    """Grouped style: drop every ``.``, ``,`` becomes ``.``, then read."""
    return F.translate(c, ",.", ".").try_cast(AMOUNT_TYPE)


def parse_amount(c: Column, style: str) -> Column:
    if style == "comma":
        return parse_comma_amount(c)
    if style == "grouped":
        return parse_grouped_amount(c)
    raise ValueError(f"unknown amount style {style!r}")


def parse_day_month_year(c: Column) -> Column:
    """Lenient ``d.M.yyyy`` date: impossible dates and other layouts give null."""
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "d.M.yyyy"))


def invalid_day_month_year(c: Column) -> Column:
    """True for a non-null value that is not a valid ``d.M.yyyy`` date."""
    return c.isNotNull() & parse_day_month_year(c).isNull()


def strict_day_month_year(c: Column, what: str = "date") -> Column:
    """As :func:`parse_day_month_year`, but an invalid non-null value fails the job."""
    parsed = parse_day_month_year(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def is_whole_number(c: Column) -> Column:
    return c.rlike(_WHOLE_NUMBER)


def parse_whole_number(c: Column) -> Column:
    """Integer text (``6300``, ``+12``, ``6300.0``) as bigint; anything else null."""
    return F.when(
        is_whole_number(c),
        c.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def strict_whole_number(c: Column, what: str = "code") -> Column:
    """As :func:`parse_whole_number`, but a value that is no integer, or too long for one, fails the job."""
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        parse_whole_number(c).isNotNull(), parse_whole_number(c)
    ).otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("bigint"))
