"""Replace personal data in texts by pseudonyms of the same format, with Spark's own functions.

Card numbers, phone numbers, IP addresses and dates that pass validation are
permuted within their format by a keyed Feistel network: a card number becomes
another valid card number, a date another date. Equal values get equal
pseudonyms, so they stay linked across documents. Mail addresses and secret
keys become keyed digests in their format.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
_MAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
_SECRET = r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,64}(?![A-Za-z0-9])"
_ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_DATE = r"(?<![0-9.\-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2})(?![0-9]|[.\-][0-9])"
_PHONE = r"\+[0-9]{1,3}[ \-]?\(?[0-9]{2,4}\)?(?:[ \-]?[0-9]{2,4}){2,3}(?![0-9])"
#: Groups of 13 digits or more in all, up to a group that begins another kind of match. Cards are looked for in them.
_CARD = rf"(?<![A-Za-z0-9])(?=[0-9](?:[ \-]?[0-9]){{12}})[0-9]++(?![A-Za-z])(?:[ \-](?!{_MAIL}|{_SECRET}|{_ADDRESS}|{_DATE})[0-9]++(?![A-Za-z]))*+"
#: Numbers as the large card issuers give them out.
_ISSUED = "^(?:4[0-9]{12}(?:[0-9]{3}){0,2}|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}|3[068][0-9]{12}|6[0-9]{15,18})$"
PATTERN = "|".join(f"(?:{p})" for p in (_MAIL, _SECRET, _ADDRESS, _DATE, _PHONE, _CARD))
#: What every match holds. Texts without it aren't searched further.
_HINT = "[0-9@]|[A-Fa-f]{32}"
#: Dates are permuted among the days from 1900-01-01 on: 200 times 365 of them.
_DATE_SPAN = (200, 365)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``: a Feistel network on both digits of that base."""
    given = F.struct(value.alias("value"), high.alias("high"), low.alias("low"))
    return _once(given, lambda g: _network(g["value"], g["high"], g["low"], key))


def _network(value: Column, high: Column, low: Column, key: str) -> Column:

    def turn(state: Column, k: Column) -> Column:
        draw = lambda half: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), k, high, low, half), 256), 1, 15), 16, 10).cast("long")
        left = F.when(k % 2 == 0, F.pmod(state["left"] + F.pmod(draw(state["right"]), high), high)).otherwise(state["left"])
        right = F.when(k % 2 == 1, F.pmod(state["right"] + F.pmod(draw(state["left"]), low), low)).otherwise(state["right"])
        return F.struct(left.alias("left"), right.alias("right"))

    rest = F.pmod(value, low)
    start = F.struct(F.call_function("div", value - rest, low).alias("left"), rest.alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["left"] * low + s["right"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Sum of the digits, every second from the right but one doubled; valid numbers give a multiple of ten."""
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    value = lambda c, i: F.when(i % 2 == 1, F.element_at(F.array(*map(F.lit, doubled)), c.cast("int") + 1)).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, x: total + x)


def _filled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""

    def fill(text: Column, digits: Column) -> Column:
        before = lambda i: F.length(_digits(text.substr(F.lit(1), i)))
        place = lambda c, i: F.when(c.rlike("[0-9]"), digits.substr(before(i) + 1, F.lit(1))).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), place), "")

    return _once(F.struct(text.alias("text"), digits.alias("digits")), lambda g: fill(g["text"], g["digits"]))


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another number of as many digits (18 at most)."""
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")

    def permute(digits: Column) -> Column:
        n = F.length(digits)
        half = F.floor(n / 2).cast("int")
        return F.lpad(permuted(digits.cast("long"), power(n - half), power(half), key).cast("string"), n, "0")

    return _once(digits, permute)


def _cards_replaced(found: Column, card: Callable[[Column], Column]) -> Column:
    """Groups of digits, with ``card`` of each valid card number that starts and ends at group bounds.

    Of overlapping numbers, those that an issuer gives out come first, then the leftmost and longest.
    """
    text = lambda groups, i, n: F.array_join(F.slice(groups, i, n), "")

    def longest(groups: Column, i: Column) -> Column:
        valid = lambda d: F.when(F.length(d).between(13, 19), _luhn(d) % 10 == 0).otherwise(F.lit(False))
        part = lambda n: _once(_digits(text(groups, i, n)), lambda d: F.struct(valid(d).alias("valid"), d.rlike(_ISSUED).alias("issued"), n.alias("n")))
        return F.array_max(F.filter(F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - i + 1)), part), lambda c: c["valid"]))

    def replace(groups: Column, cards: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            here = F.element_at(cards, i)
            rival = F.exists(F.slice(cards, i + 1, here["n"] - 1), lambda c: F.coalesce(c["issued"], F.lit(False)))
            taken = here.isNotNull() & (here["issued"] | ~rival)
            new = F.when(taken, card(text(groups, i, here["n"]))).otherwise(F.element_at(groups, i))
            after = F.struct((i + F.when(taken, here["n"]).otherwise(F.lit(1))).alias("next"), F.concat(state["out"], F.array(new)).alias("out"))
            return F.when(i < state["next"], state).otherwise(after)

        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda s: F.array_join(s["out"], ""))

    groups = F.regexp_extract_all(found, F.lit(r"[0-9]+[ \-]?"), F.lit(0))
    return _once(groups, lambda g: _once(F.transform(F.sequence(F.lit(1), F.size(g)), lambda i: longest(g, i)), lambda c: replace(g, c)))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of ``PATTERN``; matches that fail validation stay."""
    digits = _digits(found)
    digest = F.sha2(F.concat(F.lit(key + "|"), F.lower(found)), 256)
    octets = F.split(found, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x.cast("long"))
    moved = permuted(number, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key)
    address = _once(moved, lambda m: F.concat_ws(".", *[F.shiftright(m, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]))
    iso = F.substring(found, 5, 1) == "-"
    day = F.datediff(F.coalesce(F.try_to_date(found, "yyyy-MM-dd"), F.try_to_date(found, "dd.MM.yyyy")), F.lit("1900-01-01").cast("date")).cast("long")
    other = F.date_add(F.lit("1900-01-01").cast("date"), permuted(day, *[F.lit(n).cast("long") for n in _DATE_SPAN], key).cast("int"))
    body = lambda number: _permuted_digits(number.substr(F.lit(1), F.length(number) - 1), key)
    checked = lambda b: F.concat(b, F.pmod(F.lit(10) - _luhn(F.concat(b, F.lit("0"))) % 10, F.lit(10)).cast("string"))
    card = lambda text: _filled(text, _once(body(_digits(text)), checked))
    country = F.length(F.regexp_extract(found, r"^\+([0-9]{1,3})", 1))
    phone = F.concat(digits.substr(F.lit(1), country), _permuted_digits(digits.substr(country + 1, F.length(digits)), key))
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(_MAIL), F.concat(F.lit("p"), F.substring(digest, 1, 12), F.lit("@example.invalid")))
        .when(whole(_SECRET), F.substring(digest, 1, 64).substr(F.lit(1), F.length(found)))
        .when(whole(_ADDRESS), F.when(F.forall(octets, lambda x: x.cast("int") < 256), address).otherwise(found))
        .when(whole(_DATE), F.when(day.between(0, _DATE_SPAN[0] * _DATE_SPAN[1] - 1), F.when(iso, F.date_format(other, "yyyy-MM-dd")).otherwise(F.date_format(other, "dd.MM.yyyy"))).otherwise(found))
        .when(found.startswith("+"), _filled(found, phone))
        .otherwise(_cards_replaced(found, card))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text_col`` replaced.

    Null and empty texts stay as they are; so does everything that isn't a
    valid number, date or address.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    between = F.split(text, PATTERN, -1)
    swapped = F.concat(F.transform(found, lambda x: pseudonym(x, key)), F.array(F.lit("")))
    whole = F.array_join(F.zip_with(between, swapped, lambda a, b: F.concat(a, b)), "")
    return docs.withColumn(text_col, F.when(text.rlike(_HINT), whole).otherwise(text))


def corpus_key(spark: SparkSession) -> str:
    """The secret that links equal values, from ``spark.ledgerkit.pseudonymKey``.

    Pseudonyms can be undone by whoever knows it. Without that setting each
    call draws a new secret that nobody knows; set one to link several runs.
    """
    return spark.conf.get("spark.ledgerkit.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and whether that changed it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", F.xxhash64("text").alias("before"))
    out = pseudonymise(docs, corpus_key(spark))
    return out.select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))
