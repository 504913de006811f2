"""Language on held-out texts; pseudonyms keep format, validity and links."""

import random
import re

from pyspark.sql import functions as F

from ledgerkit.llm import language, pseudonyms


def test_languages_of_held_out_texts(documents):
    # Made-up texts from the syllables of two invented languages.
    pick = random.Random(6)
    parts = {"aa": ["the", "ing", "er", "ou"], "bb": ["ción", "que", "los", "ña"]}
    text = lambda lang: " ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(30))
    langs = [pick.choice(["aa", "bb"]) for _ in range(400)]
    texts = [text(x) for x in langs] + [None, "", "12 !?", "ж"]
    docs = documents(texts)
    known = docs.where("doc_id < 300").withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), (F.col("doc_id") + 1).cast("int")))
    rows = {r.doc_id: r for r in language.identify(docs, language.fit(known)).collect()}
    assert sum(rows[i].lang_pred == langs[i] for i in range(300, 400)) >= 98
    assert [rows[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3 and rows[403].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.fit(known.limit(0)) is None


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms(documents):
    # Made-up personal data; the card numbers are public test numbers.
    texts = ["pay 4111 1111 1111 1111 or 4111111111111111.", "not 4111111111111112", "call +1 (017) 555-7713 now", "from 10.0.200.3, not 10.0.300.3",
             "born 1980-02-29 or 31.12.1999 not 2021-02-30", "mail a.b@mail7.example.com,", 'token = "%s" end' % ("ab12" * 10), None, "", "plain"]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(texts), "k").collect()}
    cards = re.findall(r"[\d ]{16,}\d", out[0])
    assert len(cards) == 2 and all(map(luhn, cards)) and "4111" not in out[0]
    assert re.sub(r"\D", "", cards[0]) == re.sub(r"\D", "", cards[1])
    assert [out[i] for i in (1, 7, 8, 9)] == [texts[i] for i in (1, 7, 8, 9)]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} now", out[2]) and out[2] != texts[2]
    assert re.fullmatch(r"from (\d+\.){3}\d+, not 10\.0\.300\.3", out[3]) and out[3] != texts[3]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d or \d\d\.\d\d\.\d{4} not 2021-02-30", out[4]) and "1980-02-29" not in out[4]
    assert "mail7" not in out[5] and re.fullmatch(r'token = "[0-9a-f]{40}" end', out[6]) and "ab12ab12" not in out[6]


def test_cards_beside_other_numbers(documents):
    # Made-up texts around public test card numbers.
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = [card, other, f"{card} 12/27", f"no 12 {card} 123", f"1234567 {card} {other} 99", f"{card} 2024-05-01", f"{card} 10.0.0.1", f"{card} 12th", "1234 5678 9012 3456 12"]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(texts), "k").collect()}
    a, b = out[0], out[1]
    assert a != card and b != other and luhn(a) and luhn(b)
    assert [out[i] for i in (2, 3, 4, 7, 8)] == [f"{a} 12/27", f"no 12 {a} 123", f"1234567 {a} {b} 99", f"{a} 12th", texts[8]]
    assert out[5].startswith(f"{a} ") and "2024-05-01" not in out[5] and out[6].startswith(f"{a} ") and "10.0.0.1" not in out[6]


def test_very_long_mail_domain(documents):
    # A made-up address with 50,000 domain parts.
    out = pseudonyms.pseudonymise(documents(["to x@a" + ".a" * 50000 + " end"]), "k").first().text
    assert re.fullmatch(r"to p[0-9a-f]{12}@example\.invalid end", out)


def test_key_comes_from_the_session_or_is_drawn(spark):
    assert pseudonyms.corpus_key(spark) != pseudonyms.corpus_key(spark)
    spark.conf.set("spark.ledgerkit.pseudonymKey", "own")
    try:
        assert pseudonyms.corpus_key(spark) == "own"
    finally:
        spark.conf.unset("spark.ledgerkit.pseudonymKey")


def test_permutation_has_no_collisions(spark):
    value = pseudonyms.permuted(F.col("id"), F.lit(12).cast("long"), F.lit(35).cast("long"), "k")
    assert sorted(r[0] for r in spark.range(420).select(value).collect()) == list(range(420))
