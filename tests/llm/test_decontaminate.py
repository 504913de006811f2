"""Passages of items in documents against a search for every window."""

import random
import re

from ledgerkit.llm import decontaminate


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, size):
    wanted = [(str(i), split(t)) for i, t in items]
    pieces = {(tuple(w[k : k + min(size, len(w))]), i) for i, w in wanted if w for k in range(max(1, len(w) - size + 1))}
    for text in texts:
        words, hit, names = split(text), set(), set()
        for piece, name in pieces:
            for k in range(len(words) - len(piece) + 1):
                if tuple(words[k : k + len(piece)]) == piece:
                    hit |= set(range(k, k + len(piece)))
                    names.add(name)
        yield len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)


def check(spark, documents, texts, items, size):
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = decontaminate.find_benchmark_passages(documents(texts), table, size).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in rows}
    assert got == dict(enumerate(brute(texts, items, size)))
    assert all(sum(s.stop - s.start for s in r.spans) == r.n_hit for r in rows)


def test_equals_brute_force(spark, documents, monkeypatch):
    pick = random.Random(11)
    words = ["a", "B", "ccc", "é", "1", "dd"]
    text = lambda low, high: pick.choice([" ", ", ", "-"]).join(pick.choices(words, k=pick.randint(low, high)))
    for size, shortest in ((3, 1), (4, 2), (5, 6)):
        items = [(i, text(shortest, 12)) for i in range(12)] + [(90, None), (91, ""), (92, "?!"), (3, "a b ccc é 1 dd")]
        texts = [text(0, 40) for _ in range(60)] + [None, "", "--", items[0][1], text(3000, 3000)]
        check(spark, documents, texts, items, size)
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
        check(spark, documents, texts, items, size)
        monkeypatch.undo()


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    check(spark, documents, ["a b c"], [(1, None)], 3)
    assert decontaminate.find_benchmark_passages(documents(["x"]), none).first().n_hit == 0
    assert decontaminate.find_benchmark_passages(documents(["x"]).limit(0), none).collect() == []
