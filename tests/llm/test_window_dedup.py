"""Repeated word windows against a count of every window."""

import random
import re
from collections import Counter

from ledgerkit.llm import window_dedup


def brute(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(i, i + size)}
        yield len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def test_equals_brute_force(documents):
    pick = random.Random(3)
    vocabulary = ["a", "bb", "é", "x y", "longer-than-eight", "c"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", "\n", " \t", "\r"]) for _ in range(n))
    passage = text(12)
    texts = [text(pick.randint(0, 40)) + passage * pick.randint(0, 2) + text(pick.randint(0, 9)) for _ in range(80)]
    texts += [None, "", "  \n", "one", text(9000), "same words again and again " * 3, "same words again and again " * 3]
    for size in (1, 3, 7):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in window_dedup.remove_repeated_windows(documents(texts), size).collect()}
        assert got == dict(enumerate(brute(texts, size)))


def test_empty_table_and_repeated_rows(documents):
    assert window_dedup.remove_repeated_windows(documents(["x"]).limit(0), 2).collect() == []
    rows = window_dedup.remove_repeated_windows(documents([(None, "a b c"), (None, "a b c"), (None, "d")]), 3).collect()
    assert sorted(r.text for r in rows) == ["", "", "d"]
