"""Repeated byte strings against a count of every string."""

import random
from collections import Counter

import pytest

from ledgerkit.llm import phrase_dedup


def brute(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("size", [12, 20, 48])
def test_equals_brute_force(documents, size):
    pick = random.Random(size)
    words = ["a", "é", " ", "the ", "Zug", "\n", "0", "😀"]
    passages = ["".join(pick.choices(words, k=40)) for _ in range(6)]
    texts = ["".join(pick.choice(passages + words * 3)[pick.randint(0, 9) :] for _ in range(pick.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "x" * 300, "ab" * 200, "x" * size, passages[0], passages[0], texts[0][:-3] + "!" + texts[0][-3:]]
    rows = phrase_dedup.remove_repeated_strings(documents(texts), size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in rows} == dict(enumerate(brute(texts, size)))


def test_empty_table_and_repeated_rows(documents):
    assert phrase_dedup.remove_repeated_strings(documents(["x"]).limit(0)).collect() == []
    rows = phrase_dedup.remove_repeated_strings(documents([(None, "y" * 11 + "z")] * 2), 12).collect()
    assert [(r.n_removed, r.n_spans) for r in rows] == [(12, 1)] * 2
