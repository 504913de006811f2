"""Counts against plain string handling; trees against held-out rows and their directions."""

import random
import re
from collections import Counter

import numpy as np

from ledgerkit.llm import quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(documents):
    pick = random.Random(5)
    parts = ["the ", "é", "a b c ", "\n", "# ", "😀 ", "Tag\n", " \t", "x|y "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 90))) for _ in range(150)] + [None, "", "\n\n", "a\na", "a\na\n", "word " * 60]
    rows = {r.doc_id: r for r in quality.judge(documents(texts), None).collect()}
    for i, text in enumerate(texts):
        expected = brute(text)
        assert tuple(rows[i][name] for name in quality.COUNTS) == expected, (i, text)
        assert rows[i].kept != rows[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert quality.judge(documents(["x"]).limit(0), None).collect() == []


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)).astype(int)
    trees = quality.fit_trees(x[:3000], y[:3000], [-1, 0, 0])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    steps = np.linspace(0, 1, 50)
    for row in x[:50]:
        scores = trees.score(np.column_stack([steps, np.full(50, row[1]), np.full(50, row[2])]))
        assert (np.diff(scores) <= 1e-12).all()


def test_fit_separates_labelled_documents(spark, documents):
    # Made-up texts: plain prose is labelled good, symbol-laden text bad.
    pick = random.Random(2)
    words = lambda mark: " ".join("".join(pick.choices("abcdefgh", k=5)) + mark for _ in range(80))
    docs = documents([words("###" if i % 4 == 0 else "") for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    trees = quality.fit(docs, labels)
    assert all(r.kept == (r.doc_id % 4 > 0) for r in quality.judge(docs, trees).collect())
    assert quality.fit(docs, labels.limit(0)) is None
