"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

from ledgerkit.llm import near_dedup


def brute(texts, size, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and both * 100 >= percent * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_equals_brute_force(documents):
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdeé", k=4)) for _ in range(300)]
    texts = []
    for _ in range(12):
        base = pick.choices(vocabulary, k=pick.choice([600, pick.randint(4, 150), pick.randint(4, 150)]))
        for _ in range(pick.randint(1, 14)):
            copy = list(base)
            for _ in range(pick.randint(0, max(7, len(copy) // 25))):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(pick.choice([" ", "\n"]).join(copy))
    texts += [None, "", " ", "one", "ONE", "one two", "two one", texts[0].upper(), texts[3], texts[3]]
    for size, percent in ((3, 85), (5, 80)):
        rows = near_dedup.near_duplicates(documents(texts), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute(texts, size, percent)


def test_empty_table_and_null_ids(documents):
    assert near_dedup.near_duplicates(documents(["x"]).limit(0)).collect() == []
    rows = near_dedup.near_duplicates(documents([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True)]


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b")
    assert {(r.id, r.component) for r in near_dedup.components(links).collect()} == {(i, 0) for i in range(41)}
