"""Manifests equal a tree built by hand, and witnesses find altered rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(rows):
    """Leaf, subroot, root and siblings of every row, level by level over plain lists."""

    def up(level):
        """The top digest, and for each digest the (before, after) steps that lead there."""
        steps, where = [[] for _ in level], list(range(len(level)))
        while len(level) > 1:
            for i, w in enumerate(where):
                run = level[w // 8 * 8 : w // 8 * 8 + 8]
                steps[i].append(("".join(run[: w % 8]), "".join(run[w % 8 + 1 :])))
            where = [w // 8 for w in where]
            level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        return level[0], steps

    leaf = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    first = lambda v: (v is not None, v)
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: sorted((first(r[0]), leaf(r)) for r in rows if r[1] == lang) for lang in langs}
    tops = {lang: up([d for _, d in t]) for lang, t in trees.items()}
    root, over = up([tops[lang][0] for lang in langs])
    return sorted((i[1] is not None, i[1], d, tops[lang][0], root, steps + more)
                  for lang, more in zip(langs, over) for (i, d), steps in zip(trees[lang], tops[lang][1]))


@pytest.mark.parametrize("levels", [1, 4])
def test_equal_to_a_tree_built_by_hand(spark, levels):
    rows = [(i, "en", f"text {i}") for i in range(75)]
    rows += [(i, lang, "Ä\n" * i) for i, lang in enumerate(["de", None, "", "é", "z", "fr", None, "de", "a", "b", "c", "d"])]
    rows += [(5, "en", "text 5"), (None, "en", None), (10**12, None, ""), (7, "en", "x" * 100000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as tree", "'x' as id").repartition(5)
    found = merkle.manifest(docs, COLUMNS, "lang", "doc_id", [F.col("id")], block_levels=levels)
    assert found.columns == ["doc_id", "id", "leaf", "subroot", "root", "witness"]
    got = sorted((r.doc_id is not None, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found.collect())
    assert got == by_hand(rows)


def test_witness_tells_altered_rows(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "doc_id long, lang string, text string")
    altered = merkle.leaf_digest(COLUMNS, text=F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    proved = merkle.manifest(docs, COLUMNS, "lang", "doc_id", [altered.alias("now")])
    same = proved.select("doc_id", (merkle.folded(F.col("now"), F.col("witness")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in same.collect() if not r.same} == set(range(0, 20, 3))


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    row = merkle.manifest(docs, COLUMNS, "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root == digest("1:1--") and row.witness == []
    assert merkle.manifest(docs.limit(0), COLUMNS, "lang", "doc_id").collect() == []
