"""Merkle manifest of a dataset: one digest per row, a root over all, and a witness that proves each row.

Rows of a tree are ordered and stand in runs of eight; each run's digests are
hashed together, and so on up to the tree's root. The roots of all trees form
one more tree. Aligned blocks of rows are appended to in parallel. A block keeps
the subtrees that are still open; each row under them has a partial witness, and
when a run completes, its members' witnesses gain their new siblings. The root
of a block is then appended like a row at the next step, and what it gathers
there extends the witnesses of the whole block.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.positions import with_positions
from ledgerkit.session import checkpoint_dir, ship_package

#: Digests hashed together.
RUN = 8
#: Levels that one task builds: a block holds up to RUN to this power of digests.
BLOCK_LEVELS = 4
#: One step towards the root: the digests that stand before and after the own one in its run.
WITNESS = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[str], **changed: Column) -> Column:
    """SHA-256 over the columns, each as its length in UTF-8 bytes, a colon and its value; ``-`` if null.

    ``changed`` gives columns another value.
    """
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*[part(changed.get(c, F.col(c)).cast("string")) for c in columns]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to. It equals the manifest's root if the row is unchanged."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


class OpenTree:
    """Digests appended one by one, and the partial witness of each."""

    def __init__(self):
        self.open: list[list[tuple[str, int, int]]] = [[]]  # by level: digest, first and last leaf below it
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.before.append([])
        self.after.append([])
        self._add(0, (digest, len(self.before) - 1, len(self.before)))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = "".join(d for d, _, _ in run)
        for k, (digest, start, stop) in enumerate(run):
            before, after = digests[: k * len(digest)], digests[(k + 1) * len(digest) :]
            for i in range(start, stop):
                self.before[i].append(before)
                self.after[i].append(after)
        self._add(level + 1, (hashlib.sha256(digests.encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self, levels: int) -> str:
        """Complete the open runs of this many levels and return the digest on top."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _appended(nodes: pa.Table) -> tuple[pa.Table, OpenTree, str, int]:
    """Nodes of a block in order, their tree, its root, and how many such roots the whole tree has."""
    nodes = nodes.sort_by("position")
    tree = OpenTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    total, levels = nodes["total"][0].as_py(), 0
    while total > 1 and levels < nodes["levels"][0].as_py():
        total, levels = -(-total // RUN), levels + 1
    return nodes, tree, tree.close(levels), total


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes, _, root, total = _appended(nodes)
    first = nodes.slice(0, 1)
    return pa.table({"tree": first["tree"], "position": first["block"], "digest": [root], "total": pa.array([total], pa.int64())})


def _extended(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The witness of each digest of a block: its own steps, then those that the block's root gathered."""
    nodes, tree, _, _ = _appended(nodes)
    steps = above["witness"].combine_chunks().flatten()
    rest = [steps.field(k).to_pylist() for k in (0, 1)]
    sides = [pa.array([x for own in side for x in own + more], pa.string()) for side, more in zip((tree.before, tree.after), rest)]
    ends = pa.array(accumulate((len(own) + len(rest[0]) for own in tree.before), initial=0), pa.int32())
    top = {c: pa.array(above[c].to_pylist() * len(nodes), pa.string()) for c in ("subroot", "root")}
    witness = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
    return pa.table({c: nodes[c] for c in nodes.column_names if c not in ("block", "total", "levels")} | top | {"witness": witness})


def _witnessed(nodes: DataFrame, levels: int, over_trees: bool = False) -> DataFrame:
    """``nodes`` with ``subroot``, the root of their tree, the ``root`` over all trees and the ``witness`` up to it.

    Nodes have ``tree``, ``position`` (from 0), ``digest`` and ``total``, the
    number of nodes of the tree. They are read twice and must not change.
    """
    blocks = nodes.withColumn("block", F.expr(f"position div {RUN**levels}")).withColumn("levels", F.lit(levels))
    roots = blocks.select("tree", "position", "digest", "total", "block", "levels").groupBy("tree", "block").applyInArrow(
        _block_root, "tree long, position long, digest string, total long").checkpoint()
    if not roots.where("total > 1").isEmpty():
        above = _witnessed(roots, levels, over_trees)
    elif over_trees:
        above = roots.select("*", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    else:  # each tree has its root: they are appended to the tree over all trees
        ranked = with_positions(roots.drop("position"), [F.col("tree")], "at")
        members = ranked.select(F.lit(0).cast("long").alias("tree"), (F.col("at") - 1).alias("position"), "digest",
                                F.lit(roots.count()).alias("total"), F.col("tree").alias("member"))
        above = _witnessed(members, levels, True).select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("position"),
                                                 F.col("digest").alias("subroot"), "root", "witness")
    above = above.select("tree", F.col("position").alias("block"), "subroot", "root", "witness")
    types = {f.name: f.dataType.simpleString() for f in nodes.schema.fields if f.name != "total"}
    types |= {"subroot": "string", "root": "string", "witness": WITNESS}
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _extended, ", ".join(f"{name} {kind}" for name, kind in types.items()))


def _in_trees(leaves: DataFrame, stretch_rows: int) -> DataFrame:
    """Leaves with their ``tree`` (the place of its first row among all), ``position`` in it and its ``total``."""
    placed = with_positions(leaves, [F.col(c) for c in ("name", "id", "digest")], "at")
    # A tree may hold most rows, so rows find it by name and stretch of places.
    stretch = lambda at: F.call_function("div", at, F.lit(stretch_rows))
    trees = placed.groupBy("name").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("total"))
    trees = trees.select("*", F.explode(F.sequence(stretch(F.col("tree")), stretch(F.col("tree") + F.col("total") - 1))).alias("stretch"))
    placed = placed.withColumn("stretch", stretch(F.col("at")))
    found = (placed["stretch"] == trees["stretch"]) & placed["name"].eqNullSafe(trees["name"])
    return placed.join(trees, found).select("id", *[c for c in leaves.columns if c.startswith("kept_")], "tree", (F.col("at") - F.col("tree")).alias("position"), "digest", "total")


def manifest(rows: DataFrame, columns: Sequence[str], tree_col: str, id_col: str, keep: Sequence[Column] = (), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row: ``id_col``, ``keep``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``columns`` are covered by the digests. Rows with equal ``tree_col`` form a
    tree in order of ``id_col``; its root is ``subroot``. The trees' roots,
    ordered by that column, lead to ``root``. Null comes first in both orders;
    rows with equal ids stand in order of their digests. No rows, no manifest.
    """
    ship_package(rows.sparkSession)
    checkpoint_dir(rows.sparkSession)
    # Each row is hashed once; from here on only digests move.
    leaves = rows.select(F.col(tree_col).alias("name"), F.col(id_col).alias("id"), leaf_digest(columns).alias("digest"),
                         *[c.alias(f"kept_{i}") for i, c in enumerate(keep)]).checkpoint()
    proved = _witnessed(_in_trees(leaves, RUN ** (2 * block_levels)), block_levels)
    names = rows.limit(0).select(*keep).columns
    return proved.select(F.col("id").alias(id_col), *[F.col(f"kept_{i}").alias(n) for i, n in enumerate(names)], F.col("digest").alias("leaf"), "subroot", "root", "witness")


def tamper_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents by language, tested by altering the text of every third one.

    An altered document has its capital letters A to Z lower-cased. Each row
    tells whether its witness still leads to the root.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = leaf_digest(columns, text=F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    proved = manifest(docs, columns, "lang", "doc_id", [F.when(chosen, altered).alias("altered")])
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    found = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded(F.coalesce("altered", "leaf"), F.col("witness")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
