"""Keep well-formed documents: fixed base rules, then boosted trees over text statistics.

The trees are fitted here from labelled documents and stored as flat node
arrays, so that a batch of documents is scored with a few array steps. Chosen
statistics can only lower the score as they grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.words import SPACES, find_words, hash_ranges, mix, slices, windows
from ledgerkit.session import ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that the trees read, and the direction the score may take as each grows (0: any).
STATISTICS = {
    "words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "digit_share": 0, "mark_share": -1, "long_word_share": 0, "distinct_share": 0,
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_MARK = np.isin(np.arange(256), list(b"!?|*#$%&"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs again, and whether it isn't the first of its kind in sorted order."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def text_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and the ``STATISTICS`` of each text, one row a text."""
    words = find_words(texts)
    data, n = words.data, len(texts)
    text_of = np.repeat(np.arange(n), words.counts)
    cuts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    text_starts = np.searchsorted(cuts, _text_starts(texts))
    total = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    bounds = cuts[text_starts]
    characters = total(_CHARACTER[data] & ~SPACES[data], bounds)
    symbols, upper, digits, marks = (total(table[data], bounds) for table in (_SYMBOLS, _UPPER, _DIGIT, _MARK))
    line_text = np.repeat(np.arange(n), np.diff(text_starts))
    filled = np.flatnonzero(np.diff(np.searchsorted(words.starts, cuts)))
    _, later = _repeated(_in_text(hash_ranges(data, cuts[filled], cuts[filled + 1]), line_text[filled]))
    duplicates = np.bincount(line_text[filled][later], minlength=n)
    lines = np.bincount(line_text[filled], minlength=n)
    hashes = words.hashes()
    triples = windows(hashes, 3)
    at = np.flatnonzero(words.whole(3)[: len(triples)])
    again, _ = _repeated(_in_text(triples[at], text_of[at]))
    change = np.zeros(len(hashes) + 1, np.int32)
    change[at[again]] += 1
    change[at[again] + 3] -= 1
    repeated = total(np.cumsum(change[:-1]) > 0, words.first)
    _, seen = _repeated(_in_text(hashes, text_of))
    count = words.counts
    least = np.maximum(count, 1)
    long_words = total(words.ends - words.starts > 12, words.first)
    counts = np.stack([count, characters, symbols, duplicates, repeated], 1).astype(np.int64)
    letters = np.maximum(characters, 1)
    statistics = np.stack([
        np.log1p(count), characters / least, symbols / least, duplicates / np.maximum(lines, 1), repeated / least,
        upper / letters, digits / letters, marks / least, long_words / least, 1 - total(seen, words.first) / least,
    ], 1)
    return counts, statistics


def _text_starts(texts: pa.Array) -> np.ndarray:
    """Where each text begins when a line feed follows every text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64) + 1
    return np.concatenate([[0], np.cumsum(sizes)])


@dataclass
class Trees:
    """Boosted trees of equal depth. Node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    cutoff: float = 0.5

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        while len(trees) and node[0:1].size and 2 * node.max() + 1 < self.feature.shape[1]:
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node].sum(1))))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64, least: float = 5.0) -> Trees:
    """Gradient boosting for 0/1 labels. Splits that would break a direction aren't taken.

    The cutoff keeps all but one in a thousand of the good training rows, and
    is a half at most.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    codes = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)]
    size = 2 ** (depth + 1) - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((rounds, size), np.int64), np.full((rounds, size), np.inf), np.zeros((rounds, size)), float(np.log(share / (1 - share))))
    total = np.full(len(y), out.base)
    for k in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for i in range(size):
            rows = np.flatnonzero(node == i)
            low, high = limits[i]
            out.value[k, i] = np.clip(slope[rows].sum() / (curve[rows].sum() + 1), low, high)
            if i >= size // 2:
                total[rows] += rate * out.value[k, i]
                continue
            best = (1e-6, None)
            for f, (edge, code) in enumerate(zip(edges, codes)):
                g, h = (np.cumsum(np.bincount(code[rows], part[rows], len(edge) + 1)) for part in (slope, curve))
                left, right = g[:-1] / (h[:-1] + 1), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1)
                gain = g[:-1] * left + (g[-1] - g[:-1]) * right - g[-1] ** 2 / (h[-1] + 1)
                count = np.cumsum(np.bincount(code[rows], minlength=len(edge) + 1))
                gain[(count[:-1] < least) | (count[-1] - count[:-1] < least) | (directions[f] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], (f, at, np.clip(left[at], low, high), np.clip(right[at], low, high)))
            limits[2 * i + 1] = limits[2 * i + 2] = (low, high)
            node[rows] = 2 * i + 1
            if best[1]:
                f, at, left, right = best[1]
                out.feature[k, i], out.threshold[k, i] = f, edges[f][at]
                node[rows] += codes[f][rows] > at
                middle = (left + right) / 2
                if directions[f] > 0:
                    limits[2 * i + 1], limits[2 * i + 2] = (low, middle), (middle, high)
                elif directions[f] < 0:
                    limits[2 * i + 1], limits[2 * i + 2] = (middle, high), (low, middle)
    out.value *= rate
    good = out.score(x[y == 1])
    out.cutoff = float(min(0.5, np.quantile(good, 0.001))) if len(good) else 0.0
    return out


def _statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                _, x = text_counts(batch["text"][start:stop])
                yield pa.record_batch([batch["quality"][start:stop], pa.array(list(x))], ["quality", "x"])

    return docs.mapInArrow(run, "quality int, x array<double>")


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20000) -> Trees | None:
    """Fit the trees to at most ``labelled_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is left out).
    Returns None, so that only the base rules hold, unless both labels occur.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    rows = _statistics(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")).collect()
    x, y = np.array([r.x for r in rows]), np.array([r.quality for r in rows])
    if len(np.unique(y)) < 2:
        return None
    order = np.lexsort((*x.T, y))  # the same trees in whatever order the rows arrive
    return fit_trees(x[order], y[order], list(STATISTICS.values()))


def judge(docs: DataFrame, trees: Trees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` for every row.

    The base fails texts of under 50 words, and those where repeated 3-word
    windows cover over half of the words. Null and empty texts have no words
    and fail. Repeated rows are judged one by one; other columns are not
    looked at.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch[1]):
                counts, x = text_counts(batch[1][start:stop])
                failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
                score = trees.score(x) if trees else np.ones(len(x))
                kept = ~failed & (score >= (trees.cutoff if trees else 0))
                yield pa.record_batch([batch[0][start:stop], *map(pa.array, (*counts.T.copy(), failed, score, kept))], ["id", *COUNTS, "base_failed", "score", "kept"])

    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    longs = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"id {frame.schema['id'].dataType.simpleString()}, {longs}, base_failed boolean, score double, kept boolean"
    return frame.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document, by trees fitted to the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return judge(docs, fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
