"""Find documents that hold passages of benchmark items.

A suffix automaton of all items follows each document word by word and knows
at every word how long the passage is that matches some item. Only stretches
whose short word groups all occur in items are followed; nothing else can
match. Items are taken in blocks of bounded size, one automaton each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.repeats import contained
from ledgerkit.llm.words import PUNCTUATION, find_words, slices, windows
from ledgerkit.session import ship_package

#: Text of the items that one automaton holds, about.
BLOCK_BYTES = 4 << 20


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of items.

    A window is ``size`` consecutive words of an item; an item of fewer words
    is one window.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], size: int):
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            if 0 < len(words) < size:
                *_, (_, state, _) = self.follow(words.tolist())
                self.short.setdefault(self._holding(state, len(words)), {}).setdefault(len(words), set()).add(name)
            for _, state, length in self.follow(words.tolist()):
                if length >= size:
                    self.owners.setdefault(self._holding(state, size), set()).add(name)
        self.shortest = min([min(len(words), size) for _, words in items if len(words)], default=size)
        self.group = min(3, self.shortest)
        groups = [windows(words, self.group) for _, words in items]
        self.groups = np.unique(np.concatenate([np.zeros(0, np.uint64), *groups]))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """A state of its own for the shorter passages of ``known``."""
        new = self._add(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = new
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest passage that ends at each word."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield at, state, length

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Bounds of every window that occurs, and the items that have it."""
        for at, state, length in self.follow(words):
            if length >= self.size:
                yield at + 1 - self.size, at + 1, self.owners[self._holding(state, self.size)]
            if self.short:
                above = state
                while above > 0:
                    for count, names in self.short.get(above, {}).items():
                        if count <= length:
                            yield at + 1 - count, at + 1, names
                    above = self.link[above]


def _scan(automaton, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add this block's hits to those of the blocks before."""
    own = automaton.value
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            words = find_words(part["text"], PUNCTUATION, lower=True)
            keys = words.hashes()
            spans, items = part["spans"].to_pylist(), part["items"].to_pylist()
            grouped = windows(keys, own.group)
            fits = np.zeros(len(keys) + 1, bool)
            fits[: len(grouped)] = contained(grouped, own.groups) & words.whole(own.group)[: len(grouped)]
            cut = np.zeros(len(keys) + 1, bool)
            cut[words.first] = True
            firsts = np.flatnonzero(fits & (cut | ~np.append(False, fits[:-1])))
            ends = np.flatnonzero(fits[:-1] & (cut[1:] | ~fits[1:])) + 1
            for first, end in zip(firsts.tolist(), ends.tolist()):
                end += own.group - 1
                if end - first < own.shortest:
                    continue
                text = int(np.searchsorted(words.first, first, side="right")) - 1
                base = first - int(words.first[text])
                found, names = spans[text], set(items[text])
                for low, high, owners in own.hits(keys[first:end].tolist()):
                    low, high = low + base, high + base
                    if found and low <= found[-1]["stop"] and low >= found[-1]["start"]:
                        found[-1]["stop"] = max(high, found[-1]["stop"])
                    else:
                        found.append({"start": low, "stop": high})
                    names |= owners
                items[text] = sorted(names)
            yield pa.record_batch({
                "id": part["id"], "text": part["text"], "n_words": pa.array(words.counts.astype(np.int64)),
                "spans": pa.array(spans, part["spans"].type), "items": pa.array(items, part["items"].type),
            })


def _merged(spans: pa.Array) -> tuple[list[int], list[list[dict[str, int]]]]:
    counts, out = [], []
    for row in spans.to_pylist():
        joined: list[dict[str, int]] = []
        for span in sorted(row, key=lambda s: (s["start"], s["stop"])):
            if joined and span["start"] <= joined[-1]["stop"]:
                joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
            else:
                joined.append(span)
        out.append(joined)
        counts.append(sum(s["stop"] - s["start"] for s in joined))
    return counts, out


def find_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which words of every row lie in a window of ``size`` words of an item.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``items`` (ids as strings, in
    order), ``spans`` (start and stop of each hit run, in words) and
    ``contaminated`` (hit words make up ``least_share`` or more). Words are runs
    of digits, letters a-z and characters beyond ASCII, after turning A-Z into
    a-z. An item of fewer words is one window; null, empty and wordless items
    and texts match nothing. ``items`` has ``item_id`` and ``text``. Repeated
    rows are judged one by one; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    schema = frame.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words = find_words(pa.array([r.text for r in rows], pa.string()), PUNCTUATION, lower=True)
        keys = words.hashes()
        automaton = spark.sparkContext.broadcast(ItemAutomaton([(r.item_id, keys[a:b]) for r, a, b in zip(rows, words.first[:-1], words.first[1:])], size))
        frame = frame.mapInArrow(lambda batches, own=automaton: _scan(own, batches), schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, spans = _merged(batch["spans"])
            yield pa.record_batch([batch["id"], batch["n_words"], pa.array(hit, pa.int64()), batch["items"], pa.array(spans, batch["spans"].type)], ["id", "n_words", "n_hit", "items", "spans"])

    id_type = schema["id"].dataType.simpleString()
    found = frame.select("id", "n_words", "items", "spans").mapInArrow(judge, f"id {id_type}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,stop:int>>")
    share = F.col("n_hit") >= F.lit(least_share) * F.col("n_words") - 1e-9
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & share).withColumnRenamed("id", id_col)


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: words, words from benchmark items, and which items they come from."""
    found = find_benchmark_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
