"""Remove byte strings that occur anywhere else in the corpus, by prefix-free parsing.

A rolling hash picks trigger positions, and phrases run from trigger to
trigger. A phrase reaches on to the end of the last string that starts in it,
so no string is split and equal strings always lie at the same place behind
the same trigger. Phrases that occur twice repeat as a whole. Only where
different phrases share their trigger's surroundings are their inner strings
compared, once for each distinct phrase. Highly repetitive text therefore
costs little more than its distinct phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.repeats import BUCKET_BYTES, POSTED, SEGMENT_BYTES, answered, bucketed, contained, pack_sorted, post, shared_keys, unpack_sorted
from ledgerkit.llm.words import binaries, hash_ranges, joined, mix, segment_slices, segments_for, slices
from ledgerkit.session import ship_package

GRAM = 8
SHORTEST = 12
_WHOLE, _INNER, _STRING = range(3)  # what a row of POSTED tells: its segment's number is below, or one or two rounds above


@dataclass
class Phrases:
    """Phrases of a slice of texts: ``first`` to ``last`` start of a string, and their keys."""

    start: int
    stop: int
    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    cores: np.ndarray
    keys: np.ndarray

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """Every start of a string in the phrases ``rows``."""
        count = self.last[rows] - self.first[rows] + 1
        ends = np.cumsum(count)
        return np.repeat(self.first[rows] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def _phrases(table: pa.Table, size: int) -> Iterator[Phrases]:
    spread = 1 << (min(2 * size // 3, size - GRAM + 1).bit_length() - 1)
    texts = table["text"].combine_chunks()
    for start, stop in slices(texts):
        data, at = joined(texts[start:stop], "")
        n = len(data)
        padded = np.concatenate([data, np.zeros(GRAM + spread, np.uint8)])
        order = mix(np.ndarray((n + spread,), "<u8", padded, 0, (1,)))
        # The smallest hash wins, and of equal ones the last.
        order = order & np.uint64(0xFFFFFFFF00000000) | np.uint64(0xFFFFFFFF) - np.arange(n + spread, dtype=np.uint64)
        width = 1
        while width < spread:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        order = order[:n]
        change = np.zeros(n + 1, np.int32)  # the last starts of a text have no string of full size
        np.add.at(change, np.maximum(at[:-1], at[1:] - size + 1), 1)
        np.add.at(change, at[1:], -1)
        whole = np.cumsum(change[:-1]) == 0
        begins = whole.copy()
        begins[1:] &= (order[1:] != order[:-1]) | ~whole[:-1]
        ends = whole.copy()
        ends[:-1] &= begins[1:] | ~whole[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        trigger = (np.uint64(0xFFFFFFFF) - (order[first] & np.uint64(0xFFFFFFFF))).astype(np.int64)
        cores = hash_ranges(data, trigger, trigger + size - spread + 1)
        yield Phrases(start, stop, data, at, first, last, cores, hash_ranges(data, first, last + size))


def _compare_phrases(segments: int):
    """Per segment of trigger surroundings: phrases that occur again, and those to look into.

    A phrase is looked into if another phrase has the same surroundings, by
    the first bucket that holds it.
    """

    def compare(posted: pa.Table) -> pa.Table:
        cores = [unpack_sorted(x) for x in posted["keys"]]
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in posted["phrases"]])
        owner = np.repeat(np.arange(len(cores)), [len(x) for x in cores])
        cores = np.concatenate(cores)
        order = np.lexsort((keys, cores))
        cores, keys, owner = cores[order], keys[order], owner[order]
        new_core = np.append(True, cores[1:] != cores[:-1])
        new_key = new_core | np.append(True, keys[1:] != keys[:-1])
        at = np.flatnonzero(new_key)
        again = np.repeat(np.diff(np.append(at, len(keys))) > 1, np.diff(np.append(at, len(keys))))
        group = np.cumsum(new_core) - 1
        inner = new_key & (np.bincount(group, new_key)[group] > 1)
        rows = []
        for kind, mask in ((_WHOLE, again), (_INNER, inner)):
            picked = np.flatnonzero(mask)
            picked = picked[np.argsort(owner[picked], kind="stable")]
            cuts = np.searchsorted(owner[picked], np.arange(len(posted) + 1))
            rows += [(i, kind, pack_sorted(np.unique(keys[picked[a:b]]))) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        bucket, segment = np.asarray(posted["bucket"]), np.asarray(posted["segment"])
        return pa.table({
            "bucket": pa.array([bucket[i] for i, *_ in rows], pa.int32()),
            "segment": pa.array([segment[i] + kind * segments for i, kind, _ in rows], pa.int32()),
            "keys": binaries([keys for *_, keys in rows]),
        })

    return compare


def remove_repeated_strings(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without the bytes that a repeated string of ``size`` bytes covers.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``content`` (binary: the other bytes, end to end; cuts can fall inside a
    character). Texts count as UTF-8. A string is repeated if it starts
    anywhere else, in the same text or another, also where both overlap; all
    copies go. Null counts as empty; texts shorter than ``size`` stay whole.
    Repeated rows count as separate texts. Other columns are not looked at.
    """
    if size < SHORTEST:
        raise ValueError(f"strings need {SHORTEST} bytes or more")
    ship_package(docs.sparkSession)
    buckets = segments_for(docs, text_col, BUCKET_BYTES)
    segments = max(1, buckets * BUCKET_BYTES // SEGMENT_BYTES // 4)
    placed = bucketed(docs, buckets, id_col, text_col)
    id_type = placed.schema["id"].dataType.simpleString()

    def parse(table: pa.Table) -> pa.Table:
        parts = [(p.cores, p.keys) for p in _phrases(table, size)]
        cores, keys = (np.concatenate([np.zeros(0, np.uint64), *[p[k] for p in parts]]) for k in (0, 1))
        order = np.lexsort((keys, cores))
        cores, keys = cores[order], keys[order]
        keep = np.ones(len(keys), bool)  # a phrase twice at most
        keep[2:] = (cores[2:] != cores[:-2]) | (keys[2:] != keys[:-2])
        cores, keys = cores[keep], keys[keep]
        cuts = segment_slices(cores, segments)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": pa.array(np.full(len(full), table["bucket"][0].as_py(), np.int32)),
            "segment": pa.array(full.astype(np.int32)),
            "keys": binaries([pack_sorted(cores[cuts[s] : cuts[s + 1]]) for s in full]),
            "phrases": binaries([keys[cuts[s] : cuts[s + 1]].tobytes() for s in full]),
        })

    def strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        inner = np.sort(answered(answers, segments, _INNER))
        found, seen = [np.zeros(0, np.uint64)], np.zeros(0, np.uint64)
        for p in _phrases(table, size) if len(table) else ():
            rows = np.flatnonzero(contained(p.keys, inner))
            rows = rows[np.unique(p.keys[rows], return_index=True)[1]]
            rows = rows[~np.isin(p.keys[rows], seen)]
            seen = np.append(seen, p.keys[rows])
            at = p.strings(rows)
            found.append(hash_ranges(p.data, at, at + size))
        return post(table["bucket"][0].as_py() if len(table) else 0, np.concatenate(found), segments, row=_STRING)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        whole, inner = (np.sort(answered(answers, segments, kind)) for kind in (_WHOLE, _INNER))
        again = answered(answers, segments, _STRING)
        n_bytes, content, removed, spans = [], [], [], []
        for p in _phrases(table, size):
            full = contained(p.keys, whole)
            at = p.strings(np.flatnonzero(~full & contained(p.keys, inner)))
            at = at[contained(hash_ranges(p.data, at, at + size), again)]
            change = np.zeros(len(p.data) + 1, np.int32)
            change[at] += 1
            change[at + size] -= 1
            np.add.at(change, p.first[full], 1)
            np.add.at(change, p.last[full] + size, -1)
            covered = np.cumsum(change[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(covered)])[p.at]
            begins = covered.copy()
            begins[1:] &= ~covered[:-1]
            heads = p.at[:-1][p.at[:-1] < len(covered)]
            begins[heads] = covered[heads]
            n_bytes.append(np.diff(p.at))
            removed.append(np.diff(before))
            spans.append(np.diff(np.concatenate([[0], np.cumsum(begins)])[p.at]))
            content.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(p.at) - 1, [None, pa.py_buffer((p.at - before).astype(np.int64)), pa.py_buffer(p.data[~covered])]).cast(pa.binary()))
        longs = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
        return pa.table({"id": table["id"], "n_bytes": longs(n_bytes), "n_removed": longs(removed), "n_spans": longs(spans), "content": pa.chunked_array(content, pa.binary())})

    group = placed.groupBy("bucket")
    phrases = group.applyInArrow(parse, POSTED + ", phrases binary").groupBy("segment").applyInArrow(_compare_phrases(segments), POSTED)
    repeated = group.cogroup(phrases.groupBy("bucket")).applyInArrow(strings, POSTED).groupBy("segment").applyInArrow(shared_keys, POSTED)
    answers = phrases.union(repeated)
    kept = group.cogroup(answers.groupBy("bucket")).applyInArrow(remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, content binary")
    return kept.withColumnRenamed("id", id_col)


def kept_byte_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its bytes, those that repeated strings of 200 bytes remove, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{base_dir}/documents.parquet"), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
