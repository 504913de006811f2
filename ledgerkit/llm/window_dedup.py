"""Remove passages of words that occur anywhere else in the corpus.

A count-min sketch rules out most windows of words first. Each bucket of
documents sketches its windows; the sketches are merged by cell range, and a
window is suspected if every one of its cells counts two or more. Cells only
overestimate, so no repeated window is lost. Only suspected windows are then
grouped by their full keys. The sketch grows with the corpus: it is exchanged
as lists of used cells and never held whole by one task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.repeats import BUCKET_BYTES, POSTED, SEGMENT_BYTES, answered, bucketed, contained, post, shared_keys
from ledgerkit.llm.words import Words, find_words, mix, segments_for, slices, windows
from ledgerkit.session import ship_package

#: Rows of the sketch.
DEPTH = 2


def _windows(table: pa.Table, size: int) -> Iterator[tuple[int, int, Words, np.ndarray, np.ndarray]]:
    """Slices of a bucket's texts: bounds, words, and the first word and the key of each window."""
    texts = table["text"].combine_chunks()
    for start, stop in slices(texts):
        words = find_words(texts[start:stop])
        keys = windows(words.hashes(), size)
        at = np.flatnonzero(words.whole(size)[: len(keys)])
        yield start, stop, words, at, keys[at]


def _keys(table: pa.Table, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[keys for *_, keys in _windows(table, size)]])


def _kept_texts(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])
    per_text = np.diff(before[words.first])
    rows = np.flatnonzero(kept)
    until = words.ends[rows] + 1  # with the white space that follows
    last = np.cumsum(per_text)[per_text > 0] - 1
    until[last] -= 1
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[rows]] += 1
    change[until] -= 1
    inside = np.cumsum(change[: len(words.data)], dtype=np.int8).astype(bool)
    data = words.data[inside]
    data[np.isin(data, np.arange(0x09, 0x0E, dtype=np.uint8))] = 0x20
    size = np.concatenate([[0], np.cumsum(until - words.starts[rows])])[np.concatenate([[0], np.cumsum(per_text)])]
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def remove_repeated_windows(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without the words that a repeated window of ``size`` words covers.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``text`` (kept words,
    joined by one space). Words are runs of characters other than ASCII white
    space. A window is repeated if the same words start anywhere else, in the
    same text or another; all copies go. Null and empty texts have no words
    and return an empty text; texts shorter than a window stay whole. Repeated
    rows count as separate texts. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    buckets = segments_for(docs, text_col, BUCKET_BYTES)
    segments = max(1, buckets * BUCKET_BYTES // SEGMENT_BYTES)
    # A row of the sketch has eight cells or more for each window, as a word and its space take two bytes at least.
    cells = min(64, (buckets * BUCKET_BYTES).bit_length() + 1)
    placed = bucketed(docs, buckets, id_col, text_col)
    id_type = placed.schema["id"].dataType.simpleString()

    def sketch(table: pa.Table) -> pa.Table:
        keys, bucket = _keys(table, size), table["bucket"][0].as_py()
        return pa.concat_tables([post(bucket, mix(keys + np.uint64(row)), segments, cells, row) for row in range(DEPTH)])

    def suspects(table: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"bucket": pa.array([], pa.int32()), "segment": pa.array([], pa.int32()), "keys": pa.array([], pa.binary())})
        keys = _keys(table, size)
        for row in range(DEPTH):
            cell = mix(keys + np.uint64(row)) >> np.uint64(64 - cells)
            keys = keys[contained(cell, answered(counts, segments, row))]
        return post(table["bucket"][0].as_py(), keys, segments)

    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        again = answered(repeated, segments)
        texts, n_words, n_removed = [], [], []
        for _, _, words, at, keys in _windows(table, size):
            starts = at[contained(keys, again)]
            change = np.zeros(len(words.starts) + 1, np.int32)
            change[starts] += 1
            change[starts + size] -= 1
            covered = np.cumsum(change[:-1]) > 0
            texts.append(_kept_texts(words, ~covered))
            n_words.append(words.counts)
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first]))
        whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
        return pa.table({"id": table["id"], "n_words": whole(n_words), "n_removed": whole(n_removed), "text": pa.chunked_array(texts, pa.string())})

    group = placed.groupBy("bucket")
    counts = group.applyInArrow(sketch, POSTED).groupBy("segment").applyInArrow(shared_keys, POSTED)
    repeated = group.cogroup(counts.groupBy("bucket")).applyInArrow(suspects, POSTED).groupBy("segment").applyInArrow(shared_keys, POSTED)
    kept = group.cogroup(repeated.groupBy("bucket")).applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("id", id_col)


def kept_word_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its words, those that repeated windows of 35 words remove, and a digest of the rest."""
    kept = remove_repeated_windows(spark.read.parquet(f"{base_dir}/documents.parquet"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
