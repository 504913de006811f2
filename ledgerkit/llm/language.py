"""Identify the language of texts with averaged subword embeddings.

Byte groups of a text are hashed to embeddings, whose mean goes through a
linear softmax. Embeddings and softmax are trained here by stochastic gradient
descent. A temperature calibrates the scores, and a cutoff rejects doubtful
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.words import joined, pack, slices, unpack
from ledgerkit.session import ship_package

BUCKETS = 1 << 13
#: Lengths in bytes of the groups.
GROUPS = (3, 4)
UNKNOWN = "und"
#: Texts counted at once, each in a row of BUCKETS numbers.
SLICE_ROWS = 256


def group_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has a byte group of each bucket, as one row a text."""
    data, at = joined(pc.ascii_lower(texts))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data),), "<u8", padded, 0, (1,))
    row = np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(at))
    out = np.zeros(len(texts) * BUCKETS, np.int64)
    for size in GROUPS:
        bucket = (eight << np.uint64(64 - 8 * size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS.bit_length() + 1)
        out += np.bincount(row + bucket.astype(np.int64), minlength=len(out))
    return out.reshape(len(texts), BUCKETS)


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # embeddings times softmax, over the temperature
    cutoff: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chances = _softmax(_shares(counts) @ self.weights)
        return chances.argmax(1), chances.max(1)


def train(counts: np.ndarray, languages: list[str], size: int = 16, epochs: int = 20, rate: float = 0.05) -> LanguageModel:
    """Fit to rows of ``group_counts``. Every fifth row only calibrates.

    The cutoff rejects as doubtful what scores below all but one in a hundred
    of the calibration rows that are predicted rightly.
    """
    names = sorted(set(languages))
    y = np.array([names.index(x) for x in languages])
    x = _shares(counts) * 100
    rng = np.random.default_rng(0)
    held = np.arange(len(y)) % 5 == 4
    held &= len(y) >= 50
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    linear = rng.normal(0, 0.1, (size, len(names))).astype(np.float32)
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for part in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            mean = x[part] @ vectors
            error = _softmax(mean @ linear)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = x[part].T @ (error @ linear.T)
            linear -= step * mean.T @ error
            vectors -= step * back
    weights = 100 * vectors @ linear
    check = np.flatnonzero(held) if held.any() else rows
    raw = x[check] / 100 @ weights
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(check)), y[check]] + 1e-9).mean() for t in np.geomspace(0.1, 30, 40)}
    model = LanguageModel(names, weights / min(loss, key=loss.get), 0.0)
    best, score = model.predict(counts[check])
    right = score[best == y[check]]
    model.cutoff = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return model


def fit(docs: DataFrame, labelled_rows: int = 3000) -> LanguageModel | None:
    """Train on at most ``labelled_rows`` rows of ``doc_id``, ``text`` and non-null ``lang``, picked by a hash of the id."""
    ship_package(docs.sparkSession)
    picked = docs.where("lang is not null and text is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(labelled_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], rows=SLICE_ROWS):
                counts = group_counts(batch["text"][start:stop])
                used = [np.flatnonzero(row) for row in counts]
                yield pa.record_batch([batch["lang"][start:stop], pa.array([pack(u) for u in used], pa.binary()), pa.array([pack(r[u]) for r, u in zip(counts, used)], pa.binary())], ["lang", "buckets", "counts"])

    frame = docs.select("doc_id", "text").join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id").select("lang", "text")
    rows = sorted(frame.mapInArrow(run, "lang string, buckets binary, counts binary").collect())
    if not rows:
        return None
    order = np.random.default_rng(1).permutation(len(rows))
    counts = np.zeros((len(rows), BUCKETS), np.int32)
    for i, k in enumerate(order):
        counts[i, unpack(rows[k].buckets).astype(np.int64)] = unpack(rows[k].counts)
    return train(counts, [rows[k].lang for k in order])


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``accepted`` (score at the cutoff or above) of every row.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows are judged one by one; other columns are not looked at.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], rows=SLICE_ROWS):
                texts = batch["text"][start:stop]
                best, score = model.predict(group_counts(texts)) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
                names = np.array(model.languages if model else [UNKNOWN], object)[best]
                plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False)
                for row in np.flatnonzero(~np.asarray(plain)):
                    if not any(map(str.isalpha, texts[row].as_py() or "")):
                        names[row], score[row] = UNKNOWN, 0.0
                accepted = (score >= (model.cutoff if model else 1)) & (names != UNKNOWN)
                yield pa.record_batch([batch["id"][start:stop], pa.array(names, pa.string()), pa.array(score.astype(float)), pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])

    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return frame.mapInArrow(run, f"id {frame.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three in four; the others are marked as held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")
