"""Find keys that occur more than once in a corpus, without moving every occurrence as a row.

Documents lie in buckets by hash. Each bucket posts its sorted keys, packed,
to segments of the key range; a segment finds the keys that two or more
postings share and tells the buckets that hold them. A bucket posts a key
twice at most, so frequent keys cost no more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.words import binaries, pack, segment_slices, unpack

BUCKET_BYTES = 12 << 20
SEGMENT_BYTES = 12 << 20
POSTED = "bucket int, segment int, keys binary"


def bucketed(docs: DataFrame, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """``bucket``, ``id`` and ``text``; rows spread by all their content, so that null ids don't meet."""
    return docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(buckets)).cast("int").alias("bucket"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )


def twice(keys: np.ndarray) -> np.ndarray:
    """Keys in order, each at most two times."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(data.as_buffer()), dtype=np.uint64)


def post(bucket: int, keys: np.ndarray, segments: int, bits: int = 64, row: int = 0) -> pa.Table:
    """Rows of ``POSTED`` for 64-bit keys, of which the upper ``bits`` count."""
    keys = twice(keys >> np.uint64(64 - bits))
    cuts = segment_slices(keys << np.uint64(64 - bits), segments)
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "bucket": pa.array(np.full(len(full), bucket, np.int32)),
        "segment": pa.array((full + row * segments).astype(np.int32)),
        "keys": binaries([pack_sorted(keys[cuts[s] : cuts[s + 1]]) for s in full]),
    })


def shared_keys(posted: pa.Table) -> pa.Table:
    """For each posting of a segment, those of its keys that occur again in it or in another."""
    lists = [unpack_sorted(x) for x in posted["keys"]]
    every = np.sort(np.concatenate(lists))
    again = np.unique(every[1:][every[1:] == every[:-1]])
    own = [np.unique(keys[contained(keys, again)]) for keys in lists]
    return posted.set_column(2, "keys", binaries([pack_sorted(keys) for keys in own]))


def contained(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted table."""
    out = np.zeros(len(keys), bool)
    if len(table) and len(keys):
        marks = np.zeros(1 << 20, bool)  # most keys are ruled out by their scrambled lower bits
        marks[(table * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)] = True
        maybe = np.flatnonzero(marks[(keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)])
        at = np.minimum(np.searchsorted(table, keys[maybe]), len(table) - 1)
        out[maybe] = table[at] == keys[maybe]
    return out


def answered(answers: pa.Table, segments: int, row: int = 0) -> np.ndarray:
    """All keys that the segments of a row told a bucket, in order."""
    own = {s: keys for s, keys in zip(answers["segment"].to_pylist(), answers["keys"]) if s // segments == row}
    return np.concatenate([np.zeros(0, np.uint64), *[unpack_sorted(own[s]) for s in sorted(own)]])
