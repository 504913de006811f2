"""Byte-level BPE over a corpus: encode each distinct piece of text once, and decode ids back to bytes.

Texts are cut into the pieces of the split pattern (contractions, words,
numbers, symbols and white space). Each block of documents keeps the positions
of its pieces and posts its distinct pieces to segments by their hash. A
segment encodes each distinct piece once and answers every block that asked.
The block then puts the ids together by position. Common pieces cross the
network once for a block, however often they occur.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.words import binaries, hash_ranges, joined, pack, segment_slices, segments_for, slices, unpack
from ledgerkit.session import ship_package

#: The pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20
SEGMENT_BYTES = 16 << 20
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Characters with the Unicode property White_Space.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    first = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds = np.full(len(first), _OTHER, np.uint8)
    kinds[first == "L"] = _LETTER
    kinds[first == "N"] = _NUMBER
    kinds[_WHITE] = _SPACE
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    table = _kinds()
    kinds = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            rows = size > k
            code[rows] = code[rows] << 6 | data[lead[rows] + k] & 0x3F
        for k in range(4):
            rows = size > k
            kinds[lead[rows] + k] = table[code[rows]]
    return kinds


def piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each piece of the split pattern starts in texts that lie end to end, text i from ``at[i]``."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _byte_kinds(data)
    cut = np.zeros(n + 1, bool)  # where a text begins or all end
    cut[at] = True
    edge = cut.copy()
    edge[1:n] |= kinds[1:] != kinds[:-1]
    runs = np.flatnonzero(edge)
    run, end = runs[:-1], runs[1:]
    kind = kinds[run]
    begins = np.zeros(n + 1, bool)
    begins[run] = True
    # White space before other text: its last character stands alone, or leads the next piece if it is a space.
    inner = (kind == _SPACE) & ~cut[end]
    last = end[inner] - 1
    spaced = data[last] == 0x20
    begins[end[inner][spaced]] = False
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    begins[last] = True
    # An apostrophe that begins a piece takes these letters with it.
    quote = run[(kind == _OTHER) & (end - run == 1) & (data[run] == 0x27) & begins[run] & ~cut[end]]
    quote = quote[kinds[quote + 1] == _LETTER]
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = padded[quote + 1], padded[quote + 2]
    two = np.where(cut[np.minimum(quote + 2, n)], 0, two)
    short = np.isin(one, list(b"stmd"))
    long = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    for rows, size in ((short, 2), (long, 3)):
        begins[quote[rows] + 1] = False
        after = quote[rows] + size
        begins[after] = True  # the rest of the word, or what starts there anyway
        glued = after[(after < n) & ~cut[np.minimum(after, n)]]
        begins[glued] = True
    return np.flatnonzero(begins[:n])


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents (key, ids), their bytes and text starts, and the bounds of their pieces.

    The key comes from the block's content, so both readers of a block agree on it.
    """
    for batch in batches:
        ids, texts = batch.columns
        for start, stop in slices(texts, BLOCK_BYTES):
            data, at = joined(texts[start:stop], "")
            key = hashlib.blake2b(data, digest_size=8)
            key.update(at.tobytes())
            key.update(repr(ids[start].as_py()).encode())
            bounds = np.append(piece_starts(data, at), len(data))
            yield int.from_bytes(key.digest(), "little", signed=True), ids[start:stop], data, at, bounds


def _post_pieces(segments: int):
    """Per block and segment: the distinct pieces, in hash order, end to end, with their lengths."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, data, _, bounds in _blocks(batches):
            hashes, first = np.unique(hash_ranges(data, bounds[:-1], bounds[1:]), return_index=True)
            size = bounds[first + 1] - bounds[first]
            cuts = segment_slices(hashes, segments)
            ends = np.concatenate([[0], np.cumsum(size)])
            pieces = data[np.repeat(bounds[first] - ends[:-1], size) + np.arange(ends[-1])]
            full = np.flatnonzero(np.diff(cuts))
            rows = [(cuts[s], cuts[s + 1]) for s in full]
            yield pa.record_batch({
                "block": pa.array(np.full(len(full), key)),
                "segment": pa.array(full.astype(np.int32)),
                "lengths": binaries([pack(size[a:b]) for a, b in rows]),
                "pieces": binaries([pieces[ends[a] : ends[b]].tobytes() for a, b in rows]),
            })

    return post


def _encode_pieces(ranks):
    """Encode each distinct piece of a segment once; answer each block in the order it asked in."""

    def encode(table: pa.Table) -> pa.Table:
        parts = []
        for lengths, pieces in zip(table["lengths"], table["pieces"]):
            offsets = np.concatenate([[0], np.cumsum(unpack(lengths.as_buffer()).astype(np.int64))])
            parts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pieces.as_buffer()]))
        coded = pa.chunked_array(parts).dictionary_encode().combine_chunks()
        coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
        encode_one = _encoding(ranks.value).encode_ordinary
        ids = pa.array([encode_one(piece.decode()) for piece in coded.dictionary.to_pylist()], pa.large_list(pa.uint32()))
        out, done = [], 0
        for part in parts:
            own = ids.take(coded.indices[done : done + len(part)])
            done += len(part)
            out.append((pack(np.asarray(own.value_lengths())), pack(np.asarray(own.flatten()))))
        return pa.table({"block": table["block"], "segment": table["segment"], "lengths": binaries([a for a, _ in out]), "ids": binaries([b for _, b in out])})

    return encode


def _post_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: which of the block's distinct pieces stands at each position.

    Pieces are numbered by falling frequency. ``order`` (on a block's first
    row) maps these numbers to the hash order that segments answer in.
    """
    for key, ids, data, at, bounds in _blocks(batches):
        hashes, inverse, counts = np.unique(hash_ranges(data, bounds[:-1], bounds[1:]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        cuts = np.searchsorted(bounds[:-1], at)
        codes = rank[inverse]
        n = len(ids)
        yield pa.record_batch({
            "block": pa.array(np.full(n, key)),
            "id": ids,
            "codes": binaries([pack(codes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]),
            "order": binaries([pack(order), *[None] * (n - 1)]),
        })


def _place_ids(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Ids of each document of a block, by position."""
    own = {s: (a, b) for s, a, b in zip(answers["segment"].to_pylist(), answers["lengths"], answers["ids"])}
    if own:
        lengths = np.concatenate([unpack(own[s][0].as_buffer()) for s in sorted(own)]).astype(np.int64)
        values = np.concatenate([unpack(own[s][1].as_buffer()) for s in sorted(own)]).astype(np.int32)
    else:
        lengths, values = np.zeros(0, np.int64), np.zeros(0, np.int32)
    pieces = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)])), pa.array(values))
    order = next((unpack(x.as_buffer()) for x in documents["order"] if x.is_valid), np.zeros(0, np.uint64)).astype(np.int64)
    ids = []
    for codes in documents["codes"]:
        ids.append(np.asarray(pieces.take(pa.array(order[unpack(codes.as_buffer()).astype(np.int64)])).flatten()))
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.table({"id": documents["id"], "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))})


def read_ranks(path: str) -> bytes:
    """A vocabulary file of base64 tokens and their ranks, one pair a line."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) of every row: the text's token ids.

    ``docs`` is read twice and must give the same rows each time, as a table
    or a checkpointed frame does. A null or empty text has no ids. Repeated
    rows and ids each keep their own row; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(ranks)  # the vocabulary has a fixed size
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    segments = segments_for(docs, "text", SEGMENT_BYTES)
    asked = docs.mapInArrow(_post_pieces(segments), "block long, segment int, lengths binary, pieces binary")
    answers = asked.groupBy("segment").applyInArrow(_encode_pieces(table), "block long, segment int, lengths binary, ids binary")
    placed = docs.mapInArrow(_post_positions, f"block long, id {id_type}, codes binary, order binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_place_ids, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def _token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each id; ids that the vocabulary leaves out are null."""
    table = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return pa.array([table.get(i) for i in range(max(table, default=-1) + 1)], pa.large_binary())


def _joined_bytes(ids: pa.Array, table: pa.Array) -> Iterator[memoryview]:
    """For each list of ids, the table's entries end to end."""
    for row in ids:
        picked = table.take(row.values) if row.is_valid and len(row) else None
        if picked is None:
            yield memoryview(b"")
            continue
        if picked.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.frombuffer(picked.buffers()[1], np.int64)
        yield memoryview(picked.buffers()[2])[ends[picked.offset] : ends[picked.offset + len(picked)]]


def decode(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and ``content`` (binary) of every row: the bytes that its ids stand for; null has none."""
    ship_package(tokens.sparkSession)
    table = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _token_bytes(table.value)
        for batch in batches:
            yield pa.record_batch([batch[0], binaries([bytes(x) for x in _joined_bytes(batch[1], entries)])], ["id", "content"])

    id_type = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, ids_col).mapInArrow(run, f"id {id_type}, content binary").withColumnRenamed("id", id_col)


def round_trip_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks)
    table = spark.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _token_bytes(table.value)
        decimals = pa.array([f"{i} ".encode() for i in range(len(entries))], pa.large_binary())
        for batch in batches:
            sha = lambda parts: pa.array([hashlib.sha256(x).hexdigest() for x in parts])
            ids = batch["ids"]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "ids_sha256": sha(x[:-1] for x in _joined_bytes(ids, decimals)),
                "decoded_sha256": sha(_joined_bytes(ids, entries)),
            })

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
