"""BPE with word ends, merged in rounds over many words at once, and decoding of its ids.

Texts are normalised (composed characters, lower case) and cut into words,
single digits and runs of symbols; white space is dropped. The distinct words
of a batch lie as symbols in one flat array. Each round looks up all
neighbouring pairs by binary search in the sorted pairs of the vocabulary and
joins, in every word, the pairs of its lowest rank. No row leaves its task, so
nothing is shuffled and memory depends on the batch alone.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.bpe import _joined_bytes as joined_bytes
from ledgerkit.llm.words import binaries, joined, slices
from ledgerkit.session import ship_package

#: Words of more bytes than this are merged one rank at a time.
LONG_WORD = 1024
#: Text that is encoded at once.
SLICE_BYTES = 1 << 21
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Characters beyond Latin, Greek, Cyrillic, punctuation, currencies, kana, Han and Hangul.
_RARE = re.compile("[^\0-ԯ -⁯₠-₿　-鿿가-힣]")
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on for the others."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)]


class Vocabulary:
    """A vocabulary file of the tokenizers library, as arrays that batches are looked up in."""

    def __init__(self, source: str):
        content = json.loads(source)
        model = content["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.source = source
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        cut = lambda left, right: left.removesuffix(end) + right
        self.left = np.array([ids[a] for a, _ in merges])
        self.right = np.array([ids[b] for _, b in merges])
        self.result = np.array([ids[cut(a, b)] for a, b in merges])
        made = np.full(max(self.tokens) + 1, -1)
        made[self.result] = np.arange(len(merges))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before the merge that makes one of its parts")
        keys = self.left << 32 | self.right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, by binary search; pairs that never join have none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], _NO_RANK)

    @functools.cached_property
    def library(self):
        import tokenizers

        return tokenizers.Tokenizer.from_str(self.source)

    @functools.cached_property
    def kinds(self) -> np.ndarray:
        """White space, letter, number or other, for every code point.

        The library may know characters that are newer than Python's tables.
        """
        from tokenizers import Regex, pre_tokenizers

        category = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
        kinds = np.full(len(category), _OTHER, np.uint8)
        kinds[np.char.startswith(category, "L")] = _LETTER
        kinds[np.char.startswith(category, "N")] = _NUMBER
        kinds[[*range(0x09, 0x0E), 0x85, *np.flatnonzero(np.char.startswith(category, "Z"))]] = _SPACE
        new = "".join(map(chr, np.flatnonzero(category[:0x40000] == "Cn")))
        for kind, name in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for part, _ in pre_tokenizers.Split(Regex(name), "removed", invert=True).pre_tokenize_str(new):
                kinds[[ord(c) for c in part]] = kind
        return kinds

    def normalised(self, text: str) -> str:
        if _RARE.search(text):
            return self.library.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma


@functools.lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def _first_of_each(hits: np.ndarray, touches: np.ndarray) -> np.ndarray:
    """Of pairs that overlap the one before (``touches``), every second: three equal symbols hold one pair."""
    at = np.arange(len(hits))
    since = at - np.maximum.accumulate(np.where(touches, 0, at))
    return hits[since % 2 == 0]


def merge_rounds(vocabulary: Vocabulary, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words; ``words`` is the ascending word number of each. Returns both, merged."""
    done = []
    rank = np.full(len(symbols), _NO_RANK)  # of each symbol and the next one of its word
    stale = np.arange(len(symbols))
    while len(symbols):
        stale = stale[stale + 1 < len(symbols)]
        inner = stale[words[stale] == words[stale + 1]]
        rank[inner] = vocabulary.ranks(symbols[inner], symbols[inner + 1])
        first = np.flatnonzero(np.diff(words, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(words)))
        open_ = lowest < _NO_RANK
        done.append((symbols[~open_], words[~open_]))
        hits = np.flatnonzero(open_ & (rank == lowest))
        hits = _first_of_each(hits, np.diff(hits, prepend=-2) == 1)
        symbols[hits] = vocabulary.result[rank[hits]]
        rank[hits] = _NO_RANK
        open_[hits + 1] = False
        joined_at = (np.cumsum(open_) - 1)[hits]
        symbols, words, rank = symbols[open_], words[open_], rank[open_]
        stale = np.concatenate([joined_at, joined_at[joined_at > 0] - 1])
    symbols, words = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*done) if done else ((), ())))
    order = np.argsort(words, kind="stable")
    return symbols[order], words[order]


def merge_long(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """The same merges within one long word, rank by rank: only pairs beside a merge are looked up again."""
    n = len(symbols)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    there = np.ones(n + 1, bool)
    there[n] = False
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def post(at: np.ndarray) -> None:
        at = at[there[after[at]]]
        rank = vocabulary.ranks(symbols[at], symbols[after[at]])
        at, rank = at[rank < _NO_RANK], rank[rank < _NO_RANK]
        order = np.argsort(rank, kind="stable")
        kept, cuts = np.unique(rank[order], return_index=True)
        for r, part in zip(kept.tolist(), np.split(at[order], cuts[1:])):
            if r not in waiting:
                heapq.heappush(ranks, r)
            waiting.setdefault(r, []).append(part)

    post(np.arange(n))
    while ranks:
        r = heapq.heappop(ranks)
        at = np.unique(np.concatenate(waiting.pop(r)))
        at = at[there[at] & there[after[at]]]
        at = at[(symbols[at] == vocabulary.left[r]) & (symbols[after[at]] == vocabulary.right[r])]
        at = _first_of_each(at, np.concatenate([[False], after[at[:-1]] == at[1:]])[: len(at)])
        gone = after[at]
        symbols[at] = vocabulary.result[r]
        there[gone] = False
        after[at] = after[gone]
        followed = at[after[at] < n]
        before[after[followed]] = followed
        post(np.unique(np.concatenate([at, before[at][before[at] >= 0]])))
    return symbols[there[:n]]


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Ids of each distinct word (UTF-8 bytes, none empty)."""
    data, at = joined(words, "")
    symbols = vocabulary.inner[data]
    symbols[at[1:] - 1] = vocabulary.last[data[at[1:] - 1]]
    sizes = np.diff(at)
    own = {i: [vocabulary.special[t]] for t in vocabulary.special if (i := pc.index(words, pa.scalar(t, words.type)).as_py()) >= 0}
    own |= {i: merge_long(vocabulary, symbols[at[i] : at[i + 1]]) for i in np.flatnonzero(sizes > LONG_WORD).tolist()}
    apart = np.zeros(len(sizes), bool)
    apart[list(own)] = True
    rest = ~np.repeat(apart, sizes)
    ids, numbers = merge_rounds(vocabulary, symbols[rest], np.repeat(np.arange(len(sizes)), sizes)[rest])
    for i in own:
        numbers = np.append(numbers, np.full(len(own[i]), i))
        ids = np.append(ids, own[i])
    ids = ids[np.argsort(numbers, kind="stable")]
    ends = np.cumsum(np.bincount(numbers, minlength=len(sizes)))
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int64)), pa.array(ids.astype(np.int32)))


def word_bounds(vocabulary: Vocabulary, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All parts as bytes, where each starts, where each word or run of white space starts, and which are words.

    A special token is a part of its own and one word.
    """
    data, at = joined(pa.array(parts, pa.large_string()), "")
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kinds = vocabulary.kinds[codes]
    start = np.ones(len(codes) + 1, bool)  # by character
    start[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
    part = np.searchsorted(lead, at)
    start[part] = True
    # An apostrophe on its own before a letter takes these letters with it.
    quote = np.flatnonzero((codes == 0x27) & start[:-1] & start[1:])
    quote = quote[~np.isin(quote + 1, part)]
    padded = np.concatenate([codes, [0, 0]])
    one, two = padded[quote + 1], np.where(np.isin(quote + 2, part), 0, padded[quote + 2])
    is_in = lambda letters, found: np.isin(found, [ord(c) for c in letters])
    short = is_in("stmd", one)
    long = (is_in("rv", one) & is_in("e", two)) | (is_in("l", one) & is_in("l", two))
    for rows, size in ((short, 2), (long, 3)):
        start[quote[rows] + 1] = False
        start[quote[rows] + size] = True
    for i in (i for i, p in enumerate(parts) if p in vocabulary.special):
        start[part[i] + 1 : part[i + 1]] = False
    begins = np.flatnonzero(start[:-1])
    return data, at, np.append(lead[begins], len(data)), kinds[begins] != _SPACE


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Ids of each text; null has none."""
    parts, owner = [], []
    marks = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
    for i, text in enumerate(texts.to_pylist()):
        for part in marks.split(text) if text and vocabulary.special else [text or ""]:
            parts.append(part if part in vocabulary.special else vocabulary.normalised(part))
            owner.append(i)
    data, at, bounds, wanted = word_bounds(vocabulary, parts)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    coded = words.filter(pa.array(wanted)).dictionary_encode()
    ids = _encode_words(vocabulary, coded.dictionary).take(coded.indices)
    text_of = np.asarray(owner)[np.searchsorted(at, bounds[:-1][wanted], side="right") - 1]
    sizes = np.bincount(text_of, np.asarray(ids.value_lengths()), len(texts)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), ids.flatten())


def read_vocabulary(path: str) -> str:
    """A vocabulary file of the tokenizers library: BPE with word ends on byte characters."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) of every row: the text's token ids.

    Special tokens that a text spells out get their own ids. A null, empty or
    blank text has no ids. Repeated rows and ids each keep their own row;
    other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the vocabulary has a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], SLICE_BYTES):
                ids = _encode_texts(_vocabulary(table.value), batch["text"][start:stop])
                yield pa.record_batch([batch["id"][start:stop], ids], ["id", "ids"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def _listed(ids: pa.Array, entries: pa.Array) -> Iterator[memoryview]:
    """For each list of ids, their entries with a space between; ``entries`` end in one."""
    return (data[:-1] for data in joined_bytes(ids, entries))


def _token_texts(vocabulary: Vocabulary) -> pa.Array:
    """Each token's text and a space; ids that the vocabulary leaves out are null."""
    texts = (vocabulary.tokens.get(i) for i in range(max(vocabulary.tokens) + 1))
    return pa.array([None if t is None else f"{t} ".encode() for t in texts], pa.large_binary())


def decode(tokens: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and ``text`` of every row: the tokens its ids stand for, with a space between; null has none."""
    ship_package(tokens.sparkSession)
    table = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _token_texts(_vocabulary(table.value))
        for batch in batches:
            yield pa.record_batch([batch[0], binaries([bytes(x) for x in _listed(batch[1], entries)]).cast(pa.string())], ["id", "text"])

    id_type = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, ids_col).mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", id_col)


def word_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = encode(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary)
    table = spark.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _token_texts(_vocabulary(table.value))
        decimals = pa.array([f"{i} ".encode() for i in range(len(entries))], pa.large_binary())
        for batch in batches:
            sha = lambda parts: pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string())
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pc.list_value_length(batch["ids"]).cast(pa.int64()),
                "ids_sha256": sha(_listed(batch["ids"], decimals)),
                "decoded_sha256": sha(_listed(batch["ids"], entries)),
            })

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
