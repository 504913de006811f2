"""Token ids and decoded text equal those of the tokenizer library."""

import os
import random

import pyarrow as pa
import pytest

from ledgerkit.llm import word_bpe


@pytest.fixture(scope="module")
def source():
    return word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(documents, source):
    pick = random.Random(5)
    parts = ["'s", "'ll", "don't", "'", " ", "\n", "　", "é", "é", "Straße", "ΣΑΣ", "İ", "12", "٣", "!?", "😀", "Hello",
             "'re", "''", "S'S", "漢字", "<|endoftext|>", "<|startoftext|>", "<|", "\x1c", "\x85", "\U000105c0", "x" * 40]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "same", "same", "word " * 20000, "a" * 5000, "".join(pick.choices("etaoinshr", k=3000))]
    tokens = word_bpe.encode(documents(texts), source)
    library = word_bpe._vocabulary(source).library
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: r.ids for r in tokens.collect()} == dict(enumerate(expected))
    back = {r.doc_id: r.text for r in word_bpe.decode(tokens, source).collect()}
    assert back == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(expected)}


def test_every_character(source):
    vocabulary = word_bpe._vocabulary(source)
    every = "".join(chr(c) + "a " [c % 2] for c in range(0x20000) if not 0xD800 <= c < 0xE000)
    texts = [every[i : i + 999] for i in range(0, len(every), 999)]
    library = vocabulary.library.encode_batch(texts, add_special_tokens=False)
    assert word_bpe._encode_texts(vocabulary, pa.array(texts)).to_pylist() == [e.ids for e in library]


def test_repeated_rows_and_empty_table(documents, source):
    rows = word_bpe.encode(documents([(1, "a b"), (1, "a b"), (None, "c")]), source).collect()
    assert len(rows) == 3 and [r.ids for r in rows if r.doc_id == 1] == [[320, 321]] * 2
    assert word_bpe.encode(documents([(1, "x")]).limit(0), source).collect() == []
