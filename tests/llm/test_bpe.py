"""Token ids equal those of the tokenizer library, and decode to the same bytes."""

import os
import random

import pytest

from ledgerkit.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library_and_round_trip(documents, ranks):
    pick = random.Random(7)
    parts = ["'s", "'ll", "don't", "'", " ", "  ", "\n", "\t", " ", "　", "é", "Straße", "12", "٣", "!?", "😀", "Hello", "x" * 40]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(200)]
    texts += [None, "", " ", "same", "same", "word " * 20000, "a" * 5000]
    docs = documents(texts)
    tokens = bpe.encode(docs, ranks)
    got = {r.doc_id: r.ids for r in tokens.collect()}
    library = bpe._encoding(ranks)
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = {r.doc_id: bytes(r.content) for r in bpe.decode(tokens, ranks).collect()}
    assert back == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_table(documents, ranks):
    assert [r.ids for r in bpe.encode(documents([(1, "a b"), (1, "a b"), (None, "c")]), ranks).collect()].count([64, 275]) == 2
    assert bpe.encode(documents([(1, "x")]).limit(0), ranks).collect() == []
