"""What the corpus jobs return for a small folder of tables, digests included, against plain recomputation."""

import hashlib
import os
import random
import zlib

import pytest
import test_decontaminate
import test_near_dedup
import test_phrase_dedup
import test_quality
import test_window_dedup
from tokenizers import Tokenizer

from ledgerkit.llm import bpe, decontaminate, language, near_dedup, phrase_dedup, quality, window_dedup, word_bpe


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages just below and above every length that counts, copies, and odd rows."""
    pick = random.Random(21)
    word = lambda: "".join(pick.choices("abcdefghijkéü", k=pick.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = {n: prose(n) for n in (12, 13, 34, 35, 60)}
    out = [prose(90) + f" {p}\n" + prose(40) for p in passages.values() for _ in range(3)]
    base = [word() for _ in range(200)]
    for changed in (0, 2, 5, 11, 40):
        copy = list(base)
        for at in pick.sample(range(200), changed):
            copy[at] = word()
        out.append(" ".join(copy))
    out += ["z" * 199, "z" * 199, "y" * 200, "y" * 200, out[0], out[0].upper(), "one two", "two one", "one two", "", " \n", None]
    return out, [(7, passages[13]), (11, passages[60]), (2, "one two"), (5, None), (9, passages[12] + " tail")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, ["de", "en", None][i % 3], "s", len(t or "")) for i, t in enumerate(texts[0])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(texts[1], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def rows(frame, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in frame.collect()}


def test_repeated_strings(spark, folder, texts):
    got = rows(phrase_dedup.kept_byte_digests(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == {i: (*counts, sha(left)) for i, (*counts, left) in enumerate(test_phrase_dedup.brute(texts[0], 200))}
    assert any(r[1] for r in got.values())


def test_repeated_windows(spark, folder, texts):
    got = rows(window_dedup.kept_word_digests(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert got == {i: (n, gone, sha(left)) for i, (n, gone, left) in enumerate(test_window_dedup.brute(texts[0], 35))}
    assert any(r[1] for r in got.values())


def test_near_duplicates(spark, folder, texts):
    got = rows(near_dedup.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert got == test_near_dedup.brute(texts[0], 3, 85)


def test_benchmark_passages(spark, folder, texts):
    got = rows(decontaminate.contamination_report(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {i: (n, hit, len(names), sha(",".join(names)), bad) for i, (n, hit, names, bad) in enumerate(test_decontaminate.brute(*texts, 13))}


def test_byte_tokens(spark, folder, texts):
    got = rows(bpe.round_trip_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256")
    library = bpe._encoding(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    ids = [library.encode_ordinary(t or "") for t in texts[0]]
    assert got == {i: (len(x), sha(" ".join(map(str, x))), sha(texts[0][i] or "")) for i, x in enumerate(ids)}


def test_word_tokens(spark, folder, texts):
    got = rows(word_bpe.word_token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts[0]]
    assert got == {i: (len(x), sha(" ".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)}


def test_quality_counts(spark, folder, texts):
    got = rows(quality.quality_report(spark, folder), *quality.COUNTS, "base_failed")
    expected = {i: test_quality.brute(t) for i, t in enumerate(texts[0])}
    assert got == {i: (*c, c[0] < 50 or 100 * c[4] > 50 * c[0]) for i, c in expected.items()}


def test_languages(spark, folder, texts):
    got = rows(language.language_report(spark, folder), "held_out", "lang_pred", "score")
    assert len(got) == len(texts[0])
    for i, (held_out, lang, score) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert lang in ({"de", "en", "und"} if (texts[0][i] or "").strip() else {"und"})
