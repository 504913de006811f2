"""Carry-forward and positions agree with brute force for any chunking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.carry import carry_forward
from ledgerkit.operators.positions import chunk_positions, head, slice_rows, tail, with_positions


def _rows(seed=7, files=5, max_lines=40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        seq = rnd.randint(0, 1000) * 10 + f  # unique upload order, unrelated to file id
        for line in range(1, rnd.randint(0, max_lines) + 1):
            value = rnd.choice([None, None, None, 100, 101])
            rows.append((f, seq, line, value))
    return rows


def _brute_force(rows):
    out, state = {}, None
    for f, seq, line, value in sorted(rows, key=lambda r: (r[1], r[2])):
        if value is not None:
            state = value
        out[(f, line)] = state
    return out


@pytest.mark.parametrize("chunk", [1, 3, 7, 1 << 20])
def test_carry_forward_matches_brute_force(spark, chunk):
    rows = _rows()
    df = spark.createDataFrame(rows, "file_id bigint, upload_seq bigint, line_no bigint, v bigint")
    df = df.withColumn("_chunk", F.expr(f"line_no div {chunk}")).repartition(3, "file_id", "_chunk")
    got = carry_forward(df, F.col("v"), "carried").collect()
    assert {(r.file_id, r.line_no): r.carried for r in got} == _brute_force(rows)


def test_carry_forward_per_scope(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "file_id bigint, upload_seq bigint, line_no bigint, v bigint")
    df = df.withColumn("scope", F.col("file_id") % 2).withColumn("_chunk", F.expr("line_no div 4"))
    got = carry_forward(df, F.col("v"), "carried", scope=["scope"]).collect()
    expected = {}
    for s in (0, 1):
        expected.update(_brute_force([r for r in rows if r[0] % 2 == s]))
    assert {(r.file_id, r.line_no): r.carried for r in got} == expected



def _many_files(seed=5):
    """Forty files whose upload positions spread over many blocks, some left empty."""
    rows = _rows(seed=seed, files=40, max_lines=12)
    return [(f, (seq // 10) * 41 + f, line, v) for f, seq, line, v in rows]  # unique per file


@pytest.mark.parametrize("chunk", [1, 5])
def test_carry_forward_across_blocks(spark, chunk):
    rows = _many_files()
    df = spark.createDataFrame(rows, "file_id bigint, upload_seq bigint, line_no bigint, v bigint")
    df = df.withColumn("scope", F.col("file_id") % 3).withColumn("_chunk", F.expr(f"line_no div {chunk}"))
    got = carry_forward(df, F.col("v"), "carried").collect()
    assert {(r.file_id, r.line_no): r.carried for r in got} == _brute_force(rows)
    got = carry_forward(df, F.col("v"), "carried", scope=["scope"]).collect()
    expected = {}
    for s in (0, 1, 2):
        expected.update(_brute_force([r for r in rows if r[0] % 3 == s]))
    assert {(r.file_id, r.line_no): r.carried for r in got} == expected


@pytest.mark.parametrize("chunk", [1, 4, 1 << 20])
def test_chunk_positions_across_blocks(spark, chunk):
    rows = _many_files(seed=9)
    df = spark.createDataFrame(rows, "file_id bigint, upload_seq bigint, line_no bigint, v bigint")
    df = df.withColumn("scope", F.col("file_id") % 2).withColumn("_chunk", F.expr(f"line_no div {chunk}"))
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    got = chunk_positions(df, "pos").collect()
    assert {(r.file_id, r.line_no): r.pos for r in got} == {
        (r[0], r[2]): i + 1 for i, r in enumerate(ordered)}
    got = chunk_positions(df, "pos", scope=["scope"]).collect()
    expected = {}
    for s in (0, 1):
        expected.update({(r[0], r[2]): i + 1 for i, r in enumerate(x for x in ordered if x[0] % 2 == s)})
    assert {(r.file_id, r.line_no): r.pos for r in got} == expected

def _frame(spark, n=257):
    rnd = random.Random(11)
    keys = rnd.sample(range(10 * n), n)
    return spark.createDataFrame([(k, f"r{k}") for k in keys], "k bigint, name string"), sorted(keys)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_match_sorted_order(spark, partitions):
    df, keys = _frame(spark)
    got = with_positions(df, [F.col("k")], partitions=partitions).collect()
    assert sorted((r.position, r.k) for r in got) == list(enumerate(keys, start=1))


def test_head_tail_slice(spark):
    df, keys = _frame(spark, n=31)
    assert [(r.position, r.k) for r in head(df, [F.col("k")], 10).orderBy("position").collect()] == \
        list(enumerate(keys[:10], start=1))
    assert [(r.position, r.k) for r in tail(df, [F.col("k")], 5).orderBy("position").collect()] == \
        list(enumerate(keys, start=1))[-5:]
    assert [(r.position, r.k) for r in slice_rows(df, [F.col("k")], 2, 7).orderBy("position").collect()] == \
        list(enumerate(keys, start=1))[2:7]


def test_short_frames(spark):
    df, keys = _frame(spark, n=3)
    assert head(df, [F.col("k")], 10).count() == 3
    assert tail(df, [F.col("k")], 5).count() == 3
    assert slice_rows(df, [F.col("k")], 2, 7).count() == 1


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_journal_order_positions_for_any_chunking(spark, small_dir, chunk):
    from ledgerkit.operators.legs import ORDER_COLUMNS, visible
    from ledgerkit.plans import card as card_plan
    from ledgerkit.sources.tables import read_table

    lines, files = read_table(spark, small_dir, "card_lines"), read_table(spark, small_dir, "feed_files")
    feed = card_plan.load_card(lines, files, chunk_lines=chunk)
    got = visible(card_plan.card_journal_in_order(feed)).collect()
    expected = with_positions(card_plan.card_journal(card_plan.load_card(lines, files)),
                              [F.col(c) for c in ORDER_COLUMNS])
    want = visible(expected).select(*got[0].__fields__).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert sorted(r.position for r in got) == list(range(1, len(got) + 1))


def test_upload_order_anomalies_across_blocks(spark):
    import datetime as dt

    from ledgerkit.plans.reports import upload_order_anomalies

    rnd = random.Random(21)
    base = dt.datetime(2025, 1, 1)
    rows, file_id = [], 0
    for feed, start in (("card", 1), ("hotel_invoice", 300_000_001)):
        for seq in sorted(rnd.sample(range(start, start + 6000), 60)):
            file_id += 1
            # Mostly increasing times, with late registrations and exact ties.
            at = base + dt.timedelta(minutes=seq - start + rnd.choice([0, 0, 0, -90, -4000, 7]))
            rows.append((feed, file_id, seq, at))
    files = spark.createDataFrame(rows, "feed string, file_id bigint, upload_seq bigint, uploaded_at timestamp")
    expected = {}
    for feed in ("card", "hotel_invoice"):
        latest = None
        for f, i, seq, at in sorted((r for r in rows if r[0] == feed), key=lambda r: r[2]):
            if latest is not None and at < latest:
                expected[i] = int((latest - at).total_seconds())
            latest = at if latest is None else max(latest, at)
    got = {r.file_id: r.lag_seconds for r in upload_order_anomalies(files).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("start,stop", [(0, 3), (180, 260), (495, 900), (700, 800), (5, 5)])
def test_slices_far_from_the_start(spark, start, stop):
    df = spark.range(500).select(F.when(F.col("id") > 2, F.pmod(F.xxhash64("id"), F.lit(40))).alias("a"), "id")
    order = [F.col("a"), F.col("id")]
    rows = sorted(df.collect(), key=lambda r: (r.a is not None, r.a or 0, r.id))
    got = slice_rows(df, order, start, stop, top_rows=0).orderBy("position").collect()
    assert [(r.position, r.id) for r in got] == [(i + 1, r.id) for i, r in enumerate(rows)][start:stop]
