"""Group documents that are nearly the same, by MinHash signatures in an inverted index.

A document is posted under the coordinates of its signature, each with its
value. Two documents over the similarity threshold agree in ``MATCHES``
coordinates or more, all but surely, so they meet under one of the rarest
``COORDINATES - MATCHES + 1`` of either. Postings that only one document has,
and the common rest, are skipped.

Under each posting, documents are first held against the most typical one.
Groups of copies thus need one comparison a document. What then remains apart
is compared pair by pair, so no link is lost; documents with too many shingles
of their own can't be linked and are left out first. A pair is looked at once,
under the first posting that both have, and sketches of the smallest shingle
hashes rule out what is clearly less similar. Every link is confirmed on the
full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.repeats import pack_sorted, unpack_sorted
from ledgerkit.llm.words import Words, find_words, mix, slices, windows
from ledgerkit.session import scratch_path, ship_package

COORDINATES = 32
MATCHES = 16
#: Shingle hashes in a sketch. Shorter documents are sketched whole, so their similarity is known from it.
SKETCH = 256
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _written(frame: DataFrame) -> DataFrame:
    """The frame, written to shared storage and read again."""
    path = scratch_path(frame.sparkSession, "near-duplicates")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, and where each text's begin. Short texts are one shingle."""
    hashes, counts = words.hashes(), words.counts
    long = windows(hashes, size)
    every = np.zeros(len(hashes), np.uint64)
    every[: len(long)] = long
    keep = words.whole(size)
    for count in range(1, size):
        rows = words.first[:-1][counts == count]
        if len(rows):
            every[rows] = mix(windows(hashes, count)[rows] + np.uint64(count))
            keep[rows] = True
    return every[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                hashes, first = _shingles(find_words(batch["text"][start:stop], lower=True), size)
                full = np.flatnonzero(np.diff(first))
                values = np.stack([np.minimum.reduceat(hashes * f, first[full]) if len(full) else np.zeros(0, np.uint64) for f in _FACTORS], 1)
                values = values & ~np.uint64(0xFF) | np.arange(COORDINATES, dtype=np.uint64)
                counts, prints, signatures = np.zeros(stop - start, np.int64), [None] * (stop - start), [None] * (stop - start)
                for row, value in zip(full, values.view(np.int64)):
                    own = np.unique(hashes[first[row] : first[row + 1]])
                    counts[row], prints[row], signatures[row] = len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), value
                yield pa.record_batch([batch["id"][start:stop], pa.array(counts), binary(prints), pa.array(signatures, pa.list_(pa.int64()))], ["id", "n_shingles", "print", "signature"])

    binary = lambda values: pa.array(values, pa.binary())
    return run


def _sets(size: int):
    """The distinct shingles of each text, packed; 48 bits of each hash are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                hashes, first = _shingles(find_words(batch["text"][start:stop], lower=True), size)
                hashes >>= np.uint64(16)
                sets = [pack_sorted(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([batch["id"][start:stop], pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest ``SKETCH`` shingle hashes of each set; 32 bits of each are kept."""
    for batch in batches:
        values = ((unpack_sorted(x) >> np.uint64(16)).astype(np.uint32).view(np.int32) ^ np.int32(-(1 << 31)) for x in batch["shingles"])  # keeps the order
        yield pa.record_batch([batch["id"], pa.array([np.unique(x)[:SKETCH] for x in values], pa.list_(pa.int32()))], ["id", "sketch"])


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``id`` and ``own``: how many of a set's shingles no other of ``sets`` has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["shingles"]):
                hashes = [unpack_sorted(x) for x in batch["shingles"][start:stop]]
                ids = batch["id"][start:stop].take(pa.array(np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])))
                yield pa.record_batch([ids, pa.array(np.concatenate(hashes).view(np.int64))], ["id", "shingle"])

    shingles = sets.mapInArrow(run, f"id {sets.schema['id'].dataType.simpleString()}, shingle long")
    once = shingles.groupBy("shingle").agg(F.count("*").alias("often"), F.min("id").alias("id")).where("often = 1")
    return once.groupBy("id").agg(F.count("*").alias("own"))


def _similar(percent: int):
    """Pairs whose sets share ``percent`` of their union or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for row, (a, b) in enumerate(zip(batch["one"], batch["two"])):
                both = np.sort(np.concatenate([unpack_sorted(a), unpack_sorted(b)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep[row] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in links ``a``, ``b``.

    Each round hangs neighbours on the smallest id around them, in
    the fashion of alternating large and small stars, until nothing moves.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = _written(small.select("x.*").where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of near duplicates.

    Returns ``id_col``, ``n_shingles`` (distinct windows of ``size`` words;
    fewer words are one shingle), ``component_id`` (smallest id that links
    reach) and ``kept`` (whether that is the row's own). Two documents are
    linked if their sets share ``percent`` of their union or more; ``percent`` is
    80 or higher. Words are runs other than ASCII white space, with A-Z turned into a-z. Null and
    wordless texts, and rows with a null id, are linked with nothing and kept.
    Ids are taken as unique: rows that repeat an id share its group. Other
    columns are not looked at.
    """
    if percent < 80:
        raise ValueError("signatures find links of 80 percent and more")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    marked = _written(docs.mapInArrow(_signatures(size), f"id {id_type}, n_shingles long, print binary, signature array<long>"))
    # Equal sets are one class, and only its first document is compared.
    classes = marked.where("id is not null and n_shingles > 0").groupBy("print").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    posted = classes.select("id", "n", "signature", F.explode("signature").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("often")).where("often > 1")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("often", "posting"))), 1, COORDINATES - MATCHES + 1)
    skipped = F.lit(COORDINATES) - F.count("*")  # postings of this document alone are its rarest
    prefixes = posted.select("id", "posting").join(shared, "posting").groupBy("id").agg(
        rarest.alias("rarest"), skipped.cast("int").alias("alone"), F.sum("often").alias("weight"))
    prefixes = prefixes.select("id", "weight", F.explode(F.slice("rarest", F.lit(1), F.greatest(F.lit(0), F.lit(COORDINATES - MATCHES + 1) - F.col("alone")))).alias("x"))
    postings = _written(prefixes.select("id", "weight", "x.posting"))
    signatures = classes.select("id", "n", "signature").join(postings.select("id").distinct(), "id", "left_semi")
    signatures = _written(signatures)
    # Texts are moved once; all that follows works on the packed sets of documents that meet another.
    sets = docs.join(signatures.select("id"), "id", "left_semi").mapInArrow(_sets(size), f"id {id_type}, shingles binary")
    sets = _written(sets.dropDuplicates(["id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
        return both.select("a", "b", "one", "two").mapInArrow(_similar(percent), f"a {id_type}, b {id_type}")

    # The document whose values are the most common ones has the least text of its own.
    typical = postings.groupBy("posting").agg(F.min(F.struct(-F.col("weight"), "id")).alias("typical")).select("posting", F.col("typical.id").alias("b"))
    one = postings.join(signatures, "id").select("posting", F.col("id").alias("a"), F.col("n").alias("n1"), F.col("signature").alias("s1"))
    two = typical.join(signatures, typical["b"] == signatures["id"]).select("posting", "b", F.col("n").alias("n2"), F.col("signature").alias("s2"))
    near = one.join(two, (one["posting"] == two["posting"]) & (F.col("a") != F.col("b")) & _may_link(percent))
    stars = _written(near.select("a", "b").distinct())
    links = _written(confirmed(stars))
    groups = components(links)
    # Under each posting, what is still apart is compared pair by pair, once for each pair.
    placed = postings.join(groups, "id", "left").select("posting", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("posting")
    open_ = _written(placed.join(apart, "posting"))
    left = sets.join(open_.select("id").distinct(), "id", "left_semi")
    own = _own_shingles(left)
    # What two documents share is at most what either shares with any other.
    able = signatures.join(own, "id", "left").withColumn("most", F.col("n") - F.coalesce("own", F.lit(0))).where(100 * F.col("most") >= percent * F.col("n"))
    sketches = left.mapInArrow(_sketches, f"id {id_type}, sketch array<int>")
    under = open_.groupBy("id", "component").agg(F.collect_set("posting").alias("under"))
    able = _written(under.join(able, "id").join(sketches, "id").select("component", "id", "n", "most", "signature", "sketch", "under"))
    side = lambda id_, k: able.select(F.explode("under").alias("posting"), *[F.col(c).alias(x) for c, x in zip(able.columns, (f"c{k}", id_, f"n{k}", f"m{k}", f"s{k}", f"k{k}", f"u{k}"))])
    one, two = side("a", 1), side("b", 2)
    most = F.least("m1", "m2")
    reach = 100 * most >= percent * (F.col("n1") + F.col("n2") - most)
    first = one["posting"] == F.array_min(F.array_intersect("u1", "u2"))
    pairs = one.join(two, (one["posting"] == two["posting"]) & (F.col("c1") < F.col("c2")) & reach & first & _may_link(percent) & _alike(percent)).select("a", "b")
    more = confirmed(_written(pairs.join(stars, ((pairs["a"] == stars["a"]) & (pairs["b"] == stars["b"])), "left_anti")))
    groups = components(links.union(more))
    members = classes.select("print", "id").join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    out = marked.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("print")).alias("print")).join(members, "print", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _may_link(percent: int):
    sizes = 100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2")
    return sizes & (F.size(F.array_intersect("s1", "s2")) >= MATCHES)


def _alike(percent: int):
    """Whether two sketches leave room for a link.

    Whole sketches tell the shared shingles, but for one that may be lost to
    equal hashes. Otherwise the smallest hashes of both are a random sample of
    the union, judged with five standard deviations to spare.
    """
    shared = F.array_intersect("k1", "k2")
    both = F.size(shared) + 1
    whole = 100 * both >= percent * (F.col("n1") + F.col("n2") - both)
    share = percent / 100
    least = SKETCH * share - 5 * (SKETCH * share * (1 - share)) ** 0.5
    sample = F.slice(F.array_sort(F.array_union("k1", "k2")), 1, SKETCH)
    return F.when(F.greatest("n1", "n2") <= SKETCH, whole).otherwise(F.size(F.array_intersect(sample, shared)) >= least)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its group by 3-word shingles that are 85 percent the same, and whether it stays."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), 3, 85)
