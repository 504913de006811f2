"""Table sinks: journals as parquet, with counts gathered during the write.

``write_journal`` writes through Spark's file commit protocol, so a job that
fails (for example on an invalid card date) commits nothing. Counts of
payable, tax and detail entries are collected with ``observe`` while the
rows stream to disk, so reporting them costs no second pass.

``publish_version`` replaces a folder's published content atomically without
deleting anything: each write goes to a fresh version folder, and a small
pointer file, swapped in by a single rename, names the current one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.legs import posting_kind
from ..session import scratch_path

log = logging.getLogger("ledgerkit")

CURRENT_POINTER = "_CURRENT"


def write_journal(journal: DataFrame, path: str, *, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> dict[str, int]:
    """Write a journal as parquet and return its entry counts.

    ``partition_by`` writes each value (for example each upload day) as its
    own partition folder.
    """
    kind = posting_kind(F.col("posting_type"), F.col("account_code"))
    obs = Observation("journal_counts")
    observed = journal.observe(
        obs,
        F.count_if(kind == "payable").alias("payable_entries"),
        F.count_if(kind == "tax").alias("tax_entries"),
        F.count_if(kind == "detail").alias("detail_entries"),
        F.count(F.lit(1)).alias("total_entries"),
    )
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    log.info("journal written to %s: %s", path, counts)
    return counts


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once below the checkpoint folder, to be read several times."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def write_pointer(spark: SparkSession, folder: str, text: str) -> None:
    """Replace the pointer file of ``folder`` by one rename, so readers see the old text or the new."""
    fs, _, jvm = _fs(spark, folder)
    staged = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_pointer-{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    pointer = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{CURRENT_POINTER}")
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staged.toUri(), spark._jsc.hadoopConfiguration())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    ctx.rename(fs.makeQualified(staged), fs.makeQualified(pointer), opts)


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The pointer's text (one line); None if nothing has been published in ``folder``."""
    fs, _, jvm = _fs(spark, folder)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{CURRENT_POINTER}")
    if not fs.exists(pointer):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    text = reader.readLine()
    reader.close()
    return text


def publish_version(df: DataFrame, folder: str, *, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version below ``folder`` and point readers at it.

    Earlier versions stay in place; the pointer swap is one rename.
    """
    version = f"v-{uuid.uuid4().hex}"
    target = f"{folder.rstrip('/')}/{version}"
    df.write.format(fmt).mode("errorifexists").save(target)
    write_pointer(df.sparkSession, folder, version)
    return target


def current_version(spark: SparkSession, folder: str) -> str:
    """The folder of the currently published version."""
    name = read_pointer(spark, folder)
    if name is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return f"{folder.rstrip('/')}/{name.strip()}"


def read_published(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(current_version(spark, folder))
