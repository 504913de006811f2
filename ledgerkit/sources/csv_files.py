"""Read billing exports straight from CSV files with Spark's CSV reader.

Files are ``;`` separated, ``"`` quoted with doubled quotes inside, may hold
quoted line breaks, start with a header line and are encoded in ISO-8859-15.
Spark's reader does not accept that charset, so files are read as
ISO-8859-1 (identical except for eight code points) and those eight
characters are translated back, in headers and cells.

Files with different layouts must not share one read: a multi-file CSV scan
binds columns by position. So every file's header is read first (one small
read per file, on executors), files are grouped by header, each group is
read once, and the groups are stacked by column name, missing columns null.

Order is the order of the given paths (directories expanded in name order),
then the line within the file. Line numbers are exact and 1-based: each
split's rows are numbered by a per-split counter, and a small table with one
row per split gives each split its offset within the file.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir, ship_package

# The eight code points where ISO-8859-15 differs from ISO-8859-1, as read
# through ISO-8859-1, and the Latin-9 characters they stand for.
LATIN1_FORMS = "¤¦¨´¸¼½¾"
LATIN9_FORMS = "€ŠšŽžŒœŸ"


def to_latin9(text: str) -> str:
    return text.translate(str.maketrans(LATIN1_FORMS, LATIN9_FORMS))


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Files under ``paths`` in the given order; directories expand in name order."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out: list[str] = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        if status.isDirectory():
            children = [s for s in fs.listStatus(path) if s.isFile()]
            names = sorted(str(s.getPath().toString()) for s in children
                           if not s.getPath().getName().startswith(("_", ".")))
            out.extend(names)
        else:
            out.append(str(status.getPath().toString()))
    return out


def _first_record(path: str) -> list[str]:
    """Header of one file, read on an executor (only the first record is parsed)."""
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        pafs.LocalFileSystem(), path)
    csv.field_size_limit(sys.maxsize)
    with fs.open_input_stream(inner) as stream:
        text = io.TextIOWrapper(io.BufferedReader(stream), "iso8859_15", errors="replace", newline="")
        for row in csv.reader(text, delimiter=";", quotechar='"'):
            if row:
                return row
    return []


def file_headers(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``path``, ``file_order`` and ``header`` of each file, read by executors."""
    ship_package(spark)
    listing = spark.createDataFrame(
        [(p, i) for i, p in enumerate(files, start=1)], "path string, file_order bigint"
    )
    schema = T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("file_order", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ])

    def headers(batches):
        for b in batches:
            yield pd.DataFrame({"path": b["path"], "file_order": b["file_order"],
                                "header": [_first_record(p) for p in b["path"]]})

    n = max(1, min(len(files), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return listing.repartition(n).mapInPandas(headers, schema)


def normalized_path(c):
    """Local file URIs (``file:/x``, ``file:///x``) as plain paths; others unchanged."""
    return F.regexp_replace(c, "^file:/+", "/")


def _read_group(spark: SparkSession, paths: Sequence[str], header: Sequence[str],
                columns: Mapping[str, str] | None, multi_line: bool) -> DataFrame:
    """One CSV read of files sharing ``header``, columns renamed by position."""
    raw = (
        spark.read.option("sep", ";").option("quote", '"').option("escape", '"')
        .option("header", True).option("encoding", "ISO-8859-1")
        .option("multiLine", multi_line).option("mode", "PERMISSIVE")
        .schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))]))
        .csv(list(paths))
    )
    cells: dict[str, list] = {}
    for i, name in enumerate(header):
        target = name if columns is None else columns.get(name)
        if name == "" and columns is None:
            target = f"Unnamed: {i}"
        if target is not None:
            cells.setdefault(target, []).append(F.translate(F.col(f"c{i}"), LATIN1_FORMS, LATIN9_FORMS))
    # Headers that map to one column share it: the first filled cell counts.
    picked = [F.coalesce(*c).alias(target) for target, c in cells.items()]
    return raw.select(
        normalized_path(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *picked,
    )


@dataclass(frozen=True)
class CsvFeed:
    """Lines and an upload register read from CSV files."""

    lines: DataFrame
    files: DataFrame


def read_feed(spark: SparkSession, paths: Sequence[str], *, feed: str | None = None,
              columns: Mapping[str, str] | None = None, multi_line: bool = True) -> CsvFeed:
    """Read CSV exports into ``lines`` (file_id, line_no, cells) and ``files``.

    ``columns`` maps raw (decoded) header names to output names; names not
    in it are dropped. Without it every header is kept under its own name.
    ``feed`` labels the register rows. ``multi_line`` allows quoted line
    breaks and makes each file one split; turn it off for very large files
    without them.
    """
    files = list_files(spark, paths)
    if not files:
        raise ValueError("no files to read")
    layouts = (
        file_headers(spark, files).groupBy("header")
        .agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    )
    parts = [
        _read_group(spark, r["paths"], [to_latin9(h) for h in r["header"]], columns, multi_line)
        for r in layouts
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    if columns is not None:
        wanted = list(dict.fromkeys(columns.values()))
        stacked = stacked.select(
            "_path", "_block", "_row",
            *[F.col(c) if c in stacked.columns else F.lit(None).cast("string").alias(c) for c in wanted],
        )

    # The register is built from the listing already held for planning the
    # reads (one entry per file), not by reading the file heads again.
    order = {p: i for i, p in enumerate(files, start=1)}
    entries = [
        (p, order[p], order[p], feed, p.rsplit("/", 1)[-1], None, [to_latin9(h) for h in r["header"]])
        for r in layouts for p in r["paths"]
    ]
    register = spark.createDataFrame(
        entries,
        "path string, file_id bigint, upload_seq bigint, feed string, file_name string, "
        "uploaded_at timestamp, header array<string>",
    )
    # Materialise once: numbering reads the rows twice (split counts, then rows).
    checkpoint_dir(spark)
    stacked = stacked.checkpoint(eager=True)
    splits = stacked.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = (
        stacked.join(offsets, ["_path", "_block"])
        .join(register.select(normalized_path(F.col("path")).alias("_path"), "file_id"), "_path")
        .withColumn("line_no", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
    )
    cells = [c for c in stacked.columns if not c.startswith("_")]
    return CsvFeed(numbered.select("file_id", "line_no", *cells), register.drop("path"))
