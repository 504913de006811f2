"""Session helpers: shared scratch space and shipping the package to executors."""

from __future__ import annotations

import io
import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage output write below it, so it must be a
    location every executor can reach. The session owner sets it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session may stage in a fresh local folder.
        path = tempfile.mkdtemp(prefix="run-")
        logging.getLogger("ledgerkit").warning("spark.checkpoint.dir unset; using %s", path)
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint folder, unique per call."""
    return f"{checkpoint_dir(spark)}/ledgerkit/{purpose}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Steps that run Python on executors (file parsing, workbook writing)
    need the package there. It is zipped in memory, written below the shared
    checkpoint folder and distributed with ``addPyFile``; clusters that
    install it on every node lose nothing by this.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledgerkit_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{scratch_path(spark, 'package')}/ledgerkit.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    sc._ledgerkit_shipped = True
