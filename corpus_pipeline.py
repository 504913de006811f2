"""Turn raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)``, with the tables ``labels`` and
``benchmark`` in ``base_dir``. All but the last return the columns of ``docs``.
``run`` writes what each stage returns and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import bpe, decontaminate, near_dedup, pseudonyms, quality
from ledgerkit.session import scratch_path


def _rows(docs: DataFrame) -> DataFrame:
    """Each row whole in one column, beside its text, to pass an operator that only knows an id."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trees = quality.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return quality.judge(_rows(docs), trees, id_col="row").where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark passages don't make up a twentieth."""
    found = decontaminate.find_benchmark_passages(_rows(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet"), id_col="row")
    return found.where("not contaminated").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    out = pseudonyms.pseudonymise(docs, pseudonyms.corpus_key(spark))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", hide_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
