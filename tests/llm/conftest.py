"""Small tables for the corpus operators."""

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from texts (or rows of id and text)."""

    def build(texts, extra=True):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        return frame.selectExpr("*", "'x' as block", "1 as id", "null as keys") if extra else frame

    return build
