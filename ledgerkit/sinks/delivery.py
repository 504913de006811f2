"""Deliver journals as workbooks to a folder, all at once, and tell what the folder then holds.

A delivery is written to a folder of its own below the one that the caller
names. One pointer file says which delivery counts. It changes only after every
journal is booked and every workbook in place, so a run that fails leaves the
earlier delivery as it was.
"""

from __future__ import annotations

import decimal
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coding import PAYABLE_POSTING, TAX_ACCOUNT
from ..functions.numbers import TOTAL_TYPE
from ..operators.legs import JOURNAL_HEADINGS, ORDER_COLUMNS
from ..session import ship_package
from .tables import current_version, stored, write_pointer
from .workbook import SHEET_ROW_LIMIT, cell_xml, export_workbooks, list_workbooks, raw_rows, sheet_name, workbook_cells

COUNTS = ("payable_entries", "tax_entries", "detail_entries", "total_entries", "dated_entries")


def deliver(journals: Mapping[str, DataFrame], sheets: Mapping[str, str], folder: str, *,
            rows_per_book: int = SHEET_ROW_LIMIT - 1) -> DataFrame:
    """Write each journal (with its ordering columns) as workbooks ``{name}-{number}.xlsx``.

    Returns :func:`delivered` of the new delivery.
    """
    spark = next(iter(journals.values())).sparkSession
    booked = {name: stored(journal, f"{name}-delivery") for name, journal in journals.items()}
    version = f"delivery-{uuid.uuid4().hex}"
    for name, journal in booked.items():
        export_workbooks(journal, f"{folder.rstrip('/')}/{version}", sheets[name], [F.col(c) for c in ORDER_COLUMNS],
                         headings=JOURNAL_HEADINGS, rows_per_book=rows_per_book, name=name)
    write_pointer(spark, folder, version)
    return delivered(spark, folder)


def delivered(spark: SparkSession, folder: str) -> DataFrame:
    """One row per journal: what the workbooks of the current delivery hold, read from them."""
    ship_package(spark)
    payable_cell, tax_cell = (cell_xml(v).encode()[2:] for v in (PAYABLE_POSTING, TAX_ACCOUNT))
    codes = [JOURNAL_HEADINGS[c] for c in ("account_code", "posting_type", "amount")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed, content in zip(batch["feed"].to_pylist(), batch["content"]):
                content = content.as_py()
                headings = next(workbook_cells(content))
                rows = raw_rows(content)
                next(rows)
                account, posting, amount = map(headings.index, codes)
                date = next(i for i, h in enumerate(headings) if h.endswith("Date"))
                counts, total = dict.fromkeys(COUNTS, 0), decimal.Decimal(0)
                for row in rows:
                    kind = "payable_entries" if row[posting] == payable_cell else "tax_entries" if row[account] == tax_cell else "detail_entries"
                    counts[kind] += 1
                    counts["total_entries"] += 1
                    counts["dated_entries"] += row[date].startswith(b' s="1"')
                    if row[amount] != b"/>":
                        total += decimal.Decimal(row[amount][len("><v>"):-len("</v></c>")].decode())
                yield pa.record_batch(
                    [pa.array([feed]), pa.array([sheet_name(content)]), pa.array([headings], pa.list_(pa.string())),
                     *[pa.array([counts[c]], pa.int64()) for c in COUNTS], pa.array([total], pa.decimal128(28, 4))],
                    ["feed", "sheet", "headings", *COUNTS, "amount"])

    books = list_workbooks(spark, current_version(spark, folder)).select(F.regexp_extract("path", r"([^/]+)-[0-9]+\.xlsx$", 1).alias("feed"), "content")
    schema = f"feed string, sheet string, headings array<string>, {', '.join(f'{c} bigint' for c in COUNTS)}, amount {TOTAL_TYPE}"
    return books.mapInArrow(count, schema).groupBy("feed", "sheet", "headings").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
