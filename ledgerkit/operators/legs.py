"""Journal layout: the twelve posting columns, leg stacking and leg kinds.

Every journal is three legs stacked by column name: one payable (``AP``)
line and one tax line per invoice, and one coded expense line per input line.
Legs carry hidden ordering columns (``_leg``, ``_key``, ``_seq``, ``_line``)
so delivery order can be restored later without another pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coding import LEDGER_POSTING, PAYABLE_POSTING, TAX_ACCOUNT

JOURNAL_TYPES = (
    ("account_code", "bigint"),
    ("cost_centre", "string"),
    ("project_no", "string"),
    ("activity_code", "bigint"),
    ("invoice_no", "string"),
    ("invoice_date", "date"),
    ("cur_amount", "decimal(28,4)"),
    ("amount", "decimal(28,4)"),
    ("description", "string"),
    ("tax_code", "string"),
    ("posting_type", "string"),
    ("supid", "bigint"),
)

#: Headings of the journal columns in delivered workbooks.
JOURNAL_HEADINGS = {
    "account_code": "Account Code",
    "cost_centre": "Cost Centre",
    "project_no": "Project No",
    "activity_code": "Activity Code",
    "invoice_no": "Invoice No",
    "invoice_date": "Invoice Date",
    "receipt_date": "Receipt Date",
    "cur_amount": "Cur_amount",
    "amount": "Amount",
    "description": "Description",
    "tax_code": "Tax Code",
    "posting_type": "Posting type",
    "supid": "SUPID",
}

# Hidden ordering columns: leg (0 payable, 1 tax, 2 detail), header key
# (raw invoice number), and the detail line's upload order.
ORDER_TYPES = (("_leg", "int"), ("_key", "string"), ("_seq", "bigint"), ("_line", "bigint"))
ORDER_COLUMNS = tuple(n for n, _ in ORDER_TYPES)

PAYABLE_LEG, TAX_LEG, DETAIL_LEG = 0, 1, 2


def conform(
    df: DataFrame,
    *,
    date_column: str = "invoice_date",
    supplier: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the journal columns in order, padding absent ones with typed nulls."""
    have = set(df.columns)
    cols: list[Column] = [F.col(k) for k in keep]
    for name, typ in JOURNAL_TYPES + ORDER_TYPES:
        if name == "supid" and not supplier:
            continue
        out = date_column if name == "invoice_date" else name
        src = name if name in have else (out if out in have else None)
        cols.append((F.col(src) if src else F.lit(None)).cast(typ).alias(out))
    return df.select(*cols)


def stack_legs(*legs: DataFrame) -> DataFrame:
    """Append legs by column name, padding missing columns with null."""
    out = legs[0]
    for leg in legs[1:]:
        out = out.unionByName(leg, allowMissingColumns=True)
    return out


def visible(journal: DataFrame) -> DataFrame:
    """The journal without its hidden ordering columns."""
    return journal.drop(*[c for c in ORDER_COLUMNS if c in journal.columns])


def posting_kind(posting_type: Column, account: Column) -> Column:
    """``payable`` for AP; ``tax`` for GL on the tax account; ``detail`` otherwise.

    A detail line booked to the tax account by a supplied code counts as tax,
    exactly as the run summary counts it.
    """
    return (
        F.when(posting_type == PAYABLE_POSTING, F.lit("payable"))
        .when((posting_type == LEDGER_POSTING) & (account == TAX_ACCOUNT), F.lit("tax"))
        .otherwise(F.lit("detail"))
    )
