"""Cell-level text rules shared by every feed.

Uploaded billing files arrive as text. Before any rule looks at a cell, the
journals treat a fixed set of spreadsheet null spellings as missing, and some
rules strip white space the way Python's ``str.strip`` does. Both are plain
column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as a missing value (exact, case-sensitive, untrimmed).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Python's str.isspace() set: Unicode White_Space plus the four ASCII
# information separators, which Java's \s does not cover.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
_ONLY_SPACE_PATTERN = rf"(?U)^{_WS}*$"

# What a missing part prints as in descriptions and references.
NULL_TEXT = "nan"


def is_null_token(c: Column) -> Column:
    """True when the cell holds one of the null spellings."""
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """The cell, or null when it holds a null spelling."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_blank(c: Column) -> Column:
    """True when the value is null or holds only white space."""
    return c.isNull() | c.rlike(_ONLY_SPACE_PATTERN)


def or_text(c: Column, text: str) -> Column:
    """The value, or ``text`` when it is null."""
    return F.coalesce(c, F.lit(text))


def remove_spaces(c: Column) -> Column:
    """Remove every U+0020 space; null stays null."""
    return F.replace(c, F.lit(" "), F.lit(""))
