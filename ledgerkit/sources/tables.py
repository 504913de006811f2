"""Line tables and the upload register, read the way every journal needs them.

A line is one distinct ``(file_id, line_no)``: the same line may be delivered
twice, always identically, and counts once. Input order is the upload order
of the file (``feed_files.upload_seq``), then ``line_no``. Cells that hold a
null spelling are read as null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import null_if_token
from .headers import LINE_COLUMNS, LINE_TABLES, REQUIRED_HEADERS

# Lines per carry-forward chunk: a file is split into chunks of this many
# consecutive lines, so no task ever holds a whole large file.
CHUNK_LINES = 1 << 20

KEY_COLUMNS = ("file_id", "line_no")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def upload_day(uploaded_at: Column) -> Column:
    """UTC calendar day of an upload instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(uploaded_at, F.current_timezone()))


@dataclass(frozen=True)
class FeedLines:
    """Distinct, token-cleaned lines of one feed plus what its files carry.

    ``lines`` holds ``file_id``, ``line_no``, ``upload_seq``, ``_chunk``, any
    scope columns and the requested cell columns. ``present`` is the set of
    raw header names listed by at least one file of the feed. With a scope
    (for example one upload day per batch), presence is decided per scope
    value and carried as boolean ``_has_*`` columns named in ``flags``;
    without ``flags`` it is that of the whole feed.
    """

    feed: str
    lines: DataFrame
    present: frozenset
    scope: tuple
    flags: tuple = ()

    def has(self, raw_header: str) -> bool:
        return raw_header in self.present

    @property
    def flag_columns(self) -> list[str]:
        """Names of the per-scope presence columns."""
        return [flag_column(h, self.flags) for h in self.flags]

    def flag(self, raw_header: str | tuple[str, ...]) -> Column:
        """Whether some file in scope lists ``raw_header`` (of a tuple: all of them), as a column."""
        if not self.flags:
            return F.lit(raw_header in self.present)
        if raw_header not in self.flags:
            raise KeyError(f"no presence flag for {raw_header!r}")
        return F.col(flag_column(raw_header, self.flags))


def flag_column(raw_header: str | tuple[str, ...], flags) -> str:
    return f"_has_{list(flags).index(raw_header)}"


def _lists(raw_header: str | tuple[str, ...]) -> Column:
    """Whether a file's header lists the name, or every name of a tuple."""
    names = (raw_header,) if isinstance(raw_header, str) else raw_header
    return reduce(and_, [F.array_contains("header", name) for name in names])


def feed_layouts(files: DataFrame, feed: str) -> dict[tuple[str, ...], int]:
    """The header layouts of the feed's files, with the number of files of each."""
    layouts = files.where(F.col("feed") == feed).groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    return {tuple(r["header"] or ()): r["files"] for r in layouts.collect()}


def listed_headers(layouts: Iterable[tuple[str, ...]], together: Sequence[tuple[str, ...]] = ()) -> frozenset:
    """Raw header names that any layout lists, and the tuples of ``together`` of which one layout lists all names."""
    layouts = [frozenset(h) for h in layouts]
    return frozenset().union(*layouts, [group for group in together if any(h.issuperset(group) for h in layouts)])


def feed_headers(files: DataFrame, feed: str, together: Sequence[tuple[str, ...]] = ()) -> frozenset:
    """As :func:`listed_headers`, over all files of the feed."""
    return listed_headers(feed_layouts(files, feed), together)


def _fits_broadcast(spark: SparkSession, rows: int, row_bytes: int = 64) -> bool:
    """Whether a table of so many narrow rows is below the session's broadcast threshold."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return rows * row_bytes <= threshold


def require_headers(feed: str, present: Iterable[str]) -> None:
    """Fail when a required raw header appears in no file of the feed."""
    present = set(present)
    missing = [h for h in REQUIRED_HEADERS[feed] if h not in present]
    if missing:
        raise ValueError(f"{feed} files lack required columns: {', '.join(missing)}")


def require_headers_per_scope(files: DataFrame, feed: str, scope: Sequence[str]) -> None:
    """Fail when, within some scope value, a required header appears in no file."""
    register = file_register(files, feed, scope, with_header=True)
    names = register.select(*scope, F.explode("header").alias("h")).distinct()
    per_scope = names.groupBy(*scope).agg(F.collect_list("h").alias("names"))
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS[feed]])
    bad = (
        per_scope.select(*scope, F.array_except(required, F.col("names")).alias("missing"))
        .where(F.size("missing") > 0)
        .limit(5)
        .collect()
    )
    if bad:
        detail = "; ".join(f"{[r[s] for s in scope]}: {', '.join(r['missing'])}" for r in bad)
        raise ValueError(f"{feed} files lack required columns ({detail})")


def file_register(files: DataFrame, feed: str, scope: Sequence[str] = (),
                  with_header: bool = False) -> DataFrame:
    """``file_id``, ``upload_seq`` and scope columns of a feed's files."""
    cols = [F.col("file_id"), F.col("upload_seq")]
    for s in scope:
        if s == "upload_day":
            cols.append(upload_day(F.col("uploaded_at")).alias("upload_day"))
        else:
            cols.append(F.col(s))
    if with_header:
        cols.append(F.col("header"))
    return files.where(F.col("feed") == feed).select(*cols)


def _scoped_flags(files: DataFrame, feed: str, scope: Sequence[str], flags) -> DataFrame:
    """Per scope value: one boolean per flagged header, true if any file lists it."""
    register = file_register(files, feed, scope, with_header=True)
    return register.groupBy(*scope).agg(*[
        F.max(_lists(h)).alias(flag_column(h, flags)) for h in flags
    ])


def feed_lines(
    lines: DataFrame,
    files: DataFrame,
    feed: str,
    columns: Sequence[str],
    *,
    scope: Sequence[str] = (),
    chunk_lines: int = CHUNK_LINES,
    check_required: bool = True,
    present: frozenset | None = None,
    flags: Sequence[str | tuple[str, ...]] = (),
) -> FeedLines:
    """Distinct lines of ``feed`` with their upload order.

    Only ``columns`` are kept, so the de-duplicating shuffle moves just what
    the caller needs. Lines are hash-partitioned by ``(file_id, _chunk)``:
    copies of a line meet in one task, and per-chunk window work downstream
    reuses the same partitioning without another shuffle.
    """
    layouts = feed_layouts(files, feed)
    if present is None:
        present = listed_headers(layouts, [h for h in flags if isinstance(h, tuple)])
    if check_required:
        if scope:
            require_headers_per_scope(files, feed, scope)
        else:
            require_headers(feed, present)
    known = set(LINE_COLUMNS[feed].values())
    unknown = [c for c in columns if c not in known]
    if unknown:
        raise ValueError(f"{feed} lines have no columns {unknown}")
    register = file_register(files, feed, scope)
    flags = tuple(flags) if scope else ()
    if flags:
        register = register.join(_scoped_flags(files, feed, scope, flags), list(scope))
    # Copies of a line are identical, so de-duplicating the raw cells is
    # exact; cleaning and the register join run after the shuffle, in
    # parallel, and keep its partitioning.
    cells = [null_if_token(F.col(c)).alias(c) for c in columns]
    chunk = F.expr(f"line_no div {int(chunk_lines)}").alias("_chunk")
    known_lines = lines.select("file_id", "line_no", *columns, chunk).repartition("file_id", "_chunk").distinct()
    if _fits_broadcast(lines.sparkSession, sum(layouts.values())):
        known_lines = known_lines.join(F.broadcast(register), "file_id")
    else:
        # A larger register meets the few distinct chunks first. Joining lines by
        # file and chunk keeps their partitioning, so a large file stays split.
        chunks = lines.select("file_id", chunk).distinct().join(register, "file_id")
        known_lines = known_lines.join(chunks, ["file_id", "_chunk"])
    out = known_lines.select("file_id", "line_no", "_chunk", *[c for c in register.columns if c != "file_id"], *cells)
    return FeedLines(feed, out, frozenset(present), tuple(scope), flags)


def distinct_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``(file_id, line_no)`` lines with token-cleaned ``columns``.

    For reports that need no upload order.
    """
    cells = [null_if_token(F.col(c)).alias(c) for c in columns]
    return lines.select("file_id", "line_no", *cells).distinct()
