"""One ledger of all feeds, kept current while files arrive.

A micro-batch redoes only what its lines touch:

- payable and tax entries of invoices with new lines, from small mergeable
  states of each (invoice, item) and not from the invoice's earlier lines;
- detail entries of the new lines;
- the carried activity of card lines after a new line, up to the next signal.

All other entries stay as written. A hotel feed is booked again as a whole only
when a new file is the first to list a header that changes its other lines.

Each batch writes its rows to a folder of its own, and one pointer file then
names the folders that count. A batch that stopped half-way has no effect; one
that ran before a restart isn't run again. Entries written anew replace earlier
ones by their key when the ledger is read.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import null_if_token
from ..functions.coding import activity_blocked, activity_signal
from ..operators.legs import JOURNAL_TYPES
from ..operators.prefix import prior_chunks
from ..plans import card, hotel
from ..sinks.tables import read_pointer, write_pointer
from ..sources.headers import LINE_TABLES
from ..sources.tables import CHUNK_LINES, FeedLines, feed_layouts, listed_headers, require_headers
from .journals import FILES_SCHEMA, lines_schema

INVOICE_KEYS = {"card": "invoice_no", "hotel_invoice": "invoice_number", "hotel_expense": "invoice_number"}
#: Cells that entries are booked from; lines are moved and stored without the others.
BOOKED_CELLS = {"card": card.JOURNAL_CELLS, "hotel_invoice": hotel.INVOICE_CELLS, "hotel_expense": hotel.EXPENSE_CELLS}
CHUNK = ["file_id", "_chunk"]
#: Headers that change how other lines of a hotel feed are booked.
BOOKING_HEADERS = {raw for *_, raw in hotel.DESCRIPTION_PARTS} | {both for *_, both in hotel.FALLBACK_PAIRS}
#: Folders of one kind that are merged into one.
MERGE_FOLDERS = 100


def _stacked(*parts: DataFrame | None) -> DataFrame | None:
    """The parts that exist, as one frame."""
    there = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, there) if there else None


class LedgerBatch:
    """Reads what committed batches left below ``state_dir``, and adds one batch."""

    def __init__(self, spark: SparkSession, state_dir: str, batch_id: int = -1):
        self.spark, self.state_dir, self.batch_id = spark, state_dir.rstrip("/"), batch_id
        text = read_pointer(spark, self.state_dir)
        self.known = json.loads(text) if text else {"batch": -1, "folders": {}, "headers": {}, "rebuilt": {}}
        self.folder = f"{self.state_dir}/batch-{batch_id}-{uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def read(self, name: str) -> DataFrame | None:
        """Rows of earlier batches, without this one's."""
        folders = self.known["folders"].get(name)
        return self.spark.read.parquet(*[f"{self.state_dir}/{f}" for f in folders]) if folders else None

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        rows.withColumn("batch", F.lit(self.batch_id).cast("long")).write.parquet(path)
        self.written[name] = path[len(self.state_dir) + 1 :]
        return self.spark.read.parquet(path)

    def headers(self, feed: str) -> frozenset:
        return frozenset(tuple(h) if isinstance(h, list) else h for h in self.known["headers"].get(feed, []))

    def commit(self) -> None:
        for name, path in self.written.items():
            folders = self.known["folders"].setdefault(name, [])
            folders.append(path)
            if len(folders) > MERGE_FOLDERS:
                merged = f"{self.folder}/{name}-merged"
                self.read(name).write.parquet(merged)
                folders[:] = [merged[len(self.state_dir) + 1 :]]
        self.known["batch"] = self.batch_id
        write_pointer(self.spark, self.state_dir, json.dumps(self.known))

    # ------------------------------------------------------------ one batch

    def add(self, arrived: DataFrame) -> None:
        """Book one batch of arrivals (see :func:`arrivals`) and commit it."""
        if self.batch_id <= self.known["batch"]:
            return
        # Each part of the batch reads only its own table and columns, so keeping the batch would cost more than it saves.
        kinds = {r["_kind"] for r in arrived.select("_kind").distinct().collect()}
        files = self.read("files")
        new_files = None
        if "file" in kinds:
            new_files = arrived.where(F.col("_kind") == "file").select(*FILES_SCHEMA.names).dropDuplicates(["file_id"])
            if files is not None:
                new_files = new_files.join(files, "file_id", "left_anti")
            new_files = self.write("files", new_files)
        for feed in LINE_TABLES:
            lines = arrived.where(F.col("_kind") == feed).select("file_id", "line_no", *BOOKED_CELLS[feed]) if feed in kinds else None
            self._add_feed(feed, lines, new_files, _stacked(files, new_files))
        self.commit()

    def _add_feed(self, feed: str, arrived: DataFrame | None, new_files: DataFrame | None, files: DataFrame | None) -> None:
        before = self.headers(feed)
        listed = before
        if new_files is not None:
            pairs = [both for *_, both in hotel.FALLBACK_PAIRS]
            listed = before | listed_headers(feed_layouts(new_files, feed), pairs)
            self.known["headers"][feed] = sorted(listed, key=str)
        known = self.read(f"{feed}_lines")
        if known is not None:
            known = known.select("file_id", "line_no", "upload_seq", "_chunk", "batch", *BOOKED_CELLS[feed])
        new = self._accepted(feed, arrived, new_files, files, known)
        rebuild = feed != "card" and known is not None and bool((listed - before) & BOOKING_HEADERS)
        if rebuild:
            self.known["rebuilt"][feed] = self.batch_id
            new = _stacked(known, new)
        if new is None:
            return
        cells = [null_if_token(F.col(c)).alias(c) for c in BOOKED_CELLS[feed]]
        clean = lambda lines: lines.select("file_id", "line_no", "upload_seq", "_chunk", *cells)
        loaded = FeedLines(feed, clean(new), listed, ())
        fresh = known is None or rebuild
        self._book_headers(loaded, fresh)
        if feed == "card":
            lines = self._with_activity(loaded.lines, None if fresh else clean(known))
            details = card.card_details(FeedLines(feed, lines, listed, ()))
        else:
            details = hotel.hotel_details(loaded)
        self.write(f"{feed}_details", _ledger_columns(feed, details, "_seq", "_line"))

    def _accepted(self, feed: str, arrived: DataFrame | None, new_files: DataFrame | None, files: DataFrame | None,
                  known: DataFrame | None) -> DataFrame | None:
        """New lines with a registered file, each once. Lines without one wait for it."""
        waiting = self.read(f"{feed}_waiting") if new_files is not None else None
        if waiting is not None:
            waiting = waiting.select("file_id", "line_no", *BOOKED_CELLS[feed]).join(new_files.select("file_id"), "file_id", "left_semi")
        if arrived is not None:
            orphans = arrived if files is None else arrived.join(files.select("file_id"), "file_id", "left_anti")
            self.write(f"{feed}_waiting", orphans)
        lines = _stacked(arrived, waiting)
        if lines is None or files is None:
            return None
        register = files.where(F.col("feed") == feed).select("file_id", "upload_seq")
        # Copies meet before they are compared: few lines have one, so looking for them before the shuffle only takes memory.
        lines = lines.withColumn("_chunk", F.expr(f"line_no div {CHUNK_LINES}")).repartition(*CHUNK).distinct().join(register, "file_id")
        if known is not None:
            # Copies of a line belong to the same file, so only that stretch of uploads is looked at.
            span = lines.agg(F.min("upload_seq"), F.max("upload_seq")).first()
            if span[0] is None:
                return None
            same = known.where(F.col("upload_seq").between(*span)).select("file_id", "line_no")
            lines = lines.join(same, ["file_id", "line_no"], "left_anti")
        lines = self.write(f"{feed}_lines", lines)
        return None if lines.isEmpty() else lines

    def _book_headers(self, loaded: FeedLines, fresh: bool) -> None:
        """Payable and tax entries of the invoices that the lines belong to."""
        feed, key = loaded.feed, INVOICE_KEYS[loaded.feed]
        own = card.item_states(loaded) if feed == "card" else hotel.invoice_states(loaded)
        states = self.write(f"{feed}_states", own.where(F.col(key).isNotNull()))
        if not fresh:
            touched = states.select(key).distinct()
            self.write(f"{feed}_redone_invoices", touched)
            states = _stacked(states, self._current(feed, "states").join(touched, key, "left_semi"))
            states = card.merged_item_states(states) if feed == "card" else hotel.merged_invoice_states(states.drop("batch"))
        if feed == "card":
            legs = card.card_header_legs(loaded, totals=card.invoice_totals(loaded, states))
        else:
            legs = hotel.hotel_header_legs(loaded, totals=hotel.invoice_totals(loaded, states=states.drop("batch")))
        self.write(f"{feed}_headers", _ledger_columns(feed, legs, "_key"))

    def _current(self, feed: str, name: str) -> DataFrame:
        """Rows of a store since the feed was last booked as a whole."""
        return self.read(f"{feed}_{name}").where(F.col("batch") >= self.known["rebuilt"].get(feed, -1))

    def _with_activity(self, new: DataFrame, old: DataFrame | None) -> DataFrame:
        """New card lines with their activity, and earlier ones whose activity they change.

        A table with one row per chunk of lines tells what each chunk carries
        on and up to where it depends on earlier ones. Earlier lines are read
        only in chunks with new lines, and at the head of chunks to which
        another value is now carried.
        """
        def signals(lines: DataFrame) -> DataFrame:
            lines = lines.withColumn("_blocked", activity_blocked(F.col("type")))
            return lines.withColumn("_signal", F.when(~F.col("_blocked"), activity_signal(F.col("type"), F.col("service_line2"))))

        new = signals(new).withColumn("_old", F.lit(False))
        signal = F.when(F.col("_signal").isNotNull(), F.struct("line_no", "_signal"))
        chunks = self.write("card_signals", new.groupBy(*CHUNK, "upload_seq").agg(F.min(signal).alias("first"), F.max(signal).alias("last")))
        own = F.col("batch") == self.batch_id
        chunks = _stacked(chunks, self.read("card_signals")).groupBy(*CHUNK, "upload_seq").agg(
            F.min("first")["line_no"].alias("_first"),
            F.max("last")["_signal"].alias("_last"), F.max(F.when(~own, F.col("last")))["_signal"].alias("_last_was"),
            F.max(own).alias("_touched"), F.max(~own).alias("_known"),
        )
        for last, carried in (("_last", "_in"), ("_last_was", "_in_was")):
            chunks = prior_chunks(chunks, last, carried, "last", chunk_order=("upload_seq", "_chunk"))
        chunks = chunks.select(*CHUNK, "upload_seq", "_first", "_touched", "_known", "_in", "_in_was")
        lines = new
        if old is not None:
            redo = chunks.where(F.col("_known") & (F.col("_touched") | ~F.col("_in").eqNullSafe(F.col("_in_was"))))
            span = redo.agg(F.min("upload_seq"), F.max("upload_seq")).first()
            if span[0] is not None:
                depends = F.col("_touched") | F.col("_first").isNull() | (F.col("line_no") < F.col("_first"))
                old = old.where(F.col("upload_seq").between(*span)).join(redo.drop("upload_seq"), CHUNK).where(depends)
                lines = _stacked(new, signals(old.select(*[c for c in new.columns if c in old.columns])).withColumn("_old", F.lit(True)))
        upto = Window.partitionBy(*CHUNK).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        value = lambda found, carried: F.when(~F.col("_blocked"), F.coalesce(F.last(found, ignorenulls=True).over(upto), F.col(carried))).cast("bigint")
        booked = (
            lines.join(chunks.select(*CHUNK, "_in", "_in_was"), CHUNK)
            .withColumn("activity_code", value(F.col("_signal"), "_in"))
            .withColumn("_was", value(F.when(F.col("_old"), F.col("_signal")), "_in_was"))
            .where(~F.col("_old") | ~F.col("activity_code").eqNullSafe(F.col("_was")))
        )
        if old is not None:
            self.write("card_redone_lines", booked.where("_old").select(F.col("upload_seq").alias("_seq"), F.col("line_no").alias("_line")))
        return booked.drop("_blocked", "_signal", "_old", "_in", "_in_was", "_was")

    # ------------------------------------------------------------ reading

    def ledger(self) -> DataFrame:
        """The entries that count, in the columns of the ledger."""
        parts = []
        for feed in LINE_TABLES:
            for name, redone, keys in (("headers", "redone_invoices", ["_key"]), ("details", "redone_lines", ["_seq", "_line"])):
                if f"{feed}_{name}" not in self.known["folders"]:
                    continue
                entries, anew = self._current(feed, name), self.read(f"{feed}_{redone}")
                if anew is not None:
                    key = [F.col(k) for k in keys] if keys != ["_key"] else [F.col(INVOICE_KEYS[feed]).alias("_key")]
                    latest = anew.groupBy(*key).agg(F.max("batch").alias("_since"))
                    entries = entries.join(latest, keys, "left").where(F.col("_since").isNull() | (F.col("batch") >= F.col("_since")))
                parts.append(entries.select(*LEDGER_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in LEDGER_TYPES))
        return reduce(DataFrame.unionByName, parts)


LEDGER_TYPES = (("feed", "string"), *[("posting_date" if n == "invoice_date" else n, t) for n, t in JOURNAL_TYPES])
LEDGER_COLUMNS = [n for n, _ in LEDGER_TYPES]


def _ledger_columns(feed: str, entries: DataFrame, *keys: str) -> DataFrame:
    date = "receipt_date" if "receipt_date" in entries.columns else "invoice_date"
    return entries.withColumnRenamed(date, "posting_date").withColumn("feed", F.lit(feed)).select(*LEDGER_COLUMNS, *keys)


def arrivals(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of all feeds and file rows as one stream; ``_kind`` is the feed or ``file``."""
    def stream(name: str, schema, kind: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet").withColumn("_kind", F.lit(kind))

    parts = [stream("feed_files", FILES_SCHEMA, "file")] + [stream(t, lines_schema(f), f) for f, t in LINE_TABLES.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def start_ledger_stream(spark: SparkSession, source_dir: str, state_dir: str, *, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start the stream; returns the ``StreamingQuery``."""
    writer = (
        arrivals(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: LedgerBatch(batch.sparkSession, state_dir, batch_id).add(batch))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger as of the last committed batch."""
    return LedgerBatch(spark, state_dir).ledger()


def run_until_caught_up(spark: SparkSession, source_dir: str, state_dir: str, **kwargs) -> DataFrame:
    """Process everything that has arrived, then return the ledger.

    Fails if no file of a feed lists one of its required headers by then.
    """
    query = start_ledger_stream(spark, source_dir, state_dir, **kwargs)
    query.awaitTermination()
    state = LedgerBatch(spark, state_dir)
    for feed in LINE_TABLES:
        require_headers(feed, state.headers(feed))
    return state.ledger()
