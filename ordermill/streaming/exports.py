"""Structured Streaming over a landing folder of export files.

Files are a ``binaryFile`` stream: each new file, taken in modification-time
(landing) order, is split into its lines and parsed as in the batch loads. The
load and the running totals take only the files' paths from the stream and read
their lines with the batch loads' splitting reader, so several tasks share a
large file; the enrichment takes whole files.
The stream's checkpoint records which files each micro-batch holds, so after
a restart a batch is either skipped (committed) or re-run with the same
files. The sinks make a re-run harmless:

* row sinks write each batch into its own partition of the target with
  dynamic partition overwrite, so a re-run batch replaces its own rows;
* running totals are kept per batch, each adding its files' sums to those of the
  batch before it, so a re-run batch replaces its own totals.

Nothing is dropped for lateness: late files are loaded and update earlier
days like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermill.jobs.load import SOURCE_COLUMNS
from ordermill.operators.quality import utc_date
from ordermill.operators.records import classify_export_lines, load_rows, quarantined_lines
from ordermill.plans.enrichment import enrich_collapsed
from ordermill.operators.relational import order_tokens
from ordermill.schemas import LINE_KEY_COLUMNS
from ordermill.session import shared_dir
from ordermill.sinks.tables import drop_version, replace_table, table_exists
from ordermill.sources.landing import lines_of_files, split_lines

BATCH_COLUMN = "stream_batch"

# The columns of a ``binaryFile`` source, which a stream must be given.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# New files that a micro-batch takes at most. A batch costs seconds whatever it
# holds, so files that have landed meanwhile are taken together.
FILES_PER_BATCH = 1000

# New files are taken however old their times are; this age reaches back
# beyond 1970 for any time a file system gives.
MAX_FILE_AGE = "73000d"


def landing_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH, glob: str = "*") -> DataFrame:
    """New files under ``root`` as a stream of (path, modificationTime, content)."""
    return (spark.readStream.format("binaryFile")
            .schema(BINARY_FILE)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .load(root))


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch as partition ``stream_batch=batch_id`` of ``table``.

    Re-running the same batch overwrites only that partition.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        out = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        out.write.format("parquet").partitionBy(BATCH_COLUMN).saveAsTable(table)
        return
    view = f"_batch_{table.replace('.', '_')}_{batch_id}"
    df.createOrReplaceTempView(view)
    try:
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) "
                  f"SELECT {columns} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_totals(spark: SparkSession, totals: DataFrame, table: str, versions: list[str]) -> None:
    """Replace ``table`` by all totals so far and let the caller's session see the new files.

    ``versions`` holds those that this run of the stream has written. All but
    the last two are dropped, so readers of the former one can finish.
    """
    versions.append(replace_table(totals, table))
    spark.catalog.refreshTable(table)
    while len(versions) > 2:
        drop_version(spark, versions.pop(0))


def _start(frame: DataFrame, sink, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_export_load(spark: SparkSession, root: str, orders_table: str, quarantine_table: str,
                      checkpoint: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Load each landing file's rows into ``orders_table`` and bad lines into ``quarantine_table``.

    The stream itself carries only the paths of new files, at most
    ``files_per_batch`` at a time; their lines are read by the splitting
    reader, so a large file is loaded by several tasks.
    """
    files = landing_stream(spark, root, files_per_batch).select("path")

    def sink(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        if not paths:
            return
        lines = split_lines(batch.sparkSession, root, files=paths)
        classified = classify_export_lines(lines).where(F.col("_reason").isNull() | (F.col("_reason") != "header"))
        write_batch_partition(load_rows(classified, keep=SOURCE_COLUMNS), orders_table, batch_id)
        write_batch_partition(quarantined_lines(classified, keep=SOURCE_COLUMNS), quarantine_table, batch_id)

    return _start(files, sink, checkpoint, "export_load", available_now)


def line_digest(df: DataFrame, columns: list[str]) -> Column:
    """A 256-bit digest of ``columns``: rows equal on them get equal digests.

    The row is rendered as JSON with its field names, where a NULL leaves
    its field out, so NULL and empty text stay apart; a negative zero is
    taken as zero, as grouping takes it. At 256 bits a collision among any
    realistic number of lines is out of reach, unlike a 64-bit hash.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def normalized(name: str) -> Column:
        c = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            return F.when(c == 0, F.lit(0.0).cast(types[name])).otherwise(c).alias(name)
        return c

    return F.unhex(F.sha2(F.to_json(F.struct(*[normalized(n) for n in columns])), 256))


def start_export_enrichment(spark: SparkSession, root: str, people: DataFrame, modes: DataFrame,
                            result_table: str, checkpoint: str, available_now: bool = True,
                            files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Enrich each landing file's loadable rows and append new enriched rows.

    Lines repeated in later files are dropped by the stream's de-duplication
    state, so each distinct line is enriched once. The state is keyed on a
    32-byte digest of the 23 line columns rather than on the columns
    themselves, which keeps it about a tenth of the size; it still holds one
    entry per distinct line, since a line may be re-exported at any time. The order tokens are computed once from the fixed ``modes`` and
    checkpointed to the shared folder for the stream-static join.
    """
    tokens = order_tokens(modes).checkpoint(eager=True)
    lines = lines_of_files(landing_stream(spark, root, files_per_batch), root)
    loaded = load_rows(classify_export_lines(lines).where(F.col("_reason").isNull()))
    keyed = loaded.select(*LINE_KEY_COLUMNS)
    keyed = keyed.withColumn("_line_key", line_digest(keyed, LINE_KEY_COLUMNS))
    fresh = keyed.dropDuplicates(["_line_key"]).drop("_line_key")
    enriched = enrich_collapsed(fresh, people, tokens)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, result_table, batch_id)

    return _start(enriched, sink, checkpoint, "export_enrichment", available_now)


def _start_totals(spark: SparkSession, root: str, of_lines, keys: list[str], totals_table: str, checkpoint: str,
                  name: str, available_now: bool, files_per_batch: int) -> StreamingQuery:
    """Keep sums per ``keys`` over all landed lines in ``totals_table``.

    ``of_lines`` gives the sums of a frame of lines. The totals after each
    batch are a partition of ``<totals_table>__by_batch``: those after the
    batch before it plus the new lines' own, so a re-run batch counts once.
    """
    history = f"{totals_table}__by_batch"
    versions: list[str] = []
    written: list[int] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        paths = [row["path"] for row in batch.collect()]
        if not paths:
            return
        sums = of_lines(split_lines(session, root, files=paths))
        if table_exists(session, history):
            before = session.table(history).where(F.col(BATCH_COLUMN) < batch_id)
            last = before.agg(F.max(BATCH_COLUMN)).first()[0]
            sums = sums.unionByName(before.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN))
        elif batch_id > 0:
            raise ValueError(f"{history} is missing, so the totals of earlier files are unknown; start with a new checkpoint")
        totals = sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys])
        # Cut the lineage, as the totals are read from the table they are written to.
        totals = totals.checkpoint(eager=True)
        write_batch_partition(totals, history, batch_id)
        replace_totals(spark, totals, totals_table, versions)
        written.append(batch_id)
        while len(written) > 2:
            session.sql(f"ALTER TABLE {history} DROP IF EXISTS PARTITION ({BATCH_COLUMN} = {written.pop(0)})")

    shared_dir(spark)
    return _start(landing_stream(spark, root, files_per_batch).select("path"), sink, checkpoint, name, available_now)


def start_daily_sales(spark: SparkSession, root: str, totals_table: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep per (Order_Date, Market) line counts and sales of loaded rows in ``totals_table``."""
    keys = ["Order_Date", "Market"]

    def sales(lines: DataFrame) -> DataFrame:
        loaded = load_rows(classify_export_lines(lines).where(F.col("_reason").isNull()))
        return loaded.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("sales"))

    return _start_totals(spark, root, sales, keys, totals_table, checkpoint, "daily_sales", available_now, files_per_batch)


def start_landed_lines_per_day(spark: SparkSession, root: str, totals_table: str, checkpoint: str,
                               available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep per landing day (UTC) counts of files and lines by outcome in ``totals_table``.

    A file counts once, through its first line.
    """
    reason = F.col("_reason")

    def counts(lines: DataFrame) -> DataFrame:
        return classify_export_lines(lines).groupBy(utc_date("landed_at").alias("landed_day")).agg(
            F.count_if(F.col("line_no") == 1).alias("files"),
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(reason == "header").alias("header_lines"),
            F.count_if(reason.isNull()).alias("loaded"),
            F.count_if(reason.isin("too_many_fields", "bad_value")).alias("quarantined"),
        )

    return _start_totals(spark, root, counts, ["landed_day"], totals_table, checkpoint, "landed_lines_per_day",
                         available_now, files_per_batch)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
