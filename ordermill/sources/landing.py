"""Landing folders of CSV export files, read as raw lines.

A landing folder holds export files, possibly in sub-folders. Every file is
read, whatever its name, unless the caller gives a name filter; Spark itself
hides names that begin with ``_`` or ``.``. Lines are the exact text before
each ``\\n``: byte-order marks, carriage returns and empty lines stay, and each
line has its exact 1-based number.

Batches read every folder by Spark's line reader, which splits large files
over many tasks; ``split_lines`` restores the line numbers and byte-order
marks that reader does not give. Streams take whole files and use
``lines_of_files``; both give the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermill.functions.text import split_parts
from ordermill.schemas import EXPORT_LINES, ORDER_COLUMNS
from ordermill.session import BROADCAST_ROW_LIMIT, broadcast_if_small

# A byte-order mark that may open a file's first line.
BOM = "\ufeff"


def _root_path(root: str) -> str:
    """The folder's path without a URI scheme or trailing slash."""
    path = root
    if "://" in path:
        path = "/" + path.split("://", 1)[1].partition("/")[2]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def relative_path(path_col: str, root: str) -> F.Column:
    """A file URI's path relative to the landing root (the whole URI if outside it)."""
    root_path = _root_path(root) + "/"
    path = F.col(path_col)
    at = F.instr(path, root_path)
    return F.when(at > 0, path.substr(at + F.lit(len(root_path)), F.length(path))).otherwise(path)


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """One row per line of each file: export_file, line_no, line, landed_at.

    Lines end at ``\\n``; the empty piece after a final one is not a line.
    ``landed_at`` is the
    file's modification time.
    """
    # A cast keeps the bytes as they are, as the line reader does; bytes that
    # are not UTF-8 read as U+FFFD instead of failing the whole load.
    text = F.col("content").cast("string")
    pieces = F.split(text, "\n", -1)
    # Split each file once, before exploding, so a file's text is never
    # carried along with (or re-split for) each of its lines.
    per_file = files.select(
        relative_path("path", root).alias("export_file"),
        F.col("modificationTime").alias("landed_at"),
        F.when(text.endswith(F.lit("\n")), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces).alias("_lines"),
    )
    exploded = per_file.select("export_file", "landed_at", F.posexplode("_lines").alias("_pos", "_piece"))
    return exploded.select(
        "export_file",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.col("_piece").alias("line"),
        "landed_at",
    )


def landing_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``path`` and ``export_file`` of the files under ``root``; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .load(root).select("path", relative_path("path", root).alias("export_file")))


def split_lines(spark: SparkSession, root: str, glob: str = "*", files: list[str] | None = None) -> DataFrame:
    """Every line of the files under ``root``, or only of ``files``, read by Spark's splitting line reader.

    Each split's lines come in file order, so a line's number is the count
    of lines in the file's earlier splits plus its place in its own split
    (its ``monotonically_increasing_id`` minus the split's first). The
    per-split counts are one row per split, a small table whose row count is
    bounded from the file listing (at most one partial split per file plus
    one full split per partition) before anything is read, so it is
    broadcast only under that bound. The reader drops a leading byte-order
    mark; a file had one when its size exceeds the bytes of its lines and
    line ends by two or three.
    """
    # Paths of single files are taken as patterns, so their own wildcards are escaped.
    paths = root if files is None else [re.sub(r"([\\{}\[\]*?])", r"\\\1", file) for file in files]
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob).text(paths))
    # The reader percent-encodes paths; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    numbered = raw.select(
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("_raw"),
    )
    splits = numbered.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("_raw")).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    in_file = Window.partitionBy("_path")
    earlier = in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.max("_size").over(in_file) - F.sum("_bytes").over(in_file) - F.sum("_n").over(in_file)
    offsets = splits.select(
        "_path", "_block", "_first_id",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (unread >= 2).alias("_bom"),
    )
    bound = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    if bound <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, ["_path", "_block"], "inner")
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1
    text = F.col("_raw")
    return joined.select(
        relative_path("_path", root).alias("export_file"),
        line_no.cast("long").alias("line_no"),
        F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit(BOM), text)).otherwise(text).alias("line"),
        "landed_at",
    )


def scan_landing_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every line of every export file under ``root``, header and blank lines included."""
    return split_lines(spark, root, glob)


def without_carriage_returns(lines: DataFrame) -> DataFrame:
    """``lines`` of files whose lines end in a carriage return and a line feed, without the former."""
    return lines.withColumn("line", F.regexp_replace("line", "\r$", ""))


def scan_new_landing_lines(spark: SparkSession, root: str, loaded: DataFrame, glob: str = "*") -> DataFrame:
    """The lines of files whose ``export_file`` is not in ``loaded``; other files are not opened.

    The driver takes the paths of the new files, as for any scan of them.
    """
    new = landing_files(spark, root, glob).join(loaded.select("export_file").distinct(), "export_file", "left_anti")
    files = [row["path"] for row in new.select("path").toLocalIterator()]
    return split_lines(spark, root, glob, files) if files else spark.createDataFrame([], EXPORT_LINES)


def file_headers(lines: DataFrame) -> DataFrame:
    """``export_file`` and ``header``, the first line of each file without a byte-order mark."""
    return lines.where(F.col("line_no") == 1).select("export_file", F.regexp_replace("line", "^" + BOM, "").alias("header"))


def fields_with_header(lines: DataFrame, wanted: list[str]) -> DataFrame:
    """Every line after its file's header, split on commas: export_file, line_no, line, ``names``, ``count`` and ``fields``.

    ``names`` are those of the file's header and ``count`` is the line's
    number of fields, trailing empty ones dropped. ``fields`` holds a field
    for each of ``wanted``, NULL where the file lacks the name or the line the
    field. Later lines equal to the header are dropped. The per-file headers
    are a small table joined by broadcast after a size check; the places of
    the wanted names are found once per header, not for every line.
    """
    names = F.split("header", ",", -1)
    places = F.array(*[F.array_position(names, F.lit(name)).cast("int") for name in wanted])
    headers = broadcast_if_small(file_headers(lines).select(
        F.col("export_file").alias("_hfile"), "header", names.alias("names"), places.alias("_places")))
    body = lines.where(F.col("line_no") > 1)
    joined = body.join(headers, body["export_file"] == headers["_hfile"], "inner").where(F.col("line") != F.col("header"))
    # Each line is split and put in order once; the explodes keep it so.
    split = joined.select("export_file", "line_no", "line", "names", "_places",
                          F.explode(F.array(split_parts("line", ","))).alias("_split"))
    ordered = F.transform("_places", lambda at: F.when(at > 0, F.get("_split", at - 1)))
    return split.select("export_file", "line_no", "line", "names", F.size("_split").alias("count"),
                        F.explode(F.array(ordered)).alias("fields"))


def read_csv_with_header(lines: DataFrame, wanted: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows of each file named by that file's own first line.

    The result has export_file, line_no, the ``wanted`` columns as text, NULL
    where a file lacks the column or a line the field, and ``line`` and
    ``reason``. The values of a line with more fields than its header cannot
    be named: its columns are NULL, ``line`` holds its text and ``reason`` is
    ``too_many_fields``; both are NULL for other lines.
    """
    too_long = F.col("count") > F.size("names")
    return fields_with_header(lines, wanted).select(
        "export_file", "line_no",
        *[F.when(~too_long, F.get("fields", i)).alias(name) for i, name in enumerate(wanted)],
        F.when(too_long, F.col("line")).alias("line"),
        F.when(too_long, F.lit("too_many_fields")).alias("reason"),
    )
