"""Catalog-table sinks: append, create-or-replace, append-to-existing, merge, partition replace.

Each write is one Spark job under the file commit protocol, so a job that
fails (for example on a guard) publishes none of its files and the target
keeps its former rows. Replacing writes a version beside the target and
switches the target over once it is complete, because a failing ``overwrite``
would otherwise drop or empty the old table. A single writer per target is
assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.session import shared_dir, unique_table_name


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order and types.

    Columns absent from ``df`` become typed NULLs. A column that ``schema``
    does not name raises an error, and a value that does not convert fails
    the job, with ANSI mode on or off.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = sorted(set(types) - set(schema.fieldNames()))
    if unknown:
        raise ValueError(f"columns that the target does not have: {', '.join(unknown)}")
    return df.select(*[
        (_converted(f.name, types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def _converted(name: str, given: T.DataType, wanted: T.DataType) -> Column:
    """Column ``name`` as ``wanted``; a value that has none fails the job."""
    value = F.col(f"`{name}`")
    if given == wanted or isinstance(wanted, T.StringType) or not isinstance(given, T.StringType):
        return value.cast(wanted)
    converted = value.try_cast(wanted)
    failure = F.raise_error(F.concat(F.lit(f"{name} does not convert to {wanted.simpleString()}: "), value))
    return F.when(value.isNotNull() & converted.isNull(), failure.cast(wanted)).otherwise(converted)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_create(df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
    """Append rows, creating the table when missing; a rerun appends again.

    With ``schema`` the rows are matched to it by name first.
    """
    out = conform(df, schema) if schema is not None else df
    out.write.mode("append").format("parquet").saveAsTable(table)


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return details.first()["data_type"]


def _make_current(spark: SparkSession, table: str, version: str) -> None:
    """Let ``table`` show the rows of ``version``: one change of the catalog, so readers see either state whole."""
    folder = table_folder(spark, version).replace("'", "\\'")
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(version).schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")


def replace_table(df: DataFrame, table: str, schema: T.StructType | None = None) -> str:
    """Create the table or replace its contents; whenever a run stops, the table is whole.

    The rows are written as a table of their own, a version named after
    ``table``. Only when that is complete does ``table`` take its folder, by a
    single change of the catalog. Until then, and if anything fails, it shows
    its former rows. It is never absent, and a stopped run needs no repair: the
    next one writes a new version.

    Columns and types stay as they are; others than the table's raise an
    error, as does a partitioned table. Readers that began on the former
    version can finish. Former versions stay until their owner drops them.
    Returns the name of the new one.
    """
    spark = df.sparkSession
    out = conform(df, schema) if schema is not None else df
    if table_exists(spark, table):
        kinds = lambda s: [(f.name, f.dataType) for f in s.fields]
        if kinds(spark.table(table).schema) != kinds(out.schema):
            raise ValueError(f"{table} has other columns than the rows that are to replace its contents")
        if any(column.isPartition for column in spark.catalog.listColumns(table)):
            raise ValueError(f"{table} is partitioned; replace its partitions instead")
    version = unique_table_name(f"{table}__version")
    out.write.mode("errorifexists").format("parquet").saveAsTable(version)
    _make_current(spark, table, version)
    return version


def append_existing(df: DataFrame, table: str) -> None:
    """Append into an existing table by column name, under its own types.

    Columns that ``df`` lacks become NULL. Fails when the table is missing or
    lacks one of ``df``'s columns; never creates it.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise ValueError(f"table {table} does not exist")
    conform(df, spark.table(table).schema).write.insertInto(table)


def drop_version(spark: SparkSession, version: str) -> None:
    """Drop a version that :func:`replace_table` returned and that is no longer current."""
    spark.sql(f"DROP TABLE IF EXISTS {version}")


def create_empty(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty table of ``schema``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").format("parquet").saveAsTable(table)


def merge_new_rows(df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
    """Add to the table only the distinct rows it does not already hold.

    Rows are compared on every column with NULLs equal. After any number of
    runs over the same input the table holds each row once; a run over
    changed input adds its new rows and keeps the earlier ones. The new and
    the held rows meet in one aggregation, so each is shuffled once.
    """
    spark = df.sparkSession
    out = conform(df, schema) if schema is not None else df
    if not table_exists(spark, table):
        out.distinct().write.mode("errorifexists").format("parquet").saveAsTable(table)
        return
    columns = [F.col(f"`{c}`") for c in out.columns]
    both = out.select(*columns, F.lit(False).alias("_held")).union(spark.table(table).select(*columns, F.lit(True).alias("_held")))
    new_rows = both.groupBy(*columns).agg(F.max("_held").alias("_held")).where("NOT _held").drop("_held")
    # Cut the lineage so the insert does not read the table it writes to.
    shared_dir(spark)
    new_rows.checkpoint(eager=True).write.insertInto(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` holds rows for.

    Columns are taken by name in the table's order. Dynamic partition
    overwrite stages the new files and swaps in only the partitions written,
    on commit; a job that fails changes no partition.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    view = unique_table_name("_partition_batch")
    df.createOrReplaceTempView(view)
    try:
        spark.conf.set(key, "dynamic")
        columns = ", ".join(f"`{c}`" for c in spark.table(table).columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {columns} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def clear_partition(spark: SparkSession, table: str, column: str, value: str | None) -> None:
    """Leave one partition of ``table`` without rows; overwriting by rows never empties one."""
    rows = spark.table(table).drop(column)
    view = unique_table_name("_no_rows")
    spark.createDataFrame([], rows.schema).createOrReplaceTempView(view)
    try:
        wanted = "NULL" if value is None else "'" + value.replace("'", "\\'") + "'"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {wanted}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_partitions(df: DataFrame, table: str, partition_by: list[str],
                       schema: T.StructType | None = None, together: bool = False) -> None:
    """Write ``df`` into ``table`` partitioned by ``partition_by``, replacing only the partitions it covers.

    Creates the table when missing. Partitions without incoming rows keep
    their rows, so a rerun over the same input leaves the table as it was
    and a run over some partitions' rows leaves the others alone. The rows
    are rebalanced on the partition columns first: adaptive execution then
    writes files of about the advisory size per partition, splitting a hot
    partition over several tasks instead of writing it from one. Rows that come
    ``together`` are already rebalanced so.
    """
    spark = df.sparkSession
    out = conform(df, schema) if schema is not None else df
    if not together:
        out = out.hint("rebalance", *partition_by)
    if not table_exists(spark, table):
        out.write.mode("errorifexists").format("parquet").partitionBy(*partition_by).saveAsTable(table)
        return
    overwrite_partitions(out, table)
