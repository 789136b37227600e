"""File sources and sinks: JSON landing areas and Parquet datasets.

Readers always take a declared schema except :func:`scan_json_inferred`, so no
inference pass scans the input first. Writers rebalance on their partition
columns before a partitioned write, so each output folder gets a few
well-sized files instead of one small file per task.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Options for writing thousands of small files: on local disks, no checksum file beside each
#: one (Parquet pages hold their own). Making a file there takes longer than filling it.
SMALL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def scan_with_schema(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "json"
) -> DataFrame:
    """Read ``path`` (a file, folder or glob) with a declared schema; fields a
    record lacks read as null."""
    return spark.read.schema(schema).format(fmt).load(path)


def scan_json_schema(spark: SparkSession, glob: str, schema: StructType) -> DataFrame:
    """JSON lines under a local or object-store glob, with a declared schema."""
    return scan_with_schema(spark, glob, schema, "json")


def scan_json_inferred(spark: SparkSession, glob: str) -> DataFrame:
    """JSON lines with the schema inferred from the data (an extra pass)."""
    return spark.read.json(glob)


def scan_json_recursive(
    spark: SparkSession, root: str, schema: StructType, with_path: bool = True
) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``; other files are
    ignored. With ``with_path`` each row carries ``file_path``, the file's
    path relative to ``root``."""
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(root)
    )
    if with_path:
        df = df.withColumn("file_path", relative_path(F.col("_metadata.file_path"), root))
    return df


def relative_path(full, root: str):
    """The part of a file URI after ``root`` (with or without a scheme)."""
    anchor = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/", "", root).strip("/") + "/"
    at = F.locate(anchor, full)  # a later folder may have the same name
    return F.when(at > 0, F.substring(full, at + F.lit(len(anchor)), F.length(full))).otherwise(full)


def file_manifest(files: DataFrame, rows: DataFrame, path_col: str = "file_path") -> DataFrame:
    """``(file_path, n_rows)`` for every listed file, empty files included:
    ``files`` is a listing (one row per file), ``rows`` the records read,
    each carrying the path of its file. Rows are counted per path first
    (combined map-side), then joined to the listing."""
    counts = rows.groupBy(F.col(path_col).alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return (
        files.select(F.col(path_col).alias("file_path"))
        .join(counts, "file_path", "left")
        .select("file_path", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    )


def render_interval(template: str, run_time: _dt.datetime) -> str:
    """Fill ``{year}``, ``{month}`` and ``{day}`` (zero-padded) from a run time."""
    return template.format(
        year=f"{run_time.year:04d}", month=f"{run_time.month:02d}", day=f"{run_time.day:02d}"
    )


def scan_interval(
    spark: SparkSession, template: str, run_time: _dt.datetime, schema: StructType
) -> DataFrame:
    """Read only the folder of one run, e.g. ``log_data/{year}/{month}``, so a
    backfill re-reads exactly its own period."""
    return scan_json_recursive(spark, render_interval(template, run_time), schema, with_path=False)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written dataset back; partition columns are recovered from the
    folder names (typed by ``schema`` when given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned write that fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists", many_values: bool = False
) -> None:
    """Write partitioned by ``cols`` (one folder per value combination).

    Rows are first shuffled on the partition columns so each folder is
    written by one task (few files per folder). With few distinct values (a
    month) the shuffle is a rebalance, which splits an oversized folder over
    several tasks; with ``many_values`` (an artist) it is a repartition by range
    over all shuffle partitions, so thousands of small folders are written in
    parallel rather than coalesced into a few tasks."""
    shuffled = _spread(df, cols) if many_values else df.hint("rebalance", *cols)
    options = SMALL_FILES if many_values else {}
    shuffled.write.mode(mode).options(**options).partitionBy(*cols).parquet(path)


def _spread(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # an explicit partition count, which adaptive execution keeps as given; ranges put folders
    # with the same parent into few tasks, each of which makes that parent anew
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols)


def overwrite_partitioned(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace the whole dataset at ``path`` (every old partition is removed,
    static overwrite), partitioned by ``cols``, repartitioned by ranges of them
    so many small folders are written in parallel."""
    _spread(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "static").options(
        **SMALL_FILES
    ).partitionBy(*cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace only the partitions ``df`` holds rows for (dynamic overwrite);
    other partitions at ``path`` stay, so a rerun of one period replaces it."""
    df.hint("rebalance", *cols).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*cols).parquet(path)


def write_clustered(
    df: DataFrame,
    table: str,
    dist_key: str,
    sort_key: str,
    n_buckets: int,
    path: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Save as a catalogue table bucketed on ``dist_key`` into ``n_buckets``
    and sorted by ``sort_key`` within buckets, so all rows of one key lie in
    one bucket (joins and aggregations on it need no shuffle) and scans can
    skip by the sort key's min/max statistics. With ``path`` the table's
    files go there (an external table)."""
    w = df.write.mode(mode).format("parquet").bucketBy(n_buckets, dist_key).sortBy(sort_key)
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(table)


def read_lines(spark: SparkSession, glob: str, root: str) -> DataFrame:
    """Raw text lines of the files under ``glob`` as ``(file_path, line_number,
    line)``, the input of the staging loads. Each file is read whole by one
    task (``wholetext``) and split, so line numbers are exact; log files are
    daily files of bounded size."""
    files = spark.read.text(glob, wholetext=True).select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.split(F.regexp_replace("value", r"\n$", ""), "\n").alias("_lines"),
    )
    return files.select(
        "file_path",
        F.inline(
            F.transform("_lines", lambda x, i: F.struct((i + 1).cast("long").alias("line_number"), x.alias("line")))
        ),
    )
