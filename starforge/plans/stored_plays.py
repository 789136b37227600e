"""Upkeep of stored datasets: erasing listeners and merging small files.

Both rewrite only the folders they must change, and a run that was stopped is
completed by the next one (see :mod:`starforge.sources.rewrite`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import stored
from starforge.sources.rewrite import complete_rewrite, data_files, rewrite_folders

PLAYS_FOLDERS = ("year", "month")
#: A folder is compacted if it has several files below the first size, or one above the second.
SMALL_BYTES, LARGE_BYTES = 64 << 20, 256 << 20


def cancelled_listeners(log_df: DataFrame) -> DataFrame:
    """``user_id`` of every listener who ever confirmed a cancellation."""
    gone = log_df.where((F.col("page") == "Cancellation Confirmation") & (F.col("userId") != ""))
    return gone.select(F.col("userId").alias("user_id")).distinct()


def erase_listeners(spark: SparkSession, path: str, listeners: DataFrame, cols: Sequence[str] = ()) -> int:
    """Remove all rows of ``listeners`` (``user_id``, compared as exact text) from
    the dataset at ``path``, partitioned by ``cols``.

    Rows with a null or empty ``user_id`` and rows of everyone else stay as they
    are. Only folders that hold a row to erase are rewritten; their number is returned.
    """
    complete_rewrite(spark, path, cols)
    rows = spark.read.parquet(path)
    gone = stored(listeners.where("user_id <> ''").select("user_id").distinct(), "erased_listeners")
    hit = rows.join(gone, "user_id", "left_semi")
    folders = stored(hit.select(*cols).distinct() if cols else hit.select("user_id").limit(1), "folders_to_rewrite")
    count = folders.count()
    if count:
        old = rows.join(F.broadcast(folders), list(cols), "left_semi") if cols else rows  # one row a folder
        rewrite_folders(spark, path, old.join(gone, "user_id", "left_anti").select(rows.columns), folders, cols)
    return count


def _files_and_rows(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Number of files that hold rows, and of rows, in each folder."""
    per_file = spark.read.parquet(path).groupBy(*cols, F.col("_metadata.file_path").alias("file")).count()
    return per_file.groupBy(*cols).agg(F.count("*").alias("n_files"), F.sum("count").alias("n_rows"))


def compact_folders(spark: SparkSession, path: str, cols: Sequence[str] = PLAYS_FOLDERS) -> DataFrame:
    """Merge the small files of the dataset at ``path`` without changing its rows.

    Afterwards each folder has at most one file below 64 MB and none above 256 MB. Folders
    that are so already aren't touched. Returns, for each folder, the number of files
    with rows before and after, and of rows.
    """
    complete_rewrite(spark, path, cols)
    before = stored(_files_and_rows(spark, path, cols), "files_before").drop("n_rows")
    sizes = data_files(spark, path).groupBy(*cols).agg(F.count_if(F.col("length") < SMALL_BYTES).alias("small"), F.max("length").alias("largest"))
    folders = stored(sizes.where((F.col("small") > 1) | (F.col("largest") > LARGE_BYTES)).select(*cols), "folders_to_rewrite")
    if not folders.isEmpty():
        rows = spark.read.parquet(path)
        rewrite_folders(spark, path, rows.join(F.broadcast(folders), list(cols), "left_semi").select(rows.columns), folders, cols)
    after = _files_and_rows(spark, path, cols)
    return before.withColumnRenamed("n_files", "n_files_before").join(after, list(cols)).select(*cols, "n_files_before", "n_files", "n_rows")
