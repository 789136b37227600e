"""Reading the landed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``activity_log`` (typed log events), ``song_catalog`` (song records),
``raw_log_lines`` (log lines as text), ``landing_files`` (a listing of the
landing area), ``known_users`` (a users dimension from an earlier load) and
``quality_checks`` (checks to run after a load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import LOG_SCHEMA, SONG_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """The typed activity log with its 19 columns in staging order."""
    return load(spark, root, "activity_log").select(*LOG_SCHEMA.fieldNames())


def song_catalog(spark: SparkSession, root: str, position: bool = False) -> DataFrame:
    """Song records with their file path. With ``position=True`` a ``_pos``
    column gives each row's place in stored order, which breaks ties between
    records of one file in first-wins and last-wins merges."""
    df = load(spark, root, "song_catalog")
    if position:  # Spark reads large part files first, so the order of the scan won't do
        place = F.struct("_metadata.file_name", "_metadata.row_index")
        return df.select(*SONG_COLUMNS, place.alias("_pos"))
    return df.select(*SONG_COLUMNS)
