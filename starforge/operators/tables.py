"""Catalogue tables: create, drop, append, replace, and SQL over named frames.

Tables are Parquet datasource tables in a Spark database. Appends and
replacements go through ``insertInto``, which matches columns by position as
``INSERT INTO ... SELECT`` does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A table: name, typed columns, and optional layout (bucketing on
    ``dist_key`` into ``buckets``, sorted by ``sort_key``)."""

    name: str
    schema: T.StructType
    dist_key: str | None = None
    sort_key: str | None = None
    buckets: int = 8
    widths: Mapping[str, int] = field(default_factory=dict)

    def ddl(self, database: str) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        layout = ""
        if self.dist_key:
            layout = f" CLUSTERED BY (`{self.dist_key}`)"
            if self.sort_key:
                layout += f" SORTED BY (`{self.sort_key}`)"
            layout += f" INTO {self.buckets} BUCKETS"
        return (
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{self.name}` ({cols}) USING parquet{layout}"
        )


def reset_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop the database with all its tables, then create it empty."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE `{name}`{loc}")


def create_tables(spark: SparkSession, database: str, specs: Iterable[TableSpec]) -> None:
    """Create each table if it does not exist."""
    for spec in specs:
        spark.sql(spec.ddl(database))


def drop_tables(spark: SparkSession, database: str, specs: Iterable[TableSpec]) -> None:
    """Drop each table if present."""
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{spec.name}`")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def load_append(df: DataFrame, database: str, table: str) -> None:
    """Append rows by column position; a rerun appends them again."""
    df.write.insertInto(qualified(database, table), overwrite=False)


def load_replace(df: DataFrame, database: str, table: str) -> None:
    """Empty the table and insert rows by column position; safe to rerun."""
    df.write.insertInto(qualified(database, table), overwrite=True)


def truncate(spark: SparkSession, database: str, table: str) -> None:
    """Remove every row of a table."""
    spark.sql(f"TRUNCATE TABLE {qualified(database, table)}")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(qualified(database, table))


def sql_transform(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames registered as temporary views under their keyword names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
