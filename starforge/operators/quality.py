"""Data-quality checks that return their violations as DataFrames.

Parquet tables accept but do not enforce ``NOT NULL``, ``PRIMARY KEY``,
``REFERENCES`` or column widths, so each constraint is an operator that
reports the rows breaking it; a load can check before it publishes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import utf8_bytes
from starforge.session import prepare, scratch_path


@dataclass(frozen=True)
class Check:
    """A query returning one number, and the number it should return."""

    name: str
    sql: str
    expected: int


class QualityCheckError(ValueError):
    """Raised after all checks ran, naming every failed check."""

    def __init__(self, failed: list[str]):
        super().__init__("quality checks failed: " + ", ".join(failed))
        self.failed = failed


def run_checks(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    """Run every check; ``(check_name, actual, expected, passed)``.

    ``actual`` is the first column of the first row as a long (null if the
    query returns no row); ``passed`` is false when ``actual`` is null. The
    views a check names must be registered on ``spark`` beforehand. Each check
    is planned lazily and the results are a union, so all checks run in one
    job and no data rows reach the driver.
    """
    parts = []
    for chk in checks:
        q = spark.sql(chk.sql)
        first = q.columns[0]
        one = q.select(F.col(first).cast("long").alias("actual")).limit(1)
        # a query with no row still yields one result row, with a null actual
        one = one.agg(F.first("actual").alias("actual"))
        parts.append(
            one.select(
                F.lit(chk.name).alias("check_name"),
                F.col("actual"),
                F.lit(chk.expected).cast("long").alias("expected"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False))
    )


def check_database(spark: SparkSession, database: str, checks: Iterable[Check]) -> DataFrame:
    """Run every check on the tables of ``database``, which the checks call by
    their bare names. They run in a session of their own, so loads side by side
    never check each other's tables. The report is stored before it returns."""
    own = prepare(spark.newSession())
    own.catalog.setCurrentDatabase(database)
    path = scratch_path(spark, "check_report")
    run_checks(own, checks).write.parquet(path)
    return spark.read.parquet(path)


def raise_on_failure(results: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckError` naming every failed check; otherwise
    return ``results`` unchanged. Only the failed check names are collected."""
    failed = [r["check_name"] for r in results.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityCheckError(sorted(failed))
    return results


def checks_from_table(df: DataFrame) -> list[Check]:
    """Read a small check list ``(check_name, check_sql, expected_result)``."""
    return [
        Check(r["check_name"], r["check_sql"], int(r["expected_result"]))
        for r in df.select("check_name", "check_sql", "expected_result").collect()
    ]


def check_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows breaking ``NOT NULL`` on any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def check_primary_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Key values that repeat or contain a null: ``(*keys, n_rows)``."""
    keys = list(keys)
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    cond = None
    for c in on:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    refs = child.where(cond)
    keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    return refs.join(keys, list(on), "left_anti")


def check_width(df: DataFrame, widths: Mapping[str, int], table_name: str) -> DataFrame:
    """``(table_name, column_name, n_over, max_bytes)`` for columns holding text
    longer than its width in UTF-8 bytes, from one pass over ``df``."""
    aggs = []
    for c, w in widths.items():
        n = utf8_bytes(c)
        aggs.append(F.count_if(n > w).cast("long").alias(f"{c}__n"))
        aggs.append(F.max(F.when(n > w, n)).cast("int").alias(f"{c}__m"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__m`" for c in widths)
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(widths)}, {stack}) as (column_name, n_over, max_bytes)"),
    ).where(F.col("n_over") > 0)
