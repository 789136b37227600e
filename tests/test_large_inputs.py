"""Work that must not grow faster than its input."""

import re

from pyspark.sql import functions as F

from starforge.functions.keys import serial_key
from starforge.plans import refresh
from starforge.session import prepare


def test_serial_key_shuffles_whole_rows_once(spark):
    prepare(spark)
    df = spark.range(20).selectExpr("id % 3 AS g", "id AS ts", "concat('x', id) AS payload")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = serial_key(df.repartition(2), ["g"], F.col("ts"), [F.col("ts")], name="id")
        plan = keyed._sc._jvm.PythonSQLUtils.explainString(keyed._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)
    assert sum("payload" in columns for columns in shuffles) == 1


def test_shuffles_start_with_many_partitions(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    counts = prepare(spark).range(10).selectExpr("id % 3 AS k").groupBy("k").count()
    assert re.search(r"hashpartitioning\(k#\d+L?, 200\)", counts._jdf.queryExecution().executedPlan().toString())


def test_fact_loads_build_the_fact_once(spark, sf001, monkeypatch):
    sources = []
    for name in ("load_append", "load_replace"):
        load = getattr(refresh, name)
        monkeypatch.setattr(refresh, name, lambda df, *at, load=load: (sources.extend(df.inputFiles()), load(df, *at)))
    refresh.fact_append_load(spark, sf001)
    refresh.fact_replace_load(spark, sf001)
    assert sources and all("/hashed_fact-" in s for s in sources)
