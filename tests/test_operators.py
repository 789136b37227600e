import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions.keys import serial_key
from starforge.operators.joins import anti_not_in
from starforge.operators.merge import insert_ignore, latest_per_key, upsert_columns, upsert_rows
from starforge.operators.quality import (
    Check,
    QualityCheckError,
    check_foreign_key,
    check_primary_key,
    check_width,
    raise_on_failure,
    run_checks,
)
from starforge.operators.windows import previous_value

from helpers import rows_of


def test_not_in_null_semantics(spark):
    batch = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def target(vals):
        return spark.createDataFrame([(v,) for v in vals], "k int")

    assert sorted(rows_of(anti_not_in(batch, target([]), "k")), key=repr) == sorted([(1,), (2,), (None,)], key=repr)
    assert rows_of(anti_not_in(batch, target([1]), "k")) == [(2,)]
    assert rows_of(anti_not_in(batch, target([1, None]), "k")) == []


def test_insert_ignore_keeps_existing_and_first_new(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9, 1), ("b", 5, 2), ("b", 6, 1)], "k string, v int, o int")
    out = insert_ignore(target, batch.select("k", "v", "o"), ["k"], ["o"])
    assert rows_of(out.select("k", "v")) == [("a", 1), ("b", 6)]


def test_upsert_columns_and_rows(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame(
        [(1, "Anna", "paid", 2), (2, "Bo", "free", 1), (2, "Bob", "paid", 3), (2, "B", None, 2)],
        "id int, name string, level string, o int",
    )
    cols = upsert_columns(target, batch, ["id"], ["level"], ["o"])
    assert rows_of(cols) == [(1, "Ann", "paid"), (2, "Bo", "paid")]
    rows = upsert_rows(target, batch, ["id"], ["o"])
    assert rows_of(rows) == [(1, "Anna", "paid"), (2, "Bob", "paid")]
    # merging the same batch again changes nothing
    assert rows_of(upsert_columns(cols, batch, ["id"], ["level"], ["o"])) == rows_of(cols)


def test_upsert_rows_keeps_later_nulls(spark):
    target = spark.createDataFrame([(1, "x")], "id int, loc string")
    batch = spark.createDataFrame([(1, None, 1)], "id int, loc string, o int")
    assert rows_of(upsert_rows(target, batch, ["id"], ["o"])) == [(1, None)]


def test_latest_per_key_prefers_largest_order_with_null_lowest(spark):
    df = spark.createDataFrame(
        [("u", None, "a", "x"), ("u", 5, "a", "y"), ("u", 5, "b", "z"), ("v", None, "a", "w")],
        "k string, ts long, f string, val string",
    )
    assert rows_of(latest_per_key(df, ["k"], ["ts", "f"]).select("k", "val")) == [("u", "z"), ("v", "w")]


def test_serial_key_is_dense_and_ordered(spark):
    random.seed(3)
    data = [(f"f{random.randint(0, 4)}", random.randint(0, 10**6), random.randint(0, 3)) for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, ts long, s int")
    keyed = serial_key(df, ["g"], F.floor(F.col("ts") / 1000), [F.col("ts"), F.col("s")], start=11, name="id")
    got = sorted((r["id"], r["g"], r["ts"], r["s"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(11, 11 + len(data)))
    assert [g[1:] for g in got] == sorted((g, t, s) for g, t, s in data)


def test_previous_value_equals_lag(spark):
    random.seed(5)
    data = [(random.choice("abc"), i * 7919 % 100000, random.choice(["free", "paid"])) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, ts long, level string")
    got = previous_value(df, ["k"], F.floor(F.col("ts") / 997), [F.col("ts")], "level", "prev")
    want = df.withColumn("prev", F.lag("level").over(Window.partitionBy("k").orderBy("ts")))
    assert rows_of(got) == rows_of(want)


def test_constraint_checks(spark):
    dim = spark.createDataFrame([(1, "F"), (1, "M"), (None, "FF"), (2, "M")], "id int, g string")
    pk = rows_of(check_primary_key(dim, ["id"]))
    assert pk == sorted([(1, 2), (None, 1)], key=repr)
    fact = spark.createDataFrame([(1,), (3,), (None,)], "id int")
    assert rows_of(check_foreign_key(fact, dim, {"id": "id"})) == [(3,)]
    w = check_width(dim, {"g": 1}, "dim").collect()
    assert [(r["column_name"], r["n_over"], r["max_bytes"]) for r in w] == [("g", 1, 2)]


def test_run_checks_reports_all_then_raises(spark):
    spark.createDataFrame([(1,), (None,)], "id int").createOrReplaceTempView("t_checks")
    checks = [
        Check("nulls", "SELECT COUNT(*) FROM t_checks WHERE id IS NULL", 0),
        Check("rows", "SELECT COUNT(*) FROM t_checks", 2),
        Check("none", "SELECT id FROM t_checks WHERE id > 5", 0),
    ]
    report = run_checks(spark, checks)
    assert rows_of(report) == [("none", None, 0, False), ("nulls", 1, 0, False), ("rows", 2, 2, True)]
    try:
        raise_on_failure(report)
    except QualityCheckError as e:
        assert e.failed == ["none", "nulls"]
    else:
        raise AssertionError("expected a failure")
