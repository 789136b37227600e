"""Erasing listeners and merging files in stored datasets, also after a stop. All rows are made up for the tests."""

import datetime as dt

import pytest

from helpers import log_frame, play
from starforge.plans import stored_plays
from starforge.session import scratch_path

FOLDERS = ("year", "month")


def at(month, day):
    year = 2018 if month > 6 else 2019
    return int(dt.datetime(year, month, day, tzinfo=dt.UTC).timestamp() * 1000)


@pytest.fixture()
def log(spark):
    rows = [play(userId=str(u), ts=at(m, d), sessionId=u) for u in range(6) for m in (10, 11, 12, 1) for d in (1, 2, 3) if (m != 10 or u == 2) and (m != 1 or u != 2)]
    rows += [rows[0], rows[0], play(userId="", ts=at(11, 5)), play(userId=None, ts=at(11, 6)), play(userId="02", ts=at(11, 7))]
    rows += [play(page="Cancellation Confirmation", userId=u, ts=None) for u in ("2", "4", "")] + [play(page="cancellation confirmation", userId="5")]
    return log_frame(spark, rows)


class Stop(Exception):
    pass


def test_cancelled_listeners_are_exact(log):
    assert {r["user_id"] for r in stored_plays.cancelled_listeners(log).collect()} == {"2", "4"}


def test_erasure_from_a_dataset_without_folders(spark):
    path = scratch_path(spark, "users")
    spark.createDataFrame([("1", "free"), ("2", "paid"), (None, "free")], "user_id string, level string").write.parquet(path)
    assert stored_plays.erase_listeners(spark, path, spark.createDataFrame([("2",)], "user_id string")) == 1
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == [("1", "free"), (None, "free")]
