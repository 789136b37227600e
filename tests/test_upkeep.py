"""Keys across loads, users across streamed batches, and database reads in parts, on made-up rows."""

import datetime as dt
import uuid

import pytest

from helpers import log_frame, play, song, song_frame
from starforge.operators.tables import create_tables, read_table
from starforge.plans import warehouse


def test_a_warehouse_rerun_after_a_single_fact_row_gives_new_keys(spark):
    database = warehouse._fresh(spark)
    create_tables(spark, database, warehouse.WAREHOUSE.values())
    for _ in range(2):
        warehouse.run_warehouse(spark, song_frame(spark, [song()]).coalesce(1), log_frame(spark, [play()]).coalesce(1), database)
    keys = [r["songplay_id"] for r in read_table(spark, database, "songplays").collect()]
    assert len(keys) == 5 and len(set(keys)) == len(keys)
