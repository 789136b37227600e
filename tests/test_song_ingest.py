"""Folding song files into the catalogue dimensions, batch by batch."""

import datetime as dt

from starforge.schemas import SONG_JSON_SCHEMA
from starforge.session import prepare


def songs(spark, name, *artists):
    rows = [dict(song_id=f"S{a}{name}", title="t", artist_id=a, artist_name=name) for a in artists]
    full = [tuple(r.get(f) for f in SONG_JSON_SCHEMA.fieldNames()) for r in rows]
    batch = spark.createDataFrame(full, SONG_JSON_SCHEMA)
    return batch.selectExpr("*", f"'song_data/{name}.json' AS file_path", "timestamp'2018-11-01' AS file_time")


def test_listing_many_folders_takes_few_tasks(spark):
    prepare(spark)
    tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert tasks == 4 * spark.sparkContext.defaultParallelism
