"""starforge: turn raw song-catalogue records and app activity logs into an
analytics-ready star schema (``songplays`` fact; ``users``, ``songs``,
``artists`` and ``time`` dimensions) with Spark DataFrames.

Layout:

- ``functions``: column expressions (time parts, keys, text and decimal fitting).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, joins,
  merges, aggregates, quality checks, table loads).
- ``sources``: readers and writers (parquet tables, JSON landing areas, JDBC).
- ``plans``: the star-schema builders, reports and end-to-end jobs.
- ``streaming``: file-stream jobs that fold newly arrived files into the star.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
