"""encore: load a music app's activity log and song catalog into analytics tables with Spark.

The library turns raw JSON and CSV log lines and catalog files into typed staging tables, a star
schema (one fact, four dimensions) and query-shaped lookup tables, loads them with append, replace,
insert-if-absent, upsert and per-date semantics, and checks the results with declarative quality
checks. Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst plans it.
"""

__version__ = "0.1.0"
