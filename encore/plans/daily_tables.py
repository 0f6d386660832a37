"""Keep the query-shaped tables up to date: merge the CSV log day by day, and delete a listener's data.

The tables are cut into parts. Those keyed by session are cut by ranges of session ids, so a day's log,
whose sessions are mostly new, touches the last few parts only; the other tables by a hash of the key
that their lookups fix. Merges and deletions rewrite the parts they touch and leave no older copy of them.
Within a part, rows are sorted by partition key and clustering key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.loads import Warehouse
from encore.plans import serving, star
from encore.plans.loading import file_date
from encore.plans.staging import CSV_ROOT, dated_lines, warehouse_for
from encore.sources import csv_lines, tables

DATED_CSV_TEMPLATE = CSV_ROOT + "/{ds}-*.csv"
SESSIONS_A_PART = 1_000_000
PARTS = 64
STAGED = "staging_extract"


def _by_range(key: str) -> Column:
    return F.floor(F.col(key) / SESSIONS_A_PART).cast("int")


def _by_hash(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


# table -> (key, other columns, part)
QUERY_TABLES = {
    "session_item_hist": (["session_id", "item_in_session"], ["user_id", "artist", "song", "length"], _by_range, "session_id"),
    "user_session_hist": (["user_id", "session_id", "item_in_session"], ["artist", "song", "first_name", "last_name"], _by_range, "session_id"),
    "song_title": (["song", "user_id"], ["first_name", "last_name"], _by_hash, "song"),
}


def _keyed(staged: DataFrame, table: str) -> DataFrame:
    """The staged lines that have the table's whole key, with their part."""
    key, _, part, by = QUERY_TABLES[table]
    return staged.dropna(subset=key).withColumn("part", part(by))


def merge_dates(wh: Warehouse, lines: DataFrame, dates: list[str], template: str = DATED_CSV_TEMPLATE) -> None:
    """Merge the CSV files of ``dates`` into the query tables, as if one date were loaded after another.

    The lines of these dates are staged first. A stored row is replaced as a whole if a date has its
    key again, and the last line of the last date wins. ``first_ds`` keeps the date that brought a key.
    Loading the newest date again changes nothing.
    """
    fields = csv_lines.split_lines(dated_lines(lines, template, dates).drop("ds"))
    wh.replace_partitions(serving.typed_extract(fields).withColumn("ds", file_date()), STAGED, "ds", dates)
    staged = wh.table(STAGED).where(F.col("ds").isin([F.lit(d).cast("date") for d in dates]))
    for table, (key, values, _, _) in QUERY_TABLES.items():
        batch = _keyed(staged, table).withColumn("first_ds", F.col("ds"))
        columns = [*key, *values, "first_ds", "part"]
        wh.upsert(batch.select(*columns, "ds", *serving.LINE_ORDER), table, ["part", *key], ["ds", *serving.LINE_ORDER], values, columns, part="part")


def load_report(wh: Warehouse, dates: list[str]) -> DataFrame:
    """What each of ``dates``, ascending and loaded in this order, did to each query table.

    ``inserted`` keys were new on that date, ``replaced`` ones were stored by an earlier date, and
    ``total`` is the size of the table afterwards. Dates that brought nothing are listed too.
    """
    spark = wh.spark
    days = spark.createDataFrame([(d,) for d in dates], "ds string").select(F.col("ds").cast("date"))
    reports = []
    for table, (key, _, _, _) in QUERY_TABLES.items():
        met = _keyed(wh.table(STAGED), table).select("ds", *key).distinct().groupBy("ds").agg(F.count(F.lit(1)).alias("met"))
        new = wh.table(table).groupBy(F.col("first_ds").alias("ds")).agg(F.count(F.lit(1)).alias("inserted"))
        reports.append(days.join(met, "ds", "left").join(new, "ds", "left").na.fill(0).withColumn("table_name", F.lit(table)))
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    total = F.sum("inserted").over(Window.partitionBy("table_name").orderBy("ds"))
    return report.select("ds", "table_name", "inserted", (F.col("met") - F.col("inserted")).alias("replaced"), total.alias("total"))


def job_daily_query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up with all dates of the folder's CSV log but the newest, then load that as a daily run does."""
    lines = tables.csv_lines(spark, data_dir)
    dates = sorted(str(r.ds) for r in lines.select(file_date().alias("ds")).where("ds is not null").distinct().collect())
    wh = warehouse_for(spark, "job_daily_query_tables")
    for batch in (dates[:-1], dates[-1:]):
        if batch:
            merge_dates(wh, lines, batch)
    return load_report(wh, dates)


# -- deletion ----------------------------------------------------------------------------------
STORED_TABLES = {
    "songplays": ["user_id", "start_time"],
    "users": ["user_id"],
    "session_item_hist": ["session_id", "item_in_session"],
    "user_session_hist": ["user_id", "session_id", "item_in_session"],
    "song_title": ["song", "user_id"],
}


def store_listening(wh: Warehouse, log: DataFrame, catalog: DataFrame, csv_log: DataFrame) -> None:
    """Store the facts and users of the activity log, cut by listener, and the query tables of the CSV log."""
    play_rows = star.plays(log)

    def parted(df: DataFrame, table: str, cut: Callable[[str], Column], by: str) -> None:
        # The parts of a hash are known. To look for them would build the table once more.
        parts = list(range(PARTS)) if cut is _by_hash else [r[0] for r in df.select(cut(by)).distinct().collect()]
        wh.replace_partitions(df.withColumn("part", cut(by)), table, "part", parts, STORED_TABLES[table])

    parted(star.fact_default(play_rows, catalog), "songplays", _by_hash, "user_id")
    parted(star.users_latest(play_rows), "users", _by_hash, "user_id")
    extract = serving.typed_extract(csv_lines.split_lines(csv_log))
    for table, (build, *_) in serving.SERVING_TABLES.items():
        parted(build(extract), table, *QUERY_TABLES[table][2:])


def forget_listener(wh: Warehouse, user_id: int) -> DataFrame:
    """Delete every stored row of one listener; returns each table's rows before and after.

    Only parts that hold such rows are rewritten, and nothing keeps their old files, so afterwards no
    data file holds the listener. Rows without a user id stay. A second run deletes nothing.
    """
    size = lambda table: wh.table(table).count()
    before = {table: size(table) for table in STORED_TABLES}
    for table, order in STORED_TABLES.items():
        wh.delete_where(table, "part", F.col("user_id") == user_id, order)
    return wh.spark.createDataFrame([(t, n, size(t)) for t, n in before.items()], "table_name string, rows_before long, rows_after long")


def job_forget_listener(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Store the folder's listening data, then delete one listener from it."""
    wh = warehouse_for(spark, "job_forget_listener")
    store_listening(wh, tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir), tables.csv_lines(spark, data_dir))
    return forget_listener(wh, user_id)
