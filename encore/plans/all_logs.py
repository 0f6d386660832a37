"""Stage dated log files of both formats, JSON and CSV, into one typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import digits_to_int, text_to_double, text_to_whole_bigint, whole_bigint
from encore.operators.loads import Warehouse
from encore.plans.daily_tables import DATED_CSV_TEMPLATE
from encore.plans.staging import DATED_LOG_TEMPLATE, LOG_PATHS, dated_lines, template_date, warehouse_for
from encore.sources import csv_lines, json_lines, tables

STAGED = "staging_events"
COLUMNS = ["ds", "file_path", "line_no", *[name for name, _, _ in LOG_PATHS]]


def json_events(lines: DataFrame, paths: list[tuple[str, str, str]] = LOG_PATHS) -> DataFrame:
    """Events of JSON lines, each column filled from its JSON path; a value of another kind gives NULL."""
    parsed = json_lines.parse_paths(lines, paths, keep=["ds", "file_path", "line_no"])
    return parsed.withColumns({"registration": whole_bigint("registration"), "user_id": digits_to_int("user_id")}).select(*COLUMNS)


def csv_events(lines: DataFrame, template: str = DATED_CSV_TEMPLATE) -> DataFrame:
    """The same columns from CSV lines. ``ts`` and ``registration`` may be written with an exponent."""
    fields = csv_lines.split_lines(lines).withColumn("ds", template_date(F.col("file_path"), template)).withColumn("userAgent", F.lit(None).cast("string"))
    typed = {"string": F.col, "int": digits_to_int, "double": text_to_double, "bigint": text_to_whole_bigint}
    kinds = {name: wire for name, _, wire in LOG_PATHS} | {"registration": "bigint", "user_id": "int"}
    return fields.select("ds", "file_path", "line_no", *[typed[kinds[name]](path.removeprefix("$.")).alias(name) for name, path, _ in LOG_PATHS])


def stage_logs(wh: Warehouse, json_log: DataFrame, csv_log: DataFrame, dates: list[str]) -> None:
    """Stage the files of ``dates`` in both formats; these dates are replaced, all others stay as they are.

    Each format has a path template that names the files of a date. All dates are read and written in one
    pass, and staging a date again gives the same rows.
    """
    events = json_events(dated_lines(json_log, DATED_LOG_TEMPLATE, dates))
    events = events.unionByName(csv_events(dated_lines(csv_log, DATED_CSV_TEMPLATE, dates)))
    wh.replace_partitions(events, STAGED, "ds", dates)


def logged_dates(json_log: DataFrame, csv_log: DataFrame) -> list[str]:
    """The dates that either log has files for, in order."""
    named = [df.select(template_date(F.col("file_path"), t).alias("ds")) for df, t in ((json_log, DATED_LOG_TEMPLATE), (csv_log, DATED_CSV_TEMPLATE))]
    return sorted(str(r.ds) for r in named[0].union(named[1]).distinct().dropna().collect())


def job_stage_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every date of the folder's JSON and CSV logs."""
    logs = tables.log_lines(spark, data_dir), tables.csv_lines(spark, data_dir)
    wh = warehouse_for(spark, "job_stage_all_logs")
    stage_logs(wh, *logs, logged_dates(*logs))
    return wh.table(STAGED).select(*COLUMNS)
