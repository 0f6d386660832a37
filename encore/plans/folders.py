"""Load raw files from a landing folder into staging tables and report what each file gave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.loads import Warehouse
from encore.plans.staging import CSV_ROOT, LOG_ROOT, staged_events
from encore.sources import csv_lines, json_lines
from encore.sources.files import below_root, list_files, read_lines
from encore.sources.schemas import CATALOG_FIELDS

CATALOG_ROOT = "song_data"


def staged_csv(lines: DataFrame) -> DataFrame:
    """The non-empty data lines of CSV log files, typed; a carriage return at the end of a line is dropped."""
    data = lines.where("line <> ''").withColumn("line", F.regexp_replace("line", "\r$", ""))
    return csv_lines.typed_log(csv_lines.split_lines(data))


def staged_catalog(lines: DataFrame) -> DataFrame:
    """The catalog lines that are one JSON object, typed."""
    return json_lines.parse_records(lines, CATALOG_FIELDS, keep=["file_path", "line_no"])


# table -> (folder below the root, file names, how its lines are staged)
STAGED_FOLDERS = {
    "staging_events": (LOG_ROOT, "*.json", staged_events),
    "staging_events_csv": (CSV_ROOT, "*.csv", staged_csv),
    "staging_songs": (CATALOG_ROOT, "*.json", staged_catalog),
}


def load_folders(wh: Warehouse, root: str) -> DataFrame:
    """Append the records of all log, CSV and catalog files below ``root`` to their staging tables.

    Returns one row per file read, empty ones included: ``table_name``, ``file_path`` (from ``root``
    on), ``records`` and ``last_line``, the line number of the last record, NULL without records.
    Lines are numbered by their place in the file, so the order of files and blocks changes nothing.
    """
    root = root.rstrip("/")
    reports = []
    for table, (folder, names, staged) in STAGED_FOLDERS.items():
        path = below_root(F.col("file_path"), root)
        lines = read_lines(wh.spark, f"{root}/{folder}", names).withColumn("file_path", path)
        wh.append(staged(lines), table)
        loaded = wh.table(table).groupBy("file_path").agg(F.count(F.lit(1)).alias("records"), F.max("line_no").alias("last_line"))
        found = list_files(wh.spark, f"{root}/{folder}", names).select(F.lit(table).alias("table_name"), path.alias("file_path"))
        reports.append(found.join(loaded, "file_path", "left"))
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return report.select("table_name", "file_path", F.coalesce("records", F.lit(0)).cast("long").alias("records"), F.col("last_line").cast("long"))
