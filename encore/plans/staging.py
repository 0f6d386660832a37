"""Scan raw log lines and catalog files into typed staging tables, and report what loaded.

Inputs are tables of lines (``log_lines``, ``csv_lines``: file_path, line_no, line) and of
whole files (``catalog_files``: path, body) in a data folder; ``encore.sources.files`` makes
the same shapes from landing folders. Staging keeps every record with its provenance, typed
strictly: a value of the wrong JSON kind becomes NULL instead of failing the load, and
``stage_rejects`` lists the lines and fields that did not fit.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.numbers import digits_to_int, text_to_double
from encore.operators.loads import Warehouse
from encore.session import accept_repeated_keys, run_folder, run_namespace
from encore.sources import catalog, csv_lines, json_lines, tables
from encore.sources.schemas import CATALOG_FIELDS, CSV_LOG_COLUMNS, EXTRACT_COLUMNS, LOG_FIELDS

LOG_ROOT = "landing/log_data"
CSV_ROOT = "event_data"

# The ordered JSON paths that feed the staging columns of the log, with their types.
LOG_PATHS: list[tuple[str, str, str]] = [
    ("artist", "$.artist", "string"),
    ("auth", "$.auth", "string"),
    ("first_name", "$.firstName", "string"),
    ("gender", "$.gender", "string"),
    ("item_in_session", "$.itemInSession", "int"),
    ("last_name", "$.lastName", "string"),
    ("length", "$.length", "double"),
    ("level", "$.level", "string"),
    ("location", "$.location", "string"),
    ("method", "$.method", "string"),
    ("page", "$.page", "string"),
    ("registration", "$.registration", "double"),
    ("session_id", "$.sessionId", "int"),
    ("song", "$.song", "string"),
    ("status", "$.status", "int"),
    ("ts", "$.ts", "bigint"),
    ("user_agent", "$.userAgent", "string"),
    ("user_id", "$.userId", "string"),
]


def warehouse_for(spark: SparkSession, name: str) -> Warehouse:
    """A fresh warehouse database for one run, stored below the session's checkpoint root."""
    return Warehouse(spark, run_namespace(name), run_folder(spark, name)).create()


def under_root(df: DataFrame, root: str, column: str = "file_path", suffix: str | None = None) -> DataFrame:
    """Rows of files below ``root`` (at any depth), optionally only names ending in ``suffix``."""
    cond = F.col(column).startswith(root.rstrip("/") + "/")
    if suffix:
        cond = cond & F.col(column).endswith(suffix)
    return df.where(cond)


def glob_regex(pattern: str) -> str:
    """A path glob with ``*`` (within one folder) and ``?`` as an anchored regular expression."""
    out = []
    for ch in pattern:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def render_dated(template: str, ds: str) -> str:
    """Fill ``{ds}``, ``{yyyy}``, ``{MM}`` and ``{dd}`` of a path template from a logical date."""
    yyyy, mm, dd = ds.split("-")
    return template.replace("{ds}", ds).replace("{yyyy}", yyyy).replace("{MM}", mm).replace("{dd}", dd)


# -- log lines ---------------------------------------------------------------------------------
def log_records(lines: DataFrame) -> DataFrame:
    """Every JSON record of log lines, at wire types, with file_path and line_no."""
    return json_lines.parse_records(lines, LOG_FIELDS, keep=["file_path", "line_no"])


def staged_events(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Log records at staging types: userId an int of digits, registration a whole bigint.

    ``keep`` names the line columns carried along (default: file_path, line_no).
    """
    keep = ["file_path", "line_no"] if keep is None else keep
    return json_lines.stage_log_types(json_lines.parse_records(lines, LOG_FIELDS, keep=keep))


def scan_json_tree(spark: SparkSession, data_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """Every record of every ``.json`` file below the log root, with its wire types."""
    lines = under_root(tables.log_lines(spark, data_dir), root, suffix=".json")
    return log_records(lines)


def stage_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the JSON log into ``staging_events``, keys matched to column names."""
    wh = warehouse_for(spark, "stage_json_auto")
    wh.append(staged_events(tables.log_lines(spark, data_dir)), "staging_events")
    return wh.table("staging_events")


def stage_json_paths(spark: SparkSession, data_dir: str, paths: list[tuple[str, str, str]] = LOG_PATHS) -> DataFrame:
    """Bulk-load the JSON log through an ordered list of JSON paths into ``staging_events``."""
    parsed = json_lines.parse_paths(tables.log_lines(spark, data_dir), paths, keep=["file_path", "line_no"])
    typed = parsed.withColumns(
        {
            "registration": F.when(F.col("registration") == F.floor("registration"),
                                   F.col("registration").try_cast("bigint")),
            "user_id": digits_to_int("user_id"),
        }
    )
    wh = warehouse_for(spark, "stage_json_paths")
    wh.append(typed, "staging_events")
    return wh.table("staging_events")


def template_date(path: "F.Column", template: str) -> "F.Column":
    """The logical date a path template names a file for, or NULL when the path does not fit.

    The template's ``{ds}`` (``YYYY-MM-DD``), ``{yyyy}``, ``{MM}`` and ``{dd}`` become capture
    groups, ``*`` and ``?`` match within one folder; the parts must agree with ``{ds}``.
    """
    pieces, groups, i = [], [], 0
    for token in re.split(r"(\{ds\}|\{yyyy\}|\{MM\}|\{dd\})", template):
        if token == "{ds}":
            pieces.append(r"(\d{4}-\d{2}-\d{2})")
        elif token in ("{yyyy}", "{MM}", "{dd}"):
            pieces.append(r"(\d{4})" if token == "{yyyy}" else r"(\d{2})")
        else:
            pieces.append(glob_regex(token)[1:-1])
            continue
        i += 1
        groups.append((token, i))
    regex = "^" + "".join(pieces) + "$"
    names = dict(groups)
    if "{ds}" not in names:
        raise ValueError("a dated template needs {ds}")
    ds = F.regexp_extract(path, regex, names["{ds}"])
    ok = path.rlike(regex)
    for token, start, width in (("{yyyy}", 1, 4), ("{MM}", 6, 2), ("{dd}", 9, 2)):
        if token in names:
            ok = ok & (F.regexp_extract(path, regex, names[token]) == F.substring(ds, start, width))
    return F.when(ok, ds.try_cast("date"))


def dated_lines(lines: DataFrame, template: str, dates: list[str]) -> DataFrame:
    """Lines of the files that a dated path template names for one of ``dates``, with ``ds``.

    One pass over the lines whatever the number of dates. The range of paths between the first and
    the last date goes to the scan, which then skips data of other dates.
    """
    starts = sorted(re.split(r"[*?]", render_dated(template, d))[0] for d in dates)
    if starts:
        lines = lines.where((F.col("file_path") >= starts[0]) & (F.col("file_path") < starts[-1] + "\U0010ffff"))
    with_ds = lines.withColumn("ds", template_date(F.col("file_path"), template))
    return with_ds.where(F.col("ds").isin([F.lit(d).cast("date") for d in dates]))


DATED_LOG_TEMPLATE = "landing/log_data/{yyyy}/{MM}/{ds}-events-*.json"


def stage_dated(spark: SparkSession, data_dir: str, ds: str = "2018-12-24",
                template: str = DATED_LOG_TEMPLATE) -> DataFrame:
    """Stage only the log files of one logical date into the ``ds`` partition of ``staging_events``."""
    lines = dated_lines(tables.log_lines(spark, data_dir), template, [ds])
    staged = staged_events(lines, keep=["ds", "file_path", "line_no"])
    wh = warehouse_for(spark, "stage_dated")
    wh.replace_partitions(staged, "staging_events", "ds", [ds])
    out = wh.table("staging_events")
    return out.select("ds", *[c for c in out.columns if c != "ds"])


def file_manifest(spark: SparkSession, data_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """Every log file below the root with its line and record counts."""
    accept_repeated_keys(spark)
    lines = under_root(tables.log_lines(spark, data_dir), root)
    record = json_lines.is_record("line", json_lines.wrapped_variant("line"))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(record).alias("records")
    )


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank log lines that failed to load, with the reason."""
    return json_lines.reject_reasons(tables.log_lines(spark, data_dir), LOG_FIELDS, keep=["file_path", "line_no"])


# -- catalog files -----------------------------------------------------------------------------
def scan_json_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of every ``.json`` catalog file."""
    return catalog.first_records(tables.catalog_files(spark, data_dir))


def staged_songs(files: DataFrame) -> DataFrame:
    """Every record line of every ``.json`` catalog file, numbered per file."""
    return catalog.all_records(files)


def stage_catalog_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load every catalog record into ``staging_songs``."""
    wh = warehouse_for(spark, "stage_catalog_auto")
    wh.append(staged_songs(tables.catalog_files(spark, data_dir)), "staging_songs")
    return wh.table("staging_songs")


# -- CSV lines ---------------------------------------------------------------------------------
def csv_fields(spark: SparkSession, data_dir: str, root: str = CSV_ROOT) -> DataFrame:
    """Data lines of the CSV log split into its 17 text fields."""
    return csv_lines.split_lines(under_root(tables.csv_lines(spark, data_dir), root))


def scan_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV log files of the folder, headers skipped, fields as text."""
    return csv_fields(spark, data_dir)


def filter_has_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV log lines whose artist field is not empty."""
    return csv_fields(spark, data_dir).where(F.col("artist").isNotNull())


def project_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV log cut to the eleven fields of the event extract, no filter."""
    return csv_fields(spark, data_dir).select("file_path", "line_no", *EXTRACT_COLUMNS)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV log's numeric fields as numbers; text that is not a number is NULL."""
    f = csv_fields(spark, data_dir)
    return f.select(
        "file_path",
        "line_no",
        digits_to_int("itemInSession", signed=True).alias("item_in_session"),
        digits_to_int("sessionId", signed=True).alias("session_id"),
        digits_to_int("status", signed=True).alias("status"),
        digits_to_int("userId", signed=True).alias("user_id"),
        text_to_double("length").alias("length"),
        text_to_double("ts").alias("ts"),
        text_to_double("registration").alias("registration"),
    )


def stage_csv(spark: SparkSession, data_dir: str, sep: str = ",", quote: str = '"', header_lines: int = 1) -> DataFrame:
    """Bulk-load the CSV log into a typed staging table with the given dialect."""
    lines = under_root(tables.csv_lines(spark, data_dir), CSV_ROOT)
    fields = csv_lines.split_lines(lines, CSV_LOG_COLUMNS, sep=sep, quote=quote, header_lines=header_lines)
    wh = warehouse_for(spark, "stage_csv")
    wh.append(csv_lines.typed_log(fields), "staging_csv_events")
    return wh.table("staging_csv_events")
