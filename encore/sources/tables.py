"""Read the warehouse's raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed activity log: one row per record read from a daily JSON file."""
    return read_table(spark, data_dir, "play_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed song catalog: one row per catalog file."""
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON log lines: (file_path, line_no, line)."""
    return read_table(spark, data_dir, "log_lines")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV log lines: (file_path, line_no, line), line 1 of each file its header."""
    return read_table(spark, data_dir, "csv_lines")


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files: (path, body)."""
    return read_table(spark, data_dir, "catalog_files")


def landing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files of the songs in the landed log: (path, body)."""
    return read_table(spark, data_dir, "landing_catalog")
