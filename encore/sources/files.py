"""Scan folders of raw files into line and file tables.

The parsers in this package work on DataFrames of lines (``file_path``, ``line_no``, ``line``)
or of whole files (``path``, ``body``), so they run the same on a landing folder and on lines
that another system already captured. These readers produce those shapes from a folder.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Every file below ``root`` whose name matches ``pattern``, as (path, body).

    A file becomes one row, so this is for small files such as the catalog's, not for logs.
    Empty files give no row.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """The ``file_path`` of every matching file below ``root``, at any depth, empty files too."""
    found = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter=pattern).inputFiles()
    return spark.createDataFrame([(path,) for path in found], "file_path string")


def below_root(path: Column, root: str) -> Column:
    """A file's path as given by the readers here, from ``root`` on: ``2018/12/a b.json``."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", root).rstrip("/") + "/"
    return F.substr(plain, F.instr(plain, folder) + len(folder))


def read_lines(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every line of every matching file below ``root``, at any depth, as (file_path, line_no, line).

    Large files are read in blocks by several tasks. A line's number is its place in its block
    plus the lines of the file's earlier blocks. Only a line feed ends a line; a carriage return is
    part of it. A final line feed does not start another line, and an empty file has no lines.
    """
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = before.select("file_path", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    in_block = F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_place"))
    return (
        lines.withColumn("_in_block", in_block)
        .join(before, ["file_path", "_block"])
        .select("file_path", (F.col("_before") + F.col("_in_block")).cast("int").alias("line_no"), "line")
    )
