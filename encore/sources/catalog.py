"""Read song-catalog files: one JSON object per line, usually one line per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import accept_repeated_keys
from encore.sources.json_lines import typed_columns, is_record, with_parsed, wrapped_variant
from encore.sources.schemas import CATALOG_FIELDS


def _typed(df: DataFrame, keep: list[str], wrapped: str) -> DataFrame:
    records = df.select(*keep, F.col(wrapped).alias("_w"))
    return typed_columns(records, keep, [(n, f"$[0]['{n}']", w) for n, w in CATALOG_FIELDS])


def json_files(files: DataFrame, suffix: str = ".json") -> DataFrame:
    """Catalog files whose path ends in ``suffix``; side files beside them are ignored."""
    return files.where(F.col("path").endswith(suffix))


def first_records(files: DataFrame) -> DataFrame:
    """The first line of every catalog file, as a typed record when it is one JSON object.

    ``files`` holds ``path`` and ``body``. Files whose first line is empty, truncated or not
    an object give no row; later lines are ignored.
    """
    first = json_files(files).select("path", F.substring_index("body", "\n", 1).alias("_line"))
    parsed = with_parsed(first, "_line", ["path"])
    return _typed(parsed.where(is_record("_line", F.col("_w"))), ["path"], "_w")


def all_records(files: DataFrame) -> DataFrame:
    """Every line of every catalog file that is one JSON object, numbered per file from 1.

    The lines of a file are split and filtered inside its own row, so numbering needs no
    shuffle: a file is one row however many records it holds.
    """
    accept_repeated_keys(files.sparkSession)
    parsed = json_files(files).select(
        "path",
        F.transform(
            F.filter(
                F.transform(F.split("body", "\n"), lambda line: F.struct(line.alias("l"), wrapped_variant(line).alias("w"))),
                lambda s: is_record(s["l"], s["w"]),
            ),
            lambda s: s["w"],
        ).alias("_records"),
    )
    exploded = parsed.select("path", F.posexplode("_records").alias("_pos", "_w"))
    return _typed(
        exploded.withColumn("record_no", (F.col("_pos") + 1).cast("int")), ["path", "record_no"], "_w"
    )
