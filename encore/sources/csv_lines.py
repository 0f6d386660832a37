"""Split CSV log lines into fields and type them, JVM-side with ``from_csv``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import digits_to_int, text_to_double, text_to_whole_bigint
from encore.sources.schemas import CSV_LOG_COLUMNS


def split_lines(
    lines: DataFrame,
    columns: list[str] = CSV_LOG_COLUMNS,
    sep: str = ",",
    quote: str = '"',
    header_lines: int = 1,
) -> DataFrame:
    """Data lines of CSV files as text fields.

    ``lines`` holds ``file_path``, ``line_no`` (from 1) and ``line``. The first
    ``header_lines`` lines of every file are skipped. Fields are split on ``sep`` outside
    quotes, a doubled quote inside a quoted field is one quote, an empty field (quoted or not)
    is NULL, and other text is kept exactly, spaces included. Fields bind by position.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {"sep": sep, "quote": quote, "escape": quote, "mode": "PERMISSIVE"}
    parsed = lines.where(F.col("line_no") > header_lines).select(
        "file_path", "line_no", F.from_csv(F.col("line"), schema, options).alias("_r")
    )
    return parsed.select("file_path", "line_no", *[F.col("_r")[c].alias(c) for c in columns])


def typed_log(fields: DataFrame) -> DataFrame:
    """The CSV log's fields with staging types.

    ``itemInSession``, ``sessionId``, ``status`` are ints of signed digit text, ``userId`` an
    int only when it is plain digits, ``length`` a double, ``ts`` and ``registration`` bigints
    of their decimal or exponent text. Anything that does not parse is NULL.
    """
    return fields.withColumns(
        {
            "itemInSession": digits_to_int("itemInSession", signed=True),
            "sessionId": digits_to_int("sessionId", signed=True),
            "status": digits_to_int("status", signed=True),
            "userId": digits_to_int("userId"),
            "length": text_to_double("length"),
            "ts": text_to_whole_bigint("ts"),
            "registration": text_to_whole_bigint("registration"),
        }
    )


def quoted_csv_line(cols: list[Column | str]) -> Column:
    """One CSV line with every field quoted, inner quotes doubled and NULL written as ``""``."""
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.concat(F.lit('"'), F.replace(F.coalesce(c.cast("string"), F.lit("")),
                                                   F.lit('"'), F.lit('""')), F.lit('"')))
    return F.concat_ws(",", *parts)
