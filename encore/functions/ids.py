"""Surrogate keys computed from row values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def md5_play_id(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id in decimal followed by the start second.

    The id is stable across reruns. It is NULL when either part is NULL (``concat`` keeps
    NULL, unlike ``concat_ws``), and it repeats for two plays of a session in one second.
    """
    return F.md5(F.concat(session_id.cast("string"), F.date_format(start_time, SECOND_FORMAT)))


def row_key(columns: list[str]) -> Column:
    """A key that two rows share if they are equal in all ``columns``, where NULL equals NULL.

    It is a SHA-256 of the named values, much shorter than the rows it stands for.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def text_key(first: Column, *others: Column) -> Column:
    """A short key that stands for some texts in a join: 16 bytes of their SHA-256, NULL if a text is NULL."""
    parts = [p for t in others for p in (F.char_length(t).cast("string"), F.lit(":"), t)]
    return F.substring(F.unhex(F.sha2(F.concat(*parts, first), 256)), 1, 16)


def values_key(df: DataFrame, columns: list[str]) -> Column:
    """The ``text_key`` of columns of texts and numbers, for joins on equal values of equal types; NULL if a value is NULL."""

    def as_text(name: str) -> Column:
        kind = df.schema[name].dataType
        # Zero has two signs, which are equal as numbers but not as texts. Adding zero leaves one.
        value = F.col(name) + F.lit(0).cast(kind) if isinstance(kind, (DoubleType, FloatType)) else F.col(name)
        return value.cast("string")

    return text_key(*[as_text(c) for c in columns])
