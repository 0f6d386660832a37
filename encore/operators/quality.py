"""Declarative data-quality checks.

A check is a name, a query that returns one scalar, and the value it must equal. All checks of
a run are evaluated together into one small report (one row per check); ``assert_passed``
then raises a single error that names every failed check, so one failure never hides another.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check_name string, expected bigint, actual bigint, passed boolean"


class DataQualityError(ValueError):
    """Raised when checks fail; ``failed`` lists their names."""

    def __init__(self, failed: list[str]):
        super().__init__("data quality checks failed: " + ", ".join(failed))
        self.failed = failed


@dataclass(frozen=True)
class Check:
    """``query`` returns a DataFrame whose first column of the first row is compared with ``expected``.

    ``query`` is SQL text run with ``spark.sql`` or a function of the session returning a DataFrame.
    """

    name: str
    query: str | Callable[[SparkSession], DataFrame]
    expected: int

    def result(self, spark: SparkSession) -> DataFrame:
        df = spark.sql(self.query) if isinstance(self.query, str) else self.query(spark)
        first = df.columns[0]
        return df.limit(1).select(
            F.lit(self.name).alias("check_name"), F.col(first).cast("bigint").alias("actual")
        )


class Tally:
    """Counts over rows on their way into a table, so that checks need not read the table again.

    ``counts`` names aggregates. ``through`` adds them to rows that are then written once. No shuffle may
    follow it, as a lost executor could let rows before a shuffle count twice.
    """

    def __init__(self, **counts: Column):
        self._counts = counts
        self._seen = Observation()

    def through(self, df: DataFrame) -> DataFrame:
        return df.observe(self._seen, *[c.alias(name) for name, c in self._counts.items()])

    def __getitem__(self, count: str) -> int:
        """The count after the write; 0 if there were no rows."""
        return self._seen.get.get(count) or 0

    def check(self, name: str, count: str, expected: int) -> Check:
        return Check(name, lambda s: s.createDataFrame([(self[count],)], "actual bigint"), expected)


def run_checks(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """Evaluate every check; a check that returns no row counts as failed with a NULL actual."""
    declared = spark.createDataFrame(
        [(c.name, int(c.expected), i) for i, c in enumerate(checks)],
        "check_name string, expected bigint, _i int",
    )
    results = None
    for c in checks:
        r = c.result(spark)
        results = r if results is None else results.unionByName(r)
    report = declared.join(results, "check_name", "left")
    return report.select(
        "check_name",
        "expected",
        "actual",
        F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("passed"),
        "_i",
    ).orderBy("_i").drop("_i")


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` naming every failed check; return the report otherwise.

    The report holds one row per declared check, so collecting its failures is bounded.
    """
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise DataQualityError(failed)
    return report


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: its NULL count (an empty string is not NULL) and whether it is zero.

    All counts come from a single aggregate over the table.
    """
    columns = df.columns if columns is None else columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
        ).alias("_c")
    )
    return stacked.select(
        "_c.column_name", F.col("_c.nulls").cast("bigint").alias("nulls"), (F.col("_c.nulls") == 0).alias("passed")
    )


def repeated_keys(df: DataFrame, key: str | Column, table_name: str) -> DataFrame:
    """Key values held by more than one row (NULL keys skipped): table_name, key_value, rows."""
    key = F.col(key) if isinstance(key, str) else key
    return (
        df.where(key.isNotNull())
        .groupBy(key.cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows")
    )


def rule_violations(df: DataFrame, keep: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per input row and broken rule: the ``keep`` columns and the rule's name.

    ``rules`` pairs a rule name with a condition that is true when the row breaks it.
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return df.select(*keep, F.explode(broken).alias("rule"))


class ConformanceError(ValueError):
    """Raised when rows break a table's rules; nothing is written."""


def assert_conforms(violations: DataFrame) -> None:
    """Raise if any row breaks a rule. Only an existence probe reaches the driver."""
    if violations.limit(1).count() > 0:
        raise ConformanceError("rows break the table's rules")
