"""Order-dependent operators expressed as aggregations and range partitions.

Spark has no insertion order, so every "first wins" or "last wins" rule takes an explicit
ordering. The reducers aggregate ``min``/``max`` of a struct that starts with the ordering
columns, which Spark computes with a map-side partial aggregate: a hot key is reduced on
every map task before the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.session import checkpoint_root


def _names(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _pick(df: DataFrame, keys: list[str], order: list[str], values: list[str], agg) -> DataFrame:
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)]
    picked = df.groupBy(*keys).agg(agg(F.struct(*order_fields, *value_fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(values)])


def first_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key with ``values`` from the key's first row in ``order`` (NULL sorts first)."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key with ``values`` from the key's last row in ``order`` (NULL sorts first)."""
    return _pick(df, keys, order, values, F.max)


def first_and_last_per_key(
    df: DataFrame, keys: list[str], order: list[str], first_values: list[str], last_values: list[str]
) -> DataFrame:
    """One row per key: ``first_values`` from its first row and ``last_values`` from its last row."""
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    first = F.struct(*order_fields, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(first_values)])
    last = F.struct(*order_fields, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(last_values)])
    picked = df.groupBy(*keys).agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    return picked.select(
        *keys,
        *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(first_values)],
        *[F.col(f"_last._v{i}").alias(c) for i, c in enumerate(last_values)],
    )


def ends_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """A few rows of each key, whose first and last ``values`` in ``order`` are those of all its rows.

    To find the smallest struct that holds a text, Spark sorts all rows of a task. This first takes the
    smallest and the largest value of one column, the first in ``order`` that is no text, for each key and its
    ``values``, which needs no sorted rows: a task holds its keys only. The columns of ``order`` after it are NULL
    in the result, except for keys that have different ``values`` at the very same place. Those are few, and their
    rows are read again. ``values`` and ``order`` must be different columns.
    """
    texts = [isinstance(df.schema[c].dataType, StringType) for c in order]
    place = order[: texts.index(False) + 1]
    number = place[-1]
    # NULL comes first in the order, but a minimum leaves it out: rows without a number are groups of their own.
    groups = df.groupBy(*keys, *place[:-1], *values, F.col(number).isNull().alias("_none"))
    reach = groups.agg(F.min(number).alias("_low"), F.max(number).alias("_high"))
    at = reach.withColumn(number, F.explode(F.array_distinct(F.array("_low", "_high")))).withColumn("_at", F.struct(*place))
    key = Window.partitionBy(*keys)
    ends = at.withColumns({"_first": F.min("_at").over(key), "_last": F.max("_at").over(key)}).where("_at <=> _first or _at <=> _last")
    ends = ends.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, *place)))
    later = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order if c not in place]
    clear = ends.where("_rows = 1").select(*keys, *place, *later, *values)
    shared = ends.where("_rows > 1").select(*[F.col(c).alias(f"_s_{c}") for c in keys + place]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in keys + place]
    return clear.unionByName(df.select(*keys, *order, *values).join(F.broadcast(shared), same, "left_semi"))


def dense_sequence(
    df: DataFrame,
    order: list[str | Column],
    id_col: str,
    start: int = 1,
    partitions: int | None = None,
    spread: DataFrame | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without gaps, in parallel.

    Rows are range-partitioned on the ordering and sorted within each partition, so partition
    ``p`` holds only rows ordered before those of ``p + 1``. That layout is checkpointed once
    to the session's checkpoint folder: range bounds come from a sample, so recomputing it for
    a second pass could place rows differently. A row's id is its position inside its
    partition plus the number of rows in all earlier partitions. The per-partition counts are
    one row per partition, so the offsets table is bounded by ``partitions`` and safe to
    broadcast. Ties in ``order`` number in either order, so pass an ordering that is total over
    the columns that matter.

    Finding the ranges takes a look at the rows before they are placed. Where ``df`` is costly, as
    after a join, pass ``spread``, a cheap table with the numeric first column of ``order``: a quantile
    sketch of it gives the ranges, and ``df`` is computed once.

    ``keep`` names the columns of the result (default: all). Others only order the rows and are not stored.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = keep or df.columns
    laid_out = (
        (df.repartitionByRange(n, *_names(order)) if spread is None else _by_quantiles(df, order[0], spread, n))
        .sortWithinPartitions(*_names(order))
        .select(*cols)
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = laid_out.withColumn("_local", local)
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long").alias(id_col), *cols
    )


def _by_quantiles(df: DataFrame, column: str, spread: DataFrame, partitions: int) -> DataFrame:
    shares = [i / partitions for i in range(1, partitions)]
    cuts = spread.agg(F.percentile_approx(column, shares)).first()[0] if shares else None
    value = F.col(column)

    def place(cuts: list, first: int) -> Column:
        if not cuts:
            return F.lit(first)
        middle = len(cuts) // 2
        return F.when(value <= cuts[middle], place(cuts[:middle], first)).otherwise(place(cuts[middle + 1 :], first + middle + 1))

    return df.repartitionById(partitions, F.when(value.isNull(), 0).otherwise(place(sorted(set(cuts or [])), 0)))


def position_in_order(df: DataFrame, order: list[str | Column], id_col: str = "position") -> DataFrame:
    """A small, bounded result numbered from 1 in ``order``; for lookups and previews only."""
    w = Window.orderBy(*_names(order))
    return df.select(F.row_number().over(w).cast("int").alias(id_col), *df.columns)
