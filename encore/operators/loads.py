"""Write semantics for warehouse tables on Parquet: append, replace, insert-if-absent, upsert,
per-date replacement and keyed (bucketed, sorted) storage.

Tables live in one catalog database whose files sit under a shared root. Parquet tables have
no MERGE, so merges write the merged result as a new snapshot folder and repoint the table to
it; the previous snapshot stays readable until then. A single writer per table is assumed, and
every operation here is safe to rerun after a failure: reruns converge to the same table
(except ``append``, whose point is to add rows).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.operators.ordering import first_and_last_per_key, first_per_key


def _quote(name: str) -> str:
    return f"`{name}`"


class Warehouse:
    """A catalog database of Parquet tables stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._snapshots: dict[str, list[str]] = {}

    # -- namespace ---------------------------------------------------------------------------
    def create(self) -> "Warehouse":
        """Create the database if it is missing. Tables are always named with their database,
        so the session's current database is left alone."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION '{self.location}'"
        )
        return self

    def use(self) -> "Warehouse":
        """Make the database the session's current one."""
        self.spark.catalog.setCurrentDatabase(self.database)
        return self

    def reset(self) -> "Warehouse":
        """Drop the database with all its tables, recreate it empty and make it current."""
        if self.spark.catalog.currentDatabase() == self.database:
            self.spark.catalog.setCurrentDatabase("default")
        self.spark.sql(f"DROP DATABASE IF EXISTS {_quote(self.database)} CASCADE")
        return self.create().use()

    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database))

    def drop(self, tables: list[str]) -> None:
        """Drop the named tables if they exist."""
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{table}/snapshot-{uuid.uuid4().hex[:12]}"

    def create_table(self, table: str, schema: str, partition_by: list[str] | None = None) -> None:
        """Create an empty table with a DDL schema string if it does not exist."""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) USING parquet{parts} "
            f"LOCATION '{self.location}/{table}/data'"
        )

    # -- plain writes ------------------------------------------------------------------------
    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Append rows, creating the table on first use. Running it twice duplicates rows.

        A table that is partitioned needs ``partition_by`` each time; partitions without new rows keep their files.
        """
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not self.exists(table):
            writer = writer.option("path", f"{self.location}/{table}/data")
        writer.saveAsTable(self.name(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Empty the table and fill it with ``df``; reruns give the same table.

        The rows go to a new snapshot folder first, so ``df`` may read the table itself.
        Columns must keep their names and types; drop the table first to change them.
        """
        self._swap(df, table)

    def _swap(self, df: DataFrame, table: str) -> None:
        if self.exists(table):
            stored, given = ({f.name: f.dataType for f in d.schema.fields} for d in (self.table(table), df))
            if stored != given:
                raise ValueError(f"columns differ from {table}: {sorted(set(map(str, stored.items())) ^ set(map(str, given.items())))}")
        folder = self._new_folder(table)
        # Hashed ids make up most of a fact table; only a compression with entropy coding makes them smaller.
        df.write.format("parquet").option("compression", "zstd").mode("errorifexists").save(folder)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{folder}'"
            )
        self._forget_old(table, folder)

    def _forget_old(self, table: str, folder: str) -> None:
        """Delete snapshots that this object wrote itself, all but the current and the one before,
        which a reader may still be using."""
        made = self._snapshots.setdefault(table, [])
        made.append(folder)
        while len(made) > 2:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    # -- merges ------------------------------------------------------------------------------
    def insert_if_absent(
        self, batch: DataFrame, table: str, key: list[str], order: list[str], columns: list[str] | None = None
    ) -> None:
        """Insert rows whose key is new; the first row of a key in ``order`` wins.

        ``columns`` are the stored columns (default: every batch column not only used for
        ordering). The batch is reduced to one row per key with a partial aggregate, keys
        already in the table are removed with a left anti join, and the rest is appended.
        NULL counts as a key of its own, so reruns do not add it again.
        """
        columns = [c for c in batch.columns if c not in order or c in key] if columns is None else columns
        values = [c for c in columns if c not in key]
        first = first_per_key(batch, key, order, values).select(*columns)
        if self.exists(table):
            known = self.table(table).select(*[F.col(k).alias(f"_known{i}") for i, k in enumerate(key)])
            same = [first[k].eqNullSafe(known[f"_known{i}"]) for i, k in enumerate(key)]
            first = first.join(known, same, "left_anti")
        self.append(first, table)

    def upsert(
        self,
        batch: DataFrame,
        table: str,
        key: list[str],
        order: list[str],
        update: list[str] | None = None,
        columns: list[str] | None = None,
        part: str | None = None,
    ) -> None:
        """Insert new keys; for a key already present, replace only ``update`` (default: all).

        Rows apply in ``order``. Kept columns come from the key's earliest row (the table's row
        if there is one), updated columns from its latest row. ``columns`` are the stored
        columns (default: every batch column not only used for ordering). The merged table is
        written as a new snapshot, so rerunning a batch gives the same table.

        With ``part``, a column that follows from the key and names the table's partitions, only the
        parts that the batch has rows for are read and rewritten, each sorted by key.
        """
        columns = [c for c in batch.columns if c not in order or c in key] if columns is None else columns
        values = [c for c in columns if c not in key]
        update = values if update is None else update
        kept = [c for c in values if c not in update]
        ordering = ["_origin"] + [f"_ord{i}" for i in range(len(order))]
        staged = batch.select(
            *columns, F.lit(1).alias("_origin"), *[F.col(c).alias(f"_ord{i}") for i, c in enumerate(order)]
        )
        touched = self._values_of(batch, part) if part else []
        if self.exists(table):
            stored = self.table(table)
            current = (stored.where(F.col(part).isin(touched)) if part else stored).select(
                *columns,
                F.lit(0).alias("_origin"),
                *[F.lit(None).cast(staged.schema[f"_ord{i}"].dataType).alias(f"_ord{i}") for i in range(len(order))],
            )
            staged = current.unionByName(staged)
        merged = first_and_last_per_key(staged, key, ordering, kept, update).select(*columns)
        if part:
            self.replace_partitions(merged, table, part, touched, sort_by=key)
        else:
            self._swap(merged, table)

    def delete_where(self, table: str, part: str, condition: Column, sort_by: list[str]) -> None:
        """Delete the rows that meet ``condition``, rewriting only the parts that hold such rows.

        Rows for which the condition is NULL stay. No older copy of a rewritten part is kept, so
        afterwards no file of the table holds the deleted rows.
        """
        stored = self.table(table)
        touched = self._values_of(stored.where(condition), part)
        left = stored.where(F.col(part).isin(touched) & ~F.coalesce(condition, F.lit(False)))
        self.replace_partitions(left, table, part, touched, sort_by)

    @staticmethod
    def _values_of(df: DataFrame, column: str) -> list:
        """The distinct values of a partition column, of which a table has few."""
        return [r[0] for r in df.select(column).distinct().collect()]

    # -- dated loads -------------------------------------------------------------------------
    @staticmethod
    @contextmanager
    def _overwriting_by_partition(spark: SparkSession) -> Iterator[None]:
        """Let an overwrite replace the partitions that it has rows for, and no others.

        ``spark`` is the session of the rows, which in a stream's batch is not the warehouse's own.
        """
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            yield
        finally:
            spark.conf.set(setting, before)

    def replace_partitions(self, df: DataFrame, table: str, column: str, values: list, sort_by: list[str] = ()) -> None:
        """Replace the partitions ``column = v`` for each ``v`` in ``values`` with the rows of ``df``.

        One write replaces all partitions that ``df`` has rows for, however many there are; ``df`` may
        read the table itself. Listed partitions without rows are then emptied; others are untouched.
        A rerun, also after a failure between the steps, gives the same table. With ``sort_by`` the
        files of each partition are sorted by these columns, and large partitions get several files.
        """
        values = [str(v) for v in values]
        if not self.exists(table):
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.create_table(table, schema, [column])
        target = self.table(table).schema.fields
        data_fields = [f for f in target if f.name != column]
        missing = {f.name for f in target} ^ set(df.columns)
        if missing:
            raise ValueError(f"columns differ from {table}: {sorted(missing)}")
        name = F.col(column).cast("string")
        batch = df.where(name.isin(values)).select(*[f.name for f in data_fields], column)
        if sort_by:
            batch = batch.hint("rebalance", column).sortWithinPartitions(column, *[c for c in sort_by if c != column])
        filled = Observation()
        with self._overwriting_by_partition(batch.sparkSession):
            batch.observe(filled, F.collect_set(name).alias("values")).write.mode("overwrite").insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        without_rows = set(values) - set(filled.get.get("values", []))
        if not without_rows:
            return
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for f in data_fields)
        for v in self._values_of(self.table(table).where(name.isin(list(without_rows))), column):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({_quote(column)} = '{v}') "
                f"SELECT {empty} FROM range(0)"
            )

    # -- keyed storage -----------------------------------------------------------------------
    def write_keyed(
        self,
        df: DataFrame,
        table: str,
        partition_key: list[str],
        clustering_key: list[str],
        buckets: int,
        split_keys: bool = False,
    ) -> None:
        """Store rows grouped by partition key and sorted by clustering key.

        Rows are bucketed on the first partition-key column (Spark prunes buckets on one
        column) and sorted within buckets by the full key, so a lookup of one partition key
        reads one bucket. With ``split_keys``, for keys that can hold a large part of all rows,
        rows are instead split into ranges of the full key, which may cut through one partition
        key, and lookups skip files by their smallest and largest key. Replaces the table.
        """
        self.drop([table])
        if split_keys:
            keys = partition_key + clustering_key
            ranges = df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys)
            ranges.write.format("parquet").option("path", self._new_folder(table)).saveAsTable(self.name(table))
            return
        (
            df.repartition(buckets, partition_key[0])
            .write.format("parquet")
            .option("path", self._new_folder(table))
            .bucketBy(buckets, partition_key[0])
            .sortBy(*(partition_key + clustering_key))
            .saveAsTable(self.name(table))
        )
