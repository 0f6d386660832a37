"""Split a corpus into shards of bounded size by extendible hashing.

Each row has a 64-bit address. A directory starts with one bucket, and only buckets over the size
limit split on the next bit of the address, so shards differ in depth but not in their bound, and a
shard is found from an address by its leading bits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

ADDRESS_BITS = 64
#: The last bits of an address tell rows of one key apart, so that a key can fill many shards.
ROW_BITS = 24


def _address(key: Column) -> Column:
    rows = (1 << ROW_BITS) - 1
    return F.xxhash64(key).bitwiseAND(F.lit(~rows)).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(rows)))


def _leading(address: Column, bits: Column | int) -> Column:
    """The leading ``bits`` of an address as a number; 0 bits give 0."""
    shifted = F.call_function("shiftrightunsigned", address, (F.lit(ADDRESS_BITS) - bits).cast("int"))
    return F.when(F.lit(bits) == 0, F.lit(0).cast("long")).otherwise(shifted)


def _split_buckets(rows: DataFrame, max_bytes: int, depth: int, upto: int) -> DataFrame:
    """Directory entries for buckets that are open at ``depth``, split as far as ``upto`` bits.

    An entry ``(cell, bits, fits)`` sends the addresses that begin with ``cell`` to the shard of their
    first ``bits`` bits. Where even ``upto`` bits leave too many bytes, ``fits`` is false.
    """
    cells = rows.groupBy(_leading(F.col("address"), upto).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(upto))))
    levels = levels.withColumn("bucket", F.when(F.col("bits") == 0, 0).otherwise(F.call_function("shiftrightunsigned", "cell", (F.lit(upto) - F.col("bits")).cast("int"))))
    small = levels.groupBy("bits", "bucket").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    small = small.filter((F.col("bytes") <= max_bytes) | (F.col("rows") == 1)).select("bits", "bucket", F.lit(True).alias("small"))
    return (
        levels.join(small, ["bits", "bucket"], "left")
        .groupBy("cell")
        .agg(F.min(F.when(F.col("small"), F.col("bits"))).alias("bits"))
        .select("cell", F.coalesce("bits", F.lit(upto)).alias("bits"), F.col("bits").isNotNull().alias("fits"))
    )


def assign_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard`` and ``depth`` to ``rows (address, bytes, ...)``, which must be a stored table.

    ``shard`` is the shard's leading address bits as text, such as ``0110``, and ``depth`` their
    number. The bytes of a shard's rows add up to ``max_bytes`` at most, unless it is a single row.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, done = 0, []
    while depth < ADDRESS_BITS:
        upto = min(ADDRESS_BITS, depth + max(4, math.ceil(math.log2(max(1, total / max_bytes))) + 3))
        cells = stored(_split_buckets(rows, max_bytes, depth, upto), "shard-directory")
        placed = rows.withColumn("cell", _leading(F.col("address"), upto)).join(cells, "cell")
        last = upto == ADDRESS_BITS
        done.append(placed if last else placed.filter("fits"))
        if last or cells.filter("not fits").isEmpty():
            break
        rows, depth = placed.filter("not fits").select(rows.columns), upto
    return reduce(DataFrame.unionByName, done).select(
        *rows.columns,
        F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin(_leading(F.col("address"), F.col("bits"))), F.col("bits"), F.lit("0"))).alias("shard"),
        F.col("bits").cast("int").alias("depth"),
    )


def document_shards(docs: DataFrame, max_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document: ``doc_id, bytes, shard, depth``.

    ``bytes`` is the UTF-8 size of the text, 0 for NULL. Documents of one id share a shard as long
    as they fit it; more are spread over several. A document beyond ``max_bytes`` gets a shard of
    its own. Repeated rows each count. An empty table gives no rows; other columns are not read.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), size.alias("bytes"), _address(F.col(id_col)).alias("address")), "shard-rows")
    return assign_shards(rows, max_bytes).drop("address")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole ``docs`` to Parquet at ``path``, a new folder, with one subfolder for each shard."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = stored(docs.select(F.struct("*").alias("document"), size.alias("bytes"), _address(F.col(id_col)).alias("address")), "shard-rows")
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    placed = assign_shards(rows, max_bytes).select(F.concat(F.lit("b"), "shard").alias(name), "document.*")
    placed.repartition(name).write.partitionBy(name).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with its shard of at most 64 MiB of text."""
    return document_shards(read_table(spark, data_dir, "documents"))
