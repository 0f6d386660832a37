"""Folder readers, load rules and parser rules on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.operators.loads import Warehouse
from encore.plans import staging, star_queries
from encore.sources import files
from encore.session import run_namespace
from tests.compare import data_dir


def test_lines_are_numbered_in_nested_folders_and_blocks(spark, tmp_path):
    big = [f"line {i} " + "x" * 50 for i in range(3000)]
    for name, body in {"a/b/one.csv": "head\r\nx\n\ny", "a/empty.csv": "", "big.csv": "\n".join(big) + "\n", "a/no.txt": "z"}.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = files.read_lines(spark, str(tmp_path), "*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found: dict[str, dict[int, str]] = {}
    for r in rows:
        found.setdefault(r.file_path.rsplit("/", 1)[1], {})[r.line_no] = r.line
    assert found == {"one.csv": {1: "head\r", 2: "x", 3: "", 4: "y"}, "big.csv": dict(enumerate(big, 1))}
    assert sorted(r.body for r in files.read_files(spark, str(tmp_path / "a")).collect()) == ["head\r\nx\n\ny", "z"]


def test_loads_keep_their_promises(spark, tmp_path):
    wh = Warehouse(spark, run_namespace("rules"), str(tmp_path / "wh")).create()
    rows = spark.createDataFrame([(None, "a"), (1, "b")], "id int, name string")
    for _ in range(3):
        wh.insert_if_absent(rows, "kept", ["id"], ["name"], ["id", "name"])
        wh.replace(rows, "swapped")
    assert wh.table("kept").count() == 2
    assert len(list((tmp_path / "wh" / "swapped").glob("snapshot-*"))) == 2
    with pytest.raises(ValueError, match="columns differ"):
        wh.replace(rows.withColumnRenamed("name", "title"), "swapped")
    assert wh.table("swapped").where("name is not null").count() == 2


def test_range_storage_splits_one_hot_key(spark, tmp_path):
    wh = Warehouse(spark, run_namespace("hot"), str(tmp_path / "wh")).create()
    rows = spark.range(20000).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("user"), F.col("id").alias("item"))
    wh.write_keyed(rows, "plays", ["user"], ["item"], 8, split_keys=True)
    assert wh.table("plays").where("user = 1").select(F.input_file_name()).distinct().count() >= 3


def test_scans_read_what_they_need(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    folder = data_dir("sf0.001")
    for query in (star_queries.lookup_first_match, star_queries.dim_time_from_fact):
        read = plan(query(spark, folder))
        assert "userAgent" not in read and "location" not in read.replace("Location", "")
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    dated = plan(staging.dated_lines(lines, staging.DATED_LOG_TEMPLATE, ["2018-12-24"]))
    assert "GreaterThanOrEqual(file_path,landing/log_data/2018/12/2018-12-24-events-)" in dated
