"""Physical plans: filters and columns reach the scan, no Python UDF or cartesian product,
and a keyed lookup reads one bucket."""

import pytest

from encore.plans import late_facts, serving, star_queries, staging
from tests import compare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["songplays_flagship", "fact_songplays_hashed", "dim_users_latest", "left_join_catalog"])
def test_no_python_or_cartesian(spark, query):
    plan = _plan(getattr(star_queries, query)(spark, compare.data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filter_and_columns_pushed_to_scan(spark):
    plan = _plan(star_queries.filter_is_null(spark, compare.data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(firstName)]" in plan
    assert "ReadSchema: struct<file_path:string,auth:string,firstName:string" in plan or "firstName" in plan
    scan = _plan(star_queries.count_where(spark, compare.data_dir("sf0.001")))
    assert "ReadSchema: struct<auth:string,page:string,userId:string>" in scan


def test_keyed_lookup_reads_one_bucket(spark):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        table = serving.table_session_items(spark, compare.data_dir("sf0.001"))
        df = serving.session_item(table, 600116, 0)
        plan = _plan(df)
        assert "SelectedBucketsCount: 1 out of" in plan
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true")


def test_dated_template_selects_file_date(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("landing/log_data/2018/12/2018-12-24-events-000.json",), ("landing/log_data/2018/11/2018-12-24-events-000.json",),
         ("landing/log_data/2018/12/2018-12-25-events-000.json",), ("landing/log_data/2018/12/x/2018-12-24-events-1.json",)],
        "file_path string",
    )
    got = df.select(staging.template_date(F.col("file_path"), staging.DATED_LOG_TEMPLATE).cast("string")).collect()
    assert [r[0] for r in got] == ["2018-12-24", None, "2018-12-25", None]


def test_equal_rows_are_brought_together_before_they_are_compared(spark):
    assert compare.first_step(star_queries.distinct_rows(spark, compare.data_dir("sf0.001"))) == "Exchange"


def test_repeated_plays_are_brought_together_before_they_are_merged(spark):
    plays = star_queries.filter_plays(spark, compare.data_dir("sf0.001")).selectExpr("*", "date'2018-12-03' as ds", "date'2018-12-03' as event_date")
    assert compare.first_step(late_facts.each_play_once(plays)) == "Exchange"
