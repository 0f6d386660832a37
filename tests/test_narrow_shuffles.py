"""Joins of plays to songs move numbers and short keys in place of long texts, and give back every text."""

from collections import Counter

from pyspark.sql import functions as F

from encore.functions.ids import text_key
from encore.plans import star


def test_texts_come_back_after_a_shuffle(spark):
    # Made-up browsers: a common one, one of each row, none and an empty one.
    agent = F.when(F.col("id") % 3 == 0, "common").when(F.col("id") % 7 == 0, None).when(F.col("id") % 5 == 0, "").otherwise(F.concat(F.lit("rare "), "id"))
    rows = spark.range(3000).withColumns({"userAgent": agent, "location": F.lit(None).cast("string")})
    moved = []

    def shuffle(df):
        moved.extend(df.where("id % 3 = 0").select("userAgent").distinct().collect())
        return df.repartition(5, "id").withColumn("more", F.lit(1))

    result = star.with_short_texts(rows, shuffle)
    assert result.columns == [*rows.columns, "more"]
    assert Counter(map(tuple, result.drop("more").collect())) == Counter(map(tuple, rows.collect()))
    assert [r.userAgent for r in moved] == [None]
    assert star.with_short_texts(rows.limit(0), lambda df: df).count() == 0


def test_text_keys_tell_texts_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", "abc"), ("abc", ""), ("1:a", "b"), ("b", "1:a"), (None, "a"), ("a", None)], "a string, b string")
    keys = [r[0] for r in rows.select(text_key(F.col("a"), F.col("b"))).collect()]
    assert len(set(keys[:6])) == 6 and keys[6:] == [None, None] and {len(k) for k in keys[:6]} == {16}


def test_a_join_on_texts_compares_one_key_for_all_values(spark, capsys):
    zero, minus_zero, no_number = 0.0, -0.0, float("nan")
    left = spark.createDataFrame([(1, "S", zero), (2, "S", minus_zero), (3, "S", no_number), (4, "S", 1.5), (5, "S", None), (6, "T", 1.5)], "id int, song string, length double")
    right = spark.createDataFrame([("S", minus_zero, "zero"), ("S", no_number, "none"), ("S", 1.5, "long"), ("S", None, "unknown")], "title string, duration double, found string")
    joined = star.left_join_keys(left, right, [(F.col("song"), "title"), (F.col("length"), "duration")], ["found"])
    assert dict(joined.select("id", "found").collect()) == {1: "zero", 2: "zero", 3: "none", 4: "long", 5: None, 6: None}
    joined.explain("formatted")
    assert "Left keys [1]" in capsys.readouterr().out
