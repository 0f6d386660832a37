"""First and last rows of a key are found without holding all rows that a task reads."""

import itertools

from pyspark.sql import functions as F

from encore.operators.ordering import ends_per_key, first_and_last_per_key
from encore.plans import star, star_queries
from tests import compare


def test_users_are_found_without_sorting_their_plays(spark):
    assert compare.first_step(star_queries.dim_users_latest(spark, compare.data_dir("sf0.001"))) == "HashAggregate"


def test_ends_keep_the_first_and_last_values(spark):
    """All rows of small numbers, texts and NULLs, so that many rows share the start of the order."""
    places = itertools.product([None, 1, 2], [None, "a", "b"], [None, 3, 4])
    rows = [(i % 4 or None, n, t, m, f"v{i * 7 % 3}", None if i % 5 == 0 else f"w{i * 5 % 4}") for i, (n, t, m) in enumerate(places)]
    df = spark.createDataFrame(rows + rows[:9], "k int, n long, t string, m int, v string, w string")
    for order in (["n", "t", "m", "v2", "w2"], ["t", "n", "m", "v2", "w2"]):
        for part in (df, df.where("m = 3"), df.where("n is not null and t = 'a'")):
            part = part.withColumns({"v2": F.col("v"), "w2": F.col("w")})
            result = lambda d: sorted(map(str, first_and_last_per_key(d, ["k"], order, ["v"], ["w"]).collect()))
            assert result(ends_per_key(part, ["k"], order, ["v", "w"])) == result(part)


def test_user_with_two_levels_at_one_time(spark):
    log = spark.createDataFrame(
        [("7", "Ann", "free", 5, 1, 0), ("7", "Anna", "paid", 5, 1, 1), ("7", "Anne", "free", 5, 2, 0), ("x", "Bo", "free", 1, 1, 1)],
        "userId string, firstName string, level string, ts long, sessionId int, itemInSession int",
    ).withColumns({"lastName": F.lit("Lee"), "gender": F.lit("F")})
    users = star.users_latest(log, ["ts", "sessionId", "itemInSession"]).collect()
    assert [tuple(u) for u in users] == [(7, "Ann", "Lee", "F", "free")]
