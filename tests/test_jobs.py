"""End-to-end jobs: equivalences between one-pass and step-by-step runs, reruns, restarts."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from encore.operators.loads import Warehouse
from encore.operators.quality import DataQualityError
from encore.plans import quality, staging
from encore.sources import tables
from tests import compare


def _wh(spark, name):
    return Warehouse(spark, f"{name}_{next(tempfile._get_candidate_names())}", tempfile.mkdtemp(prefix="wh-")).create()


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _run(fn):
    try:
        fn()
    except DataQualityError:
        pass


def _landing(tmp, day, records):
    folder = os.path.join(tmp, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{day}-events.json"), "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def _play(session, item, ts, user, level, song="S", artist="A", length=100.0):
    # Made-up log records for the test.
    return {"artist": artist, "auth": "Logged In", "firstName": "F", "gender": "F", "itemInSession": item,
            "lastName": "L", "length": length, "level": level, "location": "X, Y", "method": "PUT",
            "page": "NextSong", "registration": 1.0, "sessionId": session, "song": song, "status": 200,
            "ts": ts, "userAgent": "ua", "userId": user}


def test_stage_dated_rerun_same_rows(spark):
    data = compare.data_dir("sf0.01")
    a = _rows(staging.stage_dated(spark, data))
    b = _rows(staging.stage_dated(spark, data))
    assert a == b and len(a) > 0


def _song(song_id, title, duration=100.0):
    # Made-up catalog record for the test.
    return json.dumps({"num_songs": 1, "artist_id": "AR1", "artist_name": "A", "artist_location": "", "song_id": song_id,
                       "title": title, "duration": duration, "year": 2000})


def test_quality_report_and_dropped_tables(spark):
    data = compare.data_dir("odd")
    log = tables.play_log(spark, data).toPandas()
    missing = sum(not (isinstance(u, str) and u.isascii() and u.isdigit()) for u in log[log.page == "NextSong"].userId)
    report = {r.check_name: (r.expected, r.actual, r.passed) for r in quality.star_quality_report(spark, data).collect()}
    zero = ["fact_rows_minus_plays", "users_repeated", "songs_repeated", "artists_repeated"]
    assert report["fact_user_null"] == (0, missing, missing == 0)
    assert all(report[name] == (0, 0, True) for name in zero) and len(report) == 6
    for query in (quality.drop_tables, quality.reset_namespace):
        rows = query(spark, data).collect()
        assert sorted(r.table_name for r in rows) == sorted(quality.STAR_TABLES)
        assert all(r.rows_before > 0 and not r.exists_after for r in rows)
    spark.catalog.setCurrentDatabase("default")
