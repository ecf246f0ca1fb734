from datetime import datetime

from pyspark.sql import functions as F

from eventflow.operators import enrich, interval_join


def test_interval_join_bounds(spark):
    imps = spark.createDataFrame(
        [("ad1", "2024-01-01 10:00:00"), ("ad1", "2024-01-01 10:30:00"), (None, "2024-01-01 10:00:00"),
         ("ad2", None)], "ad string, it string").withColumn("it", F.to_timestamp("it"))
    clicks = spark.createDataFrame(
        [("ad1", "2024-01-01 10:00:00"),  # at 0 s: pairs with the first
         ("ad1", "2024-01-01 11:00:00"),  # at exactly 1 h of the first, 30 min of the second
         ("ad1", "2024-01-01 11:00:01"),  # 1 h + 1 s after the first
         ("ad1", "2024-01-01 09:59:59"),  # one second before
         (None, "2024-01-01 10:00:00"), ("ad2", "2024-01-01 10:00:00")],
        "cad string, ct string").withColumn("ct", F.to_timestamp("ct"))
    got = sorted(tuple(r) for r in interval_join(imps, clicks, "ad", "cad", "it", "ct").collect())

    def t(h, m, s=0):
        return datetime(2024, 1, 1, h, m, s)

    assert got == sorted([
        ("ad1", t(10, 0), "ad1", t(10, 0)),
        ("ad1", t(10, 0), "ad1", t(11, 0)),
        ("ad1", t(10, 30), "ad1", t(11, 0)),
        ("ad1", t(10, 30), "ad1", t(11, 0, 1)),
    ])


def test_enrich_inner_and_left(spark):
    events = spark.createDataFrame([("u1", "e1"), ("u2", "e2"), (None, "e3"), ("U1", "e4")], "id string, ev string")
    users = spark.createDataFrame([("u1", "A", "X"), ("u1", "A", "Y"), ("u3", "C", "Z"), (None, "N", "W")],
                                  "id string, name string, location string")
    inner = sorted(tuple(r) for r in enrich(events, users, "id", "inner").collect())
    assert inner == [("u1", "e1", "A", "X"), ("u1", "e1", "A", "Y")]
    left = sorted((tuple(r) for r in enrich(events, users, "id", "left_outer").collect()), key=str)
    assert len(left) == 5
    assert ("u2", "e2", None, None) in left and (None, "e3", None, None) in left and ("U1", "e4", None, None) in left
    assert enrich(events, users, "id", "left_outer").columns == ["id", "ev", "name", "location"]


def test_enrich_renamed_key(spark):
    clicks = spark.createDataFrame([("u1",)], "userId string")
    users = spark.createDataFrame([("u1", "A")], "id string, name string")
    assert [tuple(r) for r in enrich(clicks, users, ("userId", "id"), "left_outer").collect()] == [("u1", "A")]
