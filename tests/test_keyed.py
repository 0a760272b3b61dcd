"""Keyed operators against their plain single-window equivalents."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.operators.aggregates import most_frequent
from cardflow.operators.keyed import day_bucket, latest_per_key, neighbour_in_key, newest_rows, number_rows


def test_number_rows_is_gapless_in_order(spark):
    rnd = random.Random(3)
    # a hot score value shared by a third of the rows, nulls and negative scores
    rows = [(i, rnd.choice([0.0, 0.0, 0.0, None, -1.5, rnd.random() * 10])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "card_id long, score double").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("card_id").asc()]
    got = {r.card_id: r.rank for r in number_rows(df, order, "rank").collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == {cid: i + 1 for i, (cid, _) in enumerate(expected)}


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, [F.col("k").asc()], "n").count() == 0


def test_newest_rows_keep_ties_and_null_keys(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (None, 2, "c"), (None, None, "d"), (2, None, "e")]
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(3)
    newest = newest_rows(df, ["k"], ["t"])
    assert {tuple(r) for r in newest.collect()} == {(1, 5, "a"), (1, 5, "b"), (None, 2, "c"), (2, None, "e")}
    found, expected = (latest_per_key(d, ["k"], ["t"]).collect() for d in (newest, df))
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_neighbour_matches_plain_lag_and_lead(spark):
    rnd = random.Random(5)
    base = datetime(2025, 1, 1)
    rows = []
    for key in [1, 2, 3]:
        # key 1 is hot: many rows over many days, several per day
        n = 300 if key == 1 else 12
        times = sorted({base + timedelta(minutes=rnd.randrange(0, 60 * 24 * 20)) for _ in range(n)})
        rows += [(key, t, rnd.randrange(5)) for t in times]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v long")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    got = neighbour_in_key(df, ["k"], ["t"], "v", "p", day_bucket("t"))
    got = neighbour_in_key(got, ["k"], ["t"], "v", "n", day_bucket("t"), direction="next")
    assert sorted(got.select("k", "t", "p", "n").collect()) == sorted(expected.collect())


def test_latest_per_key_picks_greatest_order_then_columns(spark):
    rows = [
        (1, datetime(2025, 1, 2), "a", "x"),
        (1, datetime(2025, 1, 2), "b", "y"),
        (1, datetime(2025, 1, 1), "z", "z"),
        (2, None, "a", "q"),
        (None, datetime(2025, 1, 1), "a", "n"),
    ]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, id string, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts", "id"]).collect()}
    assert got == {1: "y", 2: "q", None: "n"}


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    rows = [("A", "WIND"), ("A", "DARK"), ("A", "WIND"), ("A", "DARK"), ("A", None), ("A", None), ("A", None),
            ("B", None), ("C", "b"), ("C", "B")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.m for r in most_frequent(df, ["g"], "v", "m").collect()}
    assert got == {"A": "DARK", "C": "B"}
