"""Type-2 history: laws of extend, apply and the integrity check."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardflow.operators import history as scd
from cardflow.operators.history import apply_batch, extend_history, integrity_problems
from cardflow.sources.schemas import PRICE_HISTORY_SCHEMA
from cardflow.plans import history as plans

COPY = ["card_id", "ingesta_id", "ingesta_ts", "es_mock", "cardmarket_price", "tcgplayer_price", "ebay_price",
        "amazon_price", "coolstuffinc_price", "best_sell_price", "price_margin_pct"]
PRICES = COPY[4:9]


def _obs(spark, rows):
    # made-up staged price observations: (card, envelope id, run time, Cardmarket price)
    full = [(cid, iid, ts, False, p, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0) for cid, iid, ts, p in rows]
    schema = ("card_id long, ingesta_id string, ingesta_ts timestamp_ntz, es_mock boolean, cardmarket_price double, "
              "tcgplayer_price double, ebay_price double, amazon_price double, coolstuffinc_price double, "
              "best_sell_price double, price_margin_pct double")
    return spark.createDataFrame(full, schema)


def _day(d):
    return datetime(2025, 1, d, 6, 0)


def _versions(df):
    rows = [(r.card_id, r.cardmarket_price, r.valid_from, r.valid_to) for r in df.collect()]
    return sorted(rows, key=lambda r: (r[0], r[2], r[3] is None, r[3] or r[2]))


def test_price_path_gives_four_versions_one_open(spark):
    # prices 1, 1, 2, NULL, 1 over five runs; card 2 is missing from the last run
    obs = _obs(spark, [(1, "a", _day(1), 1.0), (1, "b", _day(2), 1.0), (1, "c", _day(3), 2.0),
                       (1, "d", _day(4), None), (1, "e", _day(5), 1.0), (2, "a", _day(1), 3.0),
                       (2, "x", _day(1), 3.0)])
    out = plans.price_history_backfill(obs)
    assert _versions(out) == [
        (1, 1.0, _day(1), _day(3)), (1, 2.0, _day(3), _day(4)), (1, None, _day(4), _day(5)),
        (1, 1.0, _day(5), None), (2, 3.0, _day(1), None),
    ]


def test_extend_equals_applying_runs_one_at_a_time(spark):
    rows = [(c, f"id{d}", _day(d), float((c * d) % 3)) for c in range(1, 6) for d in range(1, 8) if (c + d) % 4]
    obs = _obs(spark, rows)
    empty = spark.createDataFrame([], PRICE_HISTORY_SCHEMA)
    one_pass = extend_history(empty, obs, "card_id", PRICES, COPY)
    folded = empty
    for d in range(1, 8):
        run = obs.where(F.col("ingesta_ts") == F.lit(_day(d)))
        folded = spark.createDataFrame(extend_history(folded, run, "card_id", PRICES, COPY).collect(),
                                       PRICE_HISTORY_SCHEMA)
    assert _versions(one_pass) == _versions(folded)


def test_apply_batch_twice_changes_nothing(spark):
    hist = plans.price_history_backfill(_obs(spark, [(1, "a", _day(1), 1.0), (2, "a", _day(1), 2.0)]))
    batch = _obs(spark, [(1, "b", _day(2), 5.0), (3, "b", _day(2), 1.0), (2, "b", _day(2), 2.0)])
    at = datetime(2025, 2, 1)
    once = spark.createDataFrame(apply_batch(hist, batch, "card_id", PRICES, COPY, at).collect(), hist.schema)
    twice = apply_batch(once, batch, "card_id", PRICES, COPY, at)
    assert _versions(once) == _versions(twice) == [
        (1, 1.0, _day(1), at), (1, 5.0, at, None), (2, 2.0, _day(1), None), (3, 1.0, at, None),
    ]


def test_integrity_problems_found(spark):
    t = [datetime(2025, 1, d) for d in range(1, 10)]
    rows = [
        (1, "s1", t[0], t[2]), (1, "s2", t[2], None),            # clean
        (2, "s1", t[0], t[3]), (2, "s2", t[2], None),            # overlap
        (3, "s1", t[0], None), (3, "s2", t[1], None),            # several open (and overlap)
        (4, "s1", t[3], t[3]), (4, "s2", t[3], None),            # empty interval
        (5, "s1", t[0], t[1]), (5, "s1", t[0], t[1]),            # repeated row counts once
        (6, "s1", t[0], t[8]), (6, "s2", t[1], t[2]), (6, "s3", t[4], t[5]),  # long version covers others
    ]
    df = spark.createDataFrame(rows, "card_id long, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in integrity_problems(df, "card_id").collect())
    assert got == [(2, "overlap"), (3, "overlap"), (3, "several_open"), (4, "empty_interval"), (6, "overlap")]


def test_change_at_the_start_of_the_open_version_is_rejected(spark):
    at = datetime(2025, 1, 2)
    versions = spark.createDataFrame([(1, 5, "a", at, at, None)], "k long, v long, scd_id string, updated_at timestamp_ntz, "
                                     "valid_from timestamp_ntz, valid_to timestamp_ntz")
    batch = lambda v: spark.createDataFrame([(1, v, "x")], "k long, v long, ingesta_id string")
    apply = lambda v, when: scd.apply_batch(versions, batch(v), "k", ["v"], ["k", "v"], when).collect()
    assert len(apply(5, at)) == 1  # the same values again are no change
    assert len(apply(6, datetime(2025, 1, 3))) == 2
    with pytest.raises(Exception, match="change at or before the start"):
        apply(6, at)


def test_damaged_history_keeps_its_current_version_and_can_be_repaired(spark):
    """Two open versions, one that ends before it starts, and two with the same start."""
    d = lambda n: datetime(2025, 1, n)
    rows = [(1, "a", d(1), None), (1, "b", d(3), None), (2, "c", d(5), d(4)), (3, "d", d(1), d(2)), (3, "e", d(1), d(9)), (4, "f", d(1), d(2))]
    damaged = spark.createDataFrame(rows, "k long, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert {r.scd_id for r in scd.current_versions(damaged, "k").collect()} == {"b"}
    repaired = scd.repaired_ends(damaged, "k")
    assert {r.scd_id: r.valid_to for r in repaired.collect()} == {"a": d(3), "b": None, "c": None, "e": d(9), "f": d(2)}
    fixed = repaired.drop("old_valid_to")
    assert scd.integrity_problems(fixed, "k").isEmpty()
    again = scd.repaired_ends(fixed, "k").drop("old_valid_to")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, fixed.collect()))
