"""Reports over time on small made-up histories, and the backtest against whole builds."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators.aggregates import exact_median
from cardflow.operators.joins import as_of_join
from cardflow.plans import history, market_reports
from cardflow.plans.pipeline import Pipeline
from cardflow.sources import landing


def day(d, month=1):
    return datetime(2025, month, d)


def test_as_of_join_takes_the_period_in_force(spark):
    periods = spark.createDataFrame([(1, day(3), "a"), (1, day(5), "b"), (2, day(4), "c")], "k int, start timestamp_ntz, v string")
    rows = spark.createDataFrame([(1, day(d)) for d in (1, 3, 4, 5, 20)] + [(2, day(3)), (3, day(9))], "k int, t timestamp_ntz")
    found = as_of_join(rows, periods, "k", "t", "start", "p").collect()
    got = {(r.k, r.t.day): r.p and r.p.v for r in found}
    assert got == {(1, 1): None, (1, 3): "a", (1, 4): "a", (1, 5): "b", (1, 20): "b", (2, 3): None, (3, 9): None}
    plan = as_of_join(rows, periods, "k", "t", "start", "p")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_exact_median_of_odd_even_and_missing_values(spark):
    rows = [("a", v) for v in (5.0, 1.0, 3.0, None)] + [("b", v) for v in (1.0, 2.0, 2.0, 9.0)] + [("c", None), ("d", 4.0)]
    found = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()
    assert {r.k: r.m for r in found} == {"a": 3.0, "b": 2.0, "d": 4.0}


def test_months_are_cut_at_their_borders(spark):
    schema = "card_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, cardmarket_price double"
    rows = [(1, day(16), day(11, 2), 2.0), (1, day(11, 2), day(1, 3), 4.0), (1, day(1, 3), None, 0.0), (2, day(9, 4), None, 1.1)]
    found = market_reports.monthly_price_evolution(spark.createDataFrame(rows, schema), day(1, 4)).collect()
    got = {(r.card_id, r.month): tuple(r)[2:] for r in found}
    assert got == {
        (1, date(2025, 1, 1)): (2.0, 2.0, 2.0, 2.0, 2.0, 1),
        (1, date(2025, 2, 1)): (2.0, 4.0, 2.0, 4.0, pytest.approx((10 * 2 + 18 * 4) / 28), 1),
        (1, date(2025, 3, 1)): (None, None, None, None, None, 1),
    }


def test_ban_changes_ignore_spelling_and_other_lists(spark):
    bans = spark.createDataFrame(
        [(1, day(1), "a", None), (1, day(3), "b", "Limited"), (1, day(5), "c", " LIMITED "), (1, day(7), "d", "forbidden"), (2, day(1), "e", "Limited")],
        "card_id long, valid_from timestamp_ntz, scd_id string, ban_tcg string")
    cards = spark.createDataFrame(
        [(1, day(2), "x", 10, 1.0), (1, day(3), "x", 20, None), (1, day(6), "x", 40, 3.0), (1, day(6), "w", 999, 9.0)],
        "card_id long, ingesta_ts timestamp_ntz, ingesta_id string, viewsweek long, cardmarket_price double")
    found = sorted(tuple(r)[1:] for r in market_reports.ban_change_impact(bans, cards).collect())
    assert found == [(day(3), "Unlimited", "Limited", 10.0, 30.0, 1.0, 3.0), (day(7), "Limited", "Forbidden", 30.0, None, 3.0, None)]


def test_printings_without_a_code_have_one_history(spark):
    """Three runs; the price changes once, goes missing, and a repeated row changes nothing."""
    schema = "card_id long, ingesta_id string, ingesta_ts timestamp_ntz, set_name string, set_code string, set_rarity string, set_price double"
    rows = [(1, "a", day(1), "S", None, "Rare", 2.0), (1, "b", day(2), "T", None, "Rare", 2.0), (1, "c", day(3), "T", None, "Rare", 3.0),
            (1, "c", day(3), "T", None, "Rare", 1.0), (1, "d", day(4), "T", None, "Rare", None), (1, "d", day(4), "T", "X", "Rare", 2.0)]
    found = history.set_price_history(spark.createDataFrame([*rows, rows[0]], schema))
    got = sorted((r.set_code or "", r.valid_from.day, r.valid_to and r.valid_to.day, r.set_price, r.set_name) for r in found.collect())
    assert got == [("", 1, 3, 2.0, "S"), ("", 3, 4, 3.0, "T"), ("", 4, None, None, "T"), ("X", 4, None, 2.0, "T")]
    assert found.select("scd_id").distinct().count() == 4


def test_collections_are_valued_at_current_and_first_prices(spark):
    sets = spark.createDataFrame([(1, 7, None, "Rare"), (2, 7, None, "Rare"), (3, 8, "X", "Rare")], "set_sk long, card_id long, set_code string, set_rarity string")
    prices = spark.createDataFrame(
        [(7, None, "Rare", "S", 2.0, day(1), day(2)), (7, None, "Rare", "S", 5.0, day(2), None), (8, "X", "Rare", "S", None, day(1), None)],
        "card_id long, set_code string, set_rarity string, set_name string, set_price double, valid_from timestamp_ntz, valid_to timestamp_ntz")
    orders = spark.createDataFrame([(1, 50), (2, 50), (3, None)], "o_orderkey long, o_custkey long")
    items = spark.createDataFrame([(1, 0, 2.0), (2, 1, 1.0), (2, -1, 4.0), (2, 3, float("nan")), (3, 0, 9.0), (1, None, 1.0), (1, 2, -1.0)],
                                  "l_orderkey long, l_partkey long, l_quantity double")
    held = market_reports.holdings(orders, items, sets)
    rows = market_reports.collection_valuation(held, sets, prices).collect()
    # a repriced printing has two rows in the dimension but is one printing
    assert [tuple(r) for r in rows] == [(50, "S", "Rare", 2, 7.0, 4.0, 15.0, 6.0)]


@pytest.mark.parametrize("broadcast", [0, 100])
def test_collections_are_summed_by_number_and_named_at_the_end(spark, monkeypatch, broadcast):
    """Names and rarities may be missing; no printing is repeated and no text is sent with a holding."""
    monkeypatch.setattr(market_reports, "BROADCAST_GROUPS", broadcast)
    sets = spark.createDataFrame([(1, 7, "A", None), (2, 7, "A", None), (3, 8, "B", None), (4, 9, "C", "Rare")],
                                 "set_sk long, card_id long, set_code string, set_rarity string")
    prices = spark.createDataFrame([(7, "A", None, None, 2.0, day(1), None), (8, "B", None, None, 3.0, day(1), None), (9, "C", "Rare", "S", 5.0, day(1), None)],
                                   "card_id long, set_code string, set_rarity string, set_name string, set_price double, valid_from timestamp_ntz, valid_to timestamp_ntz")
    held = spark.createDataFrame([(50, 1, 1.0), (50, 2, 1.0), (50, 3, 1.0), (50, 4, 2.0), (60, 3, 1.0)], "collector_id long, set_sk long, copies double")
    found = market_reports.collection_valuation(held, sets, prices)
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (50, "S", "Rare", 1, 2.0, 0.0, 10.0, 10.0), (50, None, None, 2, 3.0, 0.0, 7.0, 7.0), (60, None, None, 1, 1.0, 0.0, 3.0, 3.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(collector_id" in line and "set_name" in line]


def test_backtest_equals_rankings_built_from_the_log_of_that_day(spark, data_dir):
    source = f"{data_dir}/odd"
    found = {(r.as_of, r.iva_semaforo): r for r in jobs.arbitrage_backtest(spark, source).collect()}
    assert {d for d, _ in found} == {date(2025, m, 1) for m in range(2, 7)}
    log, *histories = (landing.read_table(spark, source, t) for t in (landing.ENVELOPES, landing.PRICE_VERSIONS, landing.BAN_VERSIONS))
    then, later = (
        {r.card_id: r for r in Pipeline(spark, log.where(F.col("ingesta_ts") < at), *histories, as_of=at).fact_arbitrage.collect()}
        for at in (datetime(2025, 4, 1), datetime(2025, 5, 1))
    )
    for band in {r.iva_semaforo for r in then.values()}:
        cards = [r for r in then.values() if r.iva_semaforo == band]
        margins = [((r.best_sell_price - r.cardmarket_price) / r.cardmarket_price,
                    (later[r.card_id].best_sell_price - r.cardmarket_price) / r.cardmarket_price) for r in cards if r.cardmarket_price]
        got = found[date(2025, 4, 1), band]
        assert (got.cards, got.profitable_cards) == (len(cards), sum(m > 0 for _, m in margins))
        assert got.expected_margin == pytest.approx(sum(m for m, _ in margins) / len(margins))
        assert got.realised_margin == pytest.approx(sum(m for _, m in margins) / len(margins))
