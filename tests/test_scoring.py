"""Arbitrage and popularity arithmetic on a hand-worked five-card example, and
the boundary cases of each factor."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardflow.functions import pricing
from cardflow.plans import dimensions, facts, staging

# Five cards made up for the test: buy, TCGPlayer, eBay, Amazon prices, TCG status, weekly views, votes.
CARDS = [
    (1, "A", 2.00, 3.00, 8.00, 4.00, None, 1000, 90, 10),
    (2, "B", 0.05, 0.10, 0.06, 0.07, None, 4000, 300, 100),
    (3, "C", 4.00, 6.00, 5.00, 10.00, "Limited", 2000, 7, 1),
    (4, "D", 10.00, 8.00, 9.00, 7.00, None, 200, 1, 3),
    (5, "E", 1.00, 1.20, 1.50, 1.40, "Forbidden", 2800, 2, 1),
]
# margin, demand, price penalty, ban penalty, score, band, rank, venue, vote ratio, trend, popularity rank
EXPECTED = {
    1: (3.0, 0.25, 1.0, 1.0, 0.75, "Alta", 1, "eBay", 0.9, "ESTABLE", 4),
    2: (1.0, 1.0, 0.5, 1.0, 0.5, "Media", 2, "TCGPlayer", 0.75, "SUBIENDO", 1),
    3: (1.5, 0.5, 1.0, 0.4, 0.3, "Media", 3, "Amazon", 0.875, "ESTABLE", 3),
    4: (-0.1, 0.05, 1.0, 1.0, -0.005, "Baja", 5, "eBay", 0.25, "BAJANDO", 5),
    5: (0.5, 0.7, 1.0, 0.0, 0.0, "Baja", 4, "eBay", 0.6667, "SUBIENDO", 2),
}
TS = datetime(2025, 6, 1, 6, 0)


@pytest.fixture(scope="module")
def flat_cards(spark):
    rows = [
        (cid, f"env-{cid}", TS, False, name, "Effect Monster", buy, tcg, ebay, amz, 0.5, ban, views, up, down)
        for cid, name, buy, tcg, ebay, amz, ban, views, up, down in CARDS
    ]
    schema = ("card_id long, ingesta_id string, ingesta_ts timestamp_ntz, es_mock boolean, card_name string, "
              "card_type string, cardmarket_price double, tcgplayer_price double, ebay_price double, "
              "amazon_price double, coolstuffinc_price double, ban_tcg string, viewsweek long, upvotes long, "
              "downvotes long")
    df = spark.createDataFrame(rows, schema)
    nulls = {c: F.lit(None).cast(t) for c, t in [
        ("race", "string"), ("attribute", "string"), ("archetype", "string"), ("atk", "long"), ("def", "long"),
        ("level", "long"), ("views", "long"), ("tcg_date", "date"), ("ocg_date", "date"), ("has_effect", "long"),
        ("ban_ocg", "string"), ("ban_goat", "string")]}
    return df.withColumns(nulls)


def test_worked_example(spark, flat_cards):
    prices = staging.stage_card_prices(flat_cards)
    bans = staging.stage_card_banlists(flat_cards)
    cards = staging.stage_cards(flat_cards)
    current_prices = prices.withColumn("valid_from", F.col("ingesta_ts"))
    current_bans = bans.withColumn("valid_from", F.col("ingesta_ts"))
    empty = spark.createDataFrame([], "card_id long, set_code string, ingesta_ts timestamp_ntz, ingesta_id string")
    images = spark.createDataFrame([], "card_id long, image_id long, is_main_artwork boolean, "
                                       "ingesta_ts timestamp_ntz, ingesta_id string, image_url string")
    dim_cards = dimensions.dim_cards(cards, empty, images)
    dim_arch = dimensions.dim_archetypes(cards, bans)
    calendar = dimensions.dim_date(spark, date(2025, 1, 1), date(2025, 12, 31))
    arb = {r.card_id: r for r in facts.fact_arbitrage(
        current_prices, current_bans, cards, dim_cards, calendar, date(2025, 7, 1)).collect()}
    pop = {r.card_id: r for r in facts.fact_popularity(
        cards, current_bans, dim_cards, dim_arch, calendar, date(2025, 7, 1)).collect()}
    for cid, (margin, demand, pp, bp, score, band, rank, venue, ratio, trend, prank) in EXPECTED.items():
        a, p = arb[cid], pop[cid]
        assert (a.price_margin_pct, a.factor_demanda, a.penalizacion_precio, a.ban_penalty_tcg) == (margin, demand, pp, bp)
        assert (a.iva_score, a.iva_semaforo, a.arbitrage_sk, a.plataforma_optima) == (score, band, rank, venue)
        assert (p.ratio_positivo, p.tendencia_views, p.popularity_sk) == (ratio, trend, prank)
        assert a.fecha_sk == p.fecha_sk == 20250701


@pytest.mark.parametrize("buy,best,margin", [
    (None, 5.0, None), (0.0, 5.0, None), (2.0, 0.0, -1.0), (4.0, 5.0, 0.25), (3.0, 1.0, -0.6667),
])
def test_margin_cases(spark, buy, best, margin):
    df = spark.createDataFrame([(buy, best)], "b double, s double")
    assert df.select(pricing.price_margin("b", "s")).first()[0] == margin


@pytest.mark.parametrize("buy,penalty", [(None, 0.5), (0.0, 0.5), (0.10, 0.5), (0.11, 1.0)])
def test_low_price_penalty(spark, buy, penalty):
    df = spark.createDataFrame([(buy,)], "b double")
    assert df.select(pricing.low_price_penalty("b")).first()[0] == penalty


@pytest.mark.parametrize("score,band", [(0.3, "Media"), (0.7, "Media"), (0.7001, "Alta"), (0.2999, "Baja"),
                                        (-2.0, "Baja"), (None, "Baja")])
def test_score_band(spark, score, band):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(pricing.score_band("s")).first()[0] == band


@pytest.mark.parametrize("status,penalty", [("Forbidden", 0.0), ("forbidden", 0.0), ("FORBIDDEN", 0.0),
                                            ("Limited", 0.4), ("Limited ", 1.0), ("Semi-Limited", 0.7),
                                            (None, 1.0), ("Unlimited", 1.0)])
def test_status_penalty(spark, status, penalty):
    df = spark.createDataFrame([(status,)], "s string")
    assert df.select(pricing.status_penalty("s")).first()[0] == penalty


@pytest.mark.parametrize("up,down,ratio", [(0, 0, None), (5, None, None), (None, 3, None), (3, 1, 0.75)])
def test_vote_ratio(spark, up, down, ratio):
    df = spark.createDataFrame([(up, down)], "u long, d long")
    assert df.select(pricing.vote_ratio("u", "d")).first()[0] == ratio


def test_best_venue_without_sell_prices_is_ebay(spark):
    df = spark.createDataFrame([(None, None, None)], "ebay_price double, tcgplayer_price double, amazon_price double")
    best = pricing.best_price(["ebay_price", "tcgplayer_price", "amazon_price"])
    row = df.select("*", best.alias("b")).select("b", pricing.best_venue("b").alias("v")).first()
    assert (row.b, row.v) == (0.0, "eBay")
