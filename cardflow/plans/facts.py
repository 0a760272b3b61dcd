"""Gold facts: price evolution, arbitrage viability and popularity, plus their
dashboard rollups.

Global statistics (the demand maximum, the all-time weekly-views mean) enter as
scalar subqueries: one aggregated row, never a cross join.  Dimension keys come
from one-row-per-key tables, so every join keeps the fact's grain; the calendar
is broadcast because its size is fixed by its date range.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import pricing
from cardflow.operators.joins import left_enrich, lookup_key
from cardflow.operators.keyed import day_bucket, latest_per_key, neighbour_in_key, number_rows
from cardflow.plans.dimensions import LATEST_ORDER
from cardflow.sources.schemas import PRICE_COLUMNS


def _day(as_of: date | datetime) -> date:
    return as_of.date() if isinstance(as_of, datetime) else as_of


def lookup_date_key(df: DataFrame, calendar: DataFrame, day: F.Column, out: str = "fecha_sk") -> DataFrame:
    """Adds the calendar key of ``day``; null when the day lies outside the calendar."""
    cal = calendar.select(F.col("fecha_date").alias("_day"), F.col("fecha_sk").alias(out))
    return df.withColumn("_lookup_day", day).join(
        F.broadcast(cal), F.col("_lookup_day") == F.col("_day"), "left"
    ).drop("_lookup_day", "_day")


def _run_date_key(calendar: DataFrame, as_of: date | datetime) -> F.Column:
    """The calendar key of the processing date, one value for all rows."""
    return calendar.where(F.col("fecha_date") == F.lit(_day(as_of))).agg(F.max("fecha_sk")).scalar()


def fact_price_history(price_history: DataFrame, dim_cards: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every price version with its card key, start-date key and current flag,
    keyed in (card_id, valid_from) order."""
    rows = lookup_date_key(
        lookup_key(price_history, dim_cards, {"card_id": "card_id"}, "card_sk"), dim_date, F.to_date("valid_from")
    ).select(
        "card_sk", "fecha_sk", "card_id", *PRICE_COLUMNS, "best_sell_price", "price_margin_pct",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )
    order = [F.col("card_id").asc_nulls_last(), F.col("valid_from").asc_nulls_last(),
             F.col("valid_to").asc_nulls_last()]
    return number_rows(rows, order, "price_history_sk").select("price_history_sk", *rows.columns)


ARBITRAGE_COLUMNS = [
    "arbitrage_sk", "card_sk", "fecha_sk", "card_id", "card_name", "cardmarket_price", "best_sell_price",
    "price_margin_pct", "factor_demanda", "penalizacion_precio", "ban_penalty_tcg", "iva_score",
    "iva_semaforo", "plataforma_optima", "is_current",
]


def arbitrage_scores(cards: DataFrame, top_views: F.Column) -> DataFrame:
    """``cards`` with the factors of the arbitrage score, the score itself and its band.

    They have the five prices, ``best_sell_price``, ``price_margin_pct``, the TCG status and
    the weekly views; ``top_views`` is the greatest number of weekly views of any card.
    """
    return cards.withColumns({
        "factor_demanda": pricing.normalize_by("viewsweek", top_views),
        "penalizacion_precio": pricing.low_price_penalty("cardmarket_price"),
        "ban_penalty_tcg": pricing.status_penalty("ban_tcg"),
        "plataforma_optima": pricing.best_venue("best_sell_price"),
    }).withColumn(
        "iva_score",
        pricing.viability_score("price_margin_pct", "factor_demanda", "penalizacion_precio", "ban_penalty_tcg"),
    ).withColumn("iva_semaforo", pricing.score_band("iva_score")).withColumn("is_current", F.lit(True))


def fact_arbitrage(current_prices: DataFrame, current_bans: DataFrame, stage_cards: DataFrame,
                   dim_cards: DataFrame, dim_date: DataFrame, as_of: date | datetime) -> DataFrame:
    """Every card with an open price version, scored by margin x demand x low-price
    penalty x ban penalty and ranked by score (descending), then card id.

    Demand is the card's latest weekly views over the greatest latest weekly views
    of all cards.  The ban penalty is recomputed from the open TCG status, so a
    card without a ban version gets 1.0.
    """
    latest = latest_per_key(stage_cards.select("card_id", *LATEST_ORDER, "viewsweek"), ["card_id"], LATEST_ORDER)
    top = latest.agg(F.max("viewsweek")).scalar()
    base = current_prices.select("card_id", *PRICE_COLUMNS, "best_sell_price", "price_margin_pct")
    base = left_enrich(base, current_bans, ["card_id"], ["ban_tcg"])
    base = left_enrich(base, latest, ["card_id"], ["viewsweek"])
    base = left_enrich(base, dim_cards, ["card_id"], ["card_sk", "card_name"])
    scored = arbitrage_scores(base, top)
    dated = scored.withColumn("fecha_sk", _run_date_key(dim_date, as_of))
    order = [F.col("iva_score").desc_nulls_last(), F.col("card_id").asc_nulls_last()]
    return number_rows(dated, order, "arbitrage_sk").select(*ARBITRAGE_COLUMNS)


POPULARITY_COLUMNS = [
    "popularity_sk", "card_sk", "archetype_sk", "fecha_sk", "card_id", "card_name", "views", "viewsweek",
    "upvotes", "downvotes", "ratio_positivo", "tendencia_views", "ban_tcg", "is_banned_anywhere",
    "ban_penalty_tcg", "is_current",
]


def fact_popularity(stage_cards: DataFrame, current_bans: DataFrame, dim_cards: DataFrame,
                    dim_archetypes: DataFrame, dim_date: DataFrame, as_of: date | datetime,
                    newest_cards: DataFrame | None = None) -> DataFrame:
    """Every staged card's latest views and votes, vote ratio, demand band against
    the mean weekly views of all staged rows, and open ban status; ranked by
    weekly views (descending, nulls last), then card id.

    ``newest_cards`` has at least the newest staged rows of every card, if they are known."""
    mean = stage_cards.agg(F.avg("viewsweek")).scalar()
    newest = stage_cards if newest_cards is None else newest_cards
    latest = latest_per_key(
        newest.select("card_id", *LATEST_ORDER, "archetype_id", "views", "viewsweek", "upvotes", "downvotes"),
        ["card_id"], LATEST_ORDER,
    )
    enriched = left_enrich(latest, current_bans, ["card_id"], ["ban_tcg", "is_banned_anywhere", "ban_penalty_tcg"],
                           defaults={"is_banned_anywhere": False, "ban_penalty_tcg": 1.0})
    enriched = left_enrich(enriched, dim_cards, ["card_id"], ["card_sk", "card_name"])
    enriched = lookup_key(enriched, dim_archetypes, {"archetype_id": "archetype_name"}, "archetype_sk")
    rows = enriched.select(
        "card_sk", "archetype_sk", "card_id", "card_name", "views", "viewsweek", "upvotes", "downvotes",
        pricing.vote_ratio("upvotes", "downvotes").alias("ratio_positivo"),
        pricing.band_by_mean("viewsweek", mean).alias("tendencia_views"),
        "ban_tcg", "is_banned_anywhere", "ban_penalty_tcg",
        F.lit(True).alias("is_current"),
    )
    dated = rows.withColumn("fecha_sk", _run_date_key(dim_date, as_of))
    order = [F.col("viewsweek").desc_nulls_last(), F.col("card_id").asc_nulls_last()]
    return number_rows(dated, order, "popularity_sk").select(*POPULARITY_COLUMNS)


def arbitrage_band_summary(arbitrage: DataFrame) -> DataFrame:
    """Cards, score range and mean margin per (band, best venue) pair."""
    return arbitrage.groupBy("iva_semaforo", "plataforma_optima").agg(
        F.count(F.lit(1)).alias("cards"),
        F.min("iva_score").alias("min_score"),
        F.max("iva_score").alias("max_score"),
        F.avg("price_margin_pct").alias("avg_margin"),
    )


def set_rarity_valuation(stage_sets: DataFrame) -> DataFrame:
    """Per (set name, rarity): printings, distinct cards, total latest price and
    high-rarity printings.  A printing is a distinct (card, set code, rarity) whose
    name, price and flag come from its latest row."""
    printing_keys = ["card_id", "set_code", "set_rarity"]
    order = ["ingesta_ts", "ingesta_id", "_price_rank"]
    rows = stage_sets.select(
        *printing_keys, "ingesta_ts", "ingesta_id",
        # a null price ranks below every price, so the greatest price wins ties
        F.struct(F.col("set_price").isNotNull().alias("known"), F.col("set_price").alias("p")).alias("_price_rank"),
        "set_name", "is_high_rarity",
    )
    latest = latest_per_key(rows, printing_keys, order)
    return latest.groupBy("set_name", "set_rarity").agg(
        F.count(F.lit(1)).alias("printings"),
        F.count_distinct("card_id").alias("cards"),
        F.coalesce(F.sum(F.col("_price_rank").getField("p")), F.lit(0.0)).alias("set_value"),
        F.count_if(F.col("is_high_rarity")).alias("high_rarity_printings"),
    )


def price_volatility_by_card(price_history: DataFrame, places: int = 4) -> DataFrame:
    """Per card: number of price versions, first version start, current Cardmarket
    price, and the largest relative Cardmarket move between consecutive versions
    (``|p - p_prev| / p_prev`` over versions ordered by start, both prices known and
    the earlier one positive; null when no pair qualifies).

    The previous version comes from ``neighbour_in_key``, so a card with very many
    versions is spread over as many tasks as it has version days.
    """
    versions = price_history.where(F.col("card_id").isNotNull()).select(
        "card_id", "valid_from", "scd_id", "cardmarket_price", F.col("valid_to").isNull().alias("_open")
    )
    with_prev = neighbour_in_key(versions, ["card_id"], ["valid_from", "scd_id"], "cardmarket_price", "_prev",
                                 day_bucket("valid_from"))
    prev = F.col("_prev")
    move = F.when(prev > F.lit(0.0), F.abs(F.col("cardmarket_price") - prev) / prev)
    return with_prev.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.max(F.when(F.col("_open"), F.struct("valid_from", "cardmarket_price"))).getField(
            "cardmarket_price").alias("current_cardmarket_price"),
        F.round(F.max(move), places).alias("max_move_pct"),
    )


def arbitrage_by_archetype(arbitrage: DataFrame, dim_cards: DataFrame) -> DataFrame:
    """Per archetype (null for cards without one): cards in the arbitrage fact, their
    mean score, the cards in each band, and the best-ranked card."""
    rows = arbitrage.join(dim_cards.select("card_id", "archetype"), "card_id", "left")
    return rows.groupBy("archetype").agg(
        F.count(F.lit(1)).alias("cards"),
        F.round(F.avg("iva_score"), 4).alias("avg_score"),
        F.count_if(F.col("iva_semaforo") == F.lit("Alta")).alias("alta"),
        F.count_if(F.col("iva_semaforo") == F.lit("Media")).alias("media"),
        F.count_if(F.col("iva_semaforo") == F.lit("Baja")).alias("baja"),
        F.min(F.struct("arbitrage_sk", "card_id")).getField("card_id").alias("best_card_id"),
    )
