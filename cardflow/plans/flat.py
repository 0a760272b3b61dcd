"""Flat layer: one typed row per card observation, printing and artwork.

The payload is parsed once into card observations (envelope lineage, position in
``data`` and the card struct).  Builds store that parsed layer and derive the
three flat tables from it, so the JSON text is read once however many tables
need it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import noise
from cardflow.operators.incremental import sync_columns, upsert_by_key
from cardflow.operators.joins import stamp_run
from cardflow.operators.nested import explode_payload, explode_children, explode_with_position, first_element
from cardflow.sources.schemas import PRICE_COLUMNS, payload_schema

ENVELOPE_LINEAGE = ["ingesta_id", "entorno", "ingesta_ts", "es_mock"]

FLAT_CARD_COLUMNS = [
    "ingesta_id", "entorno", "ingesta_ts", "es_mock", "is_mocked", "card_id", "card_name",
    "card_type", "frame_type", "human_readable_card_type", "card_desc", "race", "attribute",
    "atk", "def", "level", "archetype", "link_val", "pendulum_scale", "page_url",
    *[f"api_{p}" for p in PRICE_COLUMNS], *PRICE_COLUMNS,
    "ban_tcg", "ban_ocg", "ban_goat", "api_views", "api_viewsweek", "views", "viewsweek",
    "upvotes", "downvotes", "tcg_date", "ocg_date", "konami_id", "has_effect", "md_rarity",
    "treated_as", "flat_processed_ts",
]
FLAT_SET_COLUMNS = [
    *ENVELOPE_LINEAGE, "card_id", "card_name", "set_name", "set_code", "set_rarity",
    "set_rarity_code", "set_price", "flat_processed_ts",
]
FLAT_IMAGE_COLUMNS = [
    *ENVELOPE_LINEAGE, "card_id", "card_name", "artwork_index", "image_id", "image_url",
    "image_url_small", "image_url_cropped", "flat_processed_ts",
]

# Merge keys of the three flat tables.
FLAT_CARD_KEYS = ["ingesta_id", "card_id"]
FLAT_SET_KEYS = ["ingesta_id", "card_id", "set_code", "set_rarity"]
FLAT_IMAGE_KEYS = ["ingesta_id", "card_id", "image_id"]


@dataclass(frozen=True)
class MarketMock:
    """Bounded, repeatable random moves of prices and view counters around the API values."""

    seed: int = 0
    volatility: dict = field(default_factory=lambda: dict(noise.PRICE_VOLATILITY))
    floor: float = noise.PRICE_FLOOR
    ceiling: float = noise.PRICE_CEILING
    views_delta: tuple = noise.VIEWS_DELTA
    viewsweek_change: tuple = noise.VIEWSWEEK_CHANGE


def card_observations(envelopes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Envelope lineage, ``record_index`` and ``card`` for every element of ``data``;
    ``fields`` narrows the card to the named fields."""
    return explode_payload(
        envelopes, "raw_payload", payload_schema(fields), keep=ENVELOPE_LINEAGE,
        element="card", position="record_index",
    )


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def flatten_cards(observations: DataFrame, processed_at: datetime, mock: MarketMock | None = None) -> DataFrame:
    """46 typed columns per card observation, API originals beside effective values.

    With ``mock`` off the effective prices and counters equal the API values; with
    it on they move by bounded noise keyed on the envelope id and record position.
    """
    card = F.col("card")
    price0 = first_element(card.getField("card_prices"))
    misc0 = first_element(card.getField("misc_info"))
    bans = card.getField("banlist_info")
    api_price = {p: price0.getField(p).cast("double") for p in PRICE_COLUMNS}
    api_views = misc0.getField("views")
    api_viewsweek = misc0.getField("viewsweek")
    row_key = ["ingesta_id", "record_index"]
    if mock is None:
        effective = dict(api_price)
        views, viewsweek = api_views, api_viewsweek
        mocked = F.lit(False)
    else:
        effective = {
            p: noise.perturb_price(api_price[p], noise.uniform(mock.seed, row_key, p),
                                   mock.volatility[p], mock.floor, mock.ceiling)
            for p in PRICE_COLUMNS
        }
        views = noise.perturb_additive(api_views, noise.uniform(mock.seed, row_key, "views"),
                                       *mock.views_delta)
        viewsweek = noise.perturb_relative(api_viewsweek, noise.uniform(mock.seed, row_key, "viewsweek"),
                                           *mock.viewsweek_change)
        mocked = F.lit(True)
    cols = {
        "ingesta_id": F.col("ingesta_id"),
        "entorno": F.col("entorno"),
        "ingesta_ts": F.col("ingesta_ts"),
        "es_mock": F.col("es_mock"),
        "is_mocked": mocked,
        "card_id": card.getField("id"),
        "card_name": card.getField("name"),
        "card_type": card.getField("type"),
        "frame_type": card.getField("frameType"),
        "human_readable_card_type": card.getField("humanReadableCardType"),
        "card_desc": card.getField("desc"),
        "race": card.getField("race"),
        "attribute": card.getField("attribute"),
        "atk": card.getField("atk"),
        "def": card.getField("def"),
        "level": card.getField("level"),
        "archetype": card.getField("archetype"),
        "link_val": card.getField("linkval"),
        "pendulum_scale": card.getField("scale"),
        "page_url": card.getField("page_url"),
        **{f"api_{p}": api_price[p] for p in PRICE_COLUMNS},
        **{p: effective[p] for p in PRICE_COLUMNS},
        "ban_tcg": bans.getField("ban_tcg"),
        "ban_ocg": bans.getField("ban_ocg"),
        "ban_goat": bans.getField("ban_goat"),
        "api_views": api_views,
        "api_viewsweek": api_viewsweek,
        "views": views,
        "viewsweek": viewsweek,
        "upvotes": misc0.getField("upvotes"),
        "downvotes": misc0.getField("downvotes"),
        "tcg_date": misc0.getField("tcg_date").cast("date"),
        "ocg_date": misc0.getField("ocg_date").cast("date"),
        "konami_id": misc0.getField("konami_id"),
        "has_effect": misc0.getField("has_effect"),
        "md_rarity": misc0.getField("md_rarity"),
        "treated_as": misc0.getField("treated_as"),
        "flat_processed_ts": _ts(processed_at),
    }
    return observations.select(*[cols[c].alias(c) for c in FLAT_CARD_COLUMNS])


def flatten_card_sets(observations: DataFrame, processed_at: datetime) -> DataFrame:
    """One row per printing of every card observation; none for absent or empty ``card_sets``."""
    card = F.col("card")
    sets = explode_children(
        observations, card.getField("card_sets"),
        [*ENVELOPE_LINEAGE, card.getField("id").alias("card_id"), card.getField("name").alias("card_name")],
        alias="s",
    )
    s = F.col("s")
    return stamp_run(sets.select(
        *ENVELOPE_LINEAGE, "card_id", "card_name",
        s.getField("set_name").alias("set_name"),
        s.getField("set_code").alias("set_code"),
        s.getField("set_rarity").alias("set_rarity"),
        s.getField("set_rarity_code").alias("set_rarity_code"),
        s.getField("set_price").cast("double").alias("set_price"),
    ), {"flat_processed_ts": _ts(processed_at)})


def flatten_card_images(observations: DataFrame, processed_at: datetime) -> DataFrame:
    """One row per artwork of every card observation, with its zero-based position."""
    card = F.col("card")
    images = explode_with_position(
        observations, card.getField("card_images"),
        [*ENVELOPE_LINEAGE, card.getField("id").alias("card_id"), card.getField("name").alias("card_name")],
        index="artwork_index", alias="i",
    )
    i = F.col("i")
    return stamp_run(images.select(
        *ENVELOPE_LINEAGE, "card_id", "card_name",
        F.col("artwork_index").cast("long").alias("artwork_index"),
        i.getField("id").alias("image_id"),
        i.getField("image_url").alias("image_url"),
        i.getField("image_url_small").alias("image_url_small"),
        i.getField("image_url_cropped").alias("image_url_cropped"),
    ), {"flat_processed_ts": _ts(processed_at)})


def merge_card_sets(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges replayed flat printing rows into the stored printings on their key:
    update rows replace target rows with the same key; merging twice changes nothing."""
    return upsert_by_key(target, updates, FLAT_SET_KEYS)


def load_with_drift(target: DataFrame, updates: DataFrame, keys: list[str], policy: str) -> DataFrame:
    """Merges rows of a changed flat model into a stored flat table after aligning
    the columns under ``policy`` (see ``sync_columns``)."""
    aligned_target, aligned_updates = sync_columns(target, updates, policy)
    return upsert_by_key(aligned_target, aligned_updates, keys)
