"""Staging layer: cleaned, typed rows per card observation, and the archetype lookup.

Staging tables are pure projections of the flat tables, one output row per input
row (repeats kept), so they stay lazy over the stored flat tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import pricing, text
from cardflow.sources.schemas import PRICE_COLUMNS

LINEAGE = ["card_id", "ingesta_id", "ingesta_ts", "es_mock"]

STAGE_CARD_COLUMNS = [
    *LINEAGE, "card_name", "card_type_id", "race_id", "attribute_id", "archetype_id", "atk", "def",
    "level", "views", "viewsweek", "upvotes", "downvotes", "tcg_date", "ocg_date", "has_effect",
    "is_monster", "is_spell", "is_trap", "is_extra_deck",
]


def stage_cards(flat_cards: DataFrame) -> DataFrame:
    """Trimmed name, blank classifications as null, lookup keys renamed, four type flags."""
    return flat_cards.select(
        *LINEAGE,
        text.trim_spaces("card_name").alias("card_name"),
        F.col("card_type").alias("card_type_id"),
        text.blank_to_null("race").alias("race_id"),
        text.blank_to_null("attribute").alias("attribute_id"),
        text.blank_to_null("archetype").alias("archetype_id"),
        "atk", "def", "level", "views", "viewsweek", "upvotes", "downvotes", "tcg_date", "ocg_date",
        "has_effect",
        *[text.contains_any("card_type", pats).alias(flag) for flag, pats in text.CARD_TYPE_FLAGS.items()],
    )


def stage_card_prices(flat_cards: DataFrame) -> DataFrame:
    """Five prices, the best resale price (eBay, TCGPlayer, Amazon; null as 0) and
    the margin over the Cardmarket buy price."""
    best = pricing.best_price([c for _, c in pricing.SELL_VENUES])
    return flat_cards.select(*LINEAGE, *PRICE_COLUMNS).select(
        "*",
        best.alias("best_sell_price"),
    ).withColumn("price_margin_pct", pricing.price_margin("cardmarket_price", "best_sell_price"))


def stage_card_banlists(flat_cards: DataFrame) -> DataFrame:
    """Three statuses as given, the any-format banned flag (exact ``Forbidden`` in
    TCG or OCG) and the TCG penalty (case ignored)."""
    return flat_cards.select(
        *LINEAGE, "ban_tcg", "ban_ocg", "ban_goat",
        text.equals_any(["ban_tcg", "ban_ocg"], "Forbidden").alias("is_banned_anywhere"),
        pricing.status_penalty("ban_tcg").alias("ban_penalty_tcg"),
    )


def stage_card_sets(flat_sets: DataFrame) -> DataFrame:
    """Trimmed printing text (empty stays empty) and the high-rarity flag on the raw rarity."""
    return flat_sets.select(
        *LINEAGE,
        *[text.trim_spaces(c).alias(c) for c in ["card_name", "set_name", "set_code", "set_rarity", "set_rarity_code"]],
        "set_price",
        text.contains_any("set_rarity", text.HIGH_RARITY_PATTERNS).alias("is_high_rarity"),
    )


def stage_card_images(flat_images: DataFrame) -> DataFrame:
    """Artwork rows with a trimmed name and the main-artwork flag (position 0)."""
    return flat_images.select(
        *LINEAGE,
        text.trim_spaces("card_name").alias("card_name"),
        "artwork_index", "image_id", "image_url", "image_url_small", "image_url_cropped",
        F.col("artwork_index").eqNullSafe(F.lit(0)).alias("is_main_artwork"),
    )


def ref_archetypes(flat_cards: DataFrame) -> DataFrame:
    """Distinct non-null archetype values exactly as seen (untrimmed), sorted."""
    return (
        flat_cards.where(F.col("archetype").isNotNull())
        .select(F.col("archetype").alias("archetype_id"))
        .distinct()
        .select("archetype_id", F.col("archetype_id").alias("descripcion"))
        .orderBy("archetype_id")
    )


# The staging tables made from each flat table, one row for each of its rows.
STAGED = {
    "flat_cards": {"stage_cards": stage_cards, "stage_card_prices": stage_card_prices,
                   "stage_card_banlists": stage_card_banlists},
    "flat_card_sets": {"stage_card_sets": stage_card_sets},
    "flat_card_images": {"stage_card_images": stage_card_images},
}
