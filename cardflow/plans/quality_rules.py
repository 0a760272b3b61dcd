"""The declared quality rules of every layer (197 in all) and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.quality import Rule, accepted_values, evaluate, not_null, relationship, unique

ENVIRONMENTS = ["dev", "pre", "pro"]
HTTP_STATUSES = [200, 400, 429, 500]
# Frame types of the catalogue: plain, effect, ritual, fusion, synchro, xyz and
# link frames, the pendulum form of each but link, and the non-monster frames.
FRAME_TYPES = [
    "normal", "effect", "ritual", "fusion", "synchro", "xyz", "link",
    "normal_pendulum", "effect_pendulum", "ritual_pendulum", "fusion_pendulum",
    "synchro_pendulum", "xyz_pendulum", "spell", "trap", "token", "skill",
]
ATTRIBUTE_VALUES = ["DARK", "EARTH", "FIRE", "LIGHT", "WATER", "WIND", "DIVINE"]
BAN_VALUES = ["Forbidden", "Limited", "Semi-Limited"]
BAN_STATUS_IDS = ["Forbidden", "Limited", "Semi-Limited", "Unlimited"]

LANDING_RULES: list[Rule] = [
    *not_null("card_envelopes", "ingesta_id", "entorno", "endpoint_url", "http_status_code", "raw_payload",
              "ingesta_ts", "es_mock"),
    *unique("card_envelopes", "ingesta_id"),
    accepted_values("card_envelopes", "entorno", ENVIRONMENTS),
    accepted_values("card_envelopes", "http_status_code", HTTP_STATUSES),
]

_FLAT_LINEAGE = ["ingesta_id", "ingesta_ts", "entorno", "es_mock", "card_id", "card_name"]
FLAT_RULES: list[Rule] = [
    *not_null("flat_cards", "ingesta_id", "entorno", "ingesta_ts", "es_mock", "is_mocked", "card_id",
              "card_name", "card_type", "frame_type", "flat_processed_ts"),
    accepted_values("flat_cards", "entorno", ENVIRONMENTS),
    accepted_values("flat_cards", "frame_type", FRAME_TYPES),
    accepted_values("flat_cards", "attribute", ATTRIBUTE_VALUES),
    accepted_values("flat_cards", "ban_tcg", BAN_VALUES),
    accepted_values("flat_cards", "ban_ocg", BAN_VALUES),
    accepted_values("flat_cards", "has_effect", [0, 1]),
    *not_null("flat_card_sets", *_FLAT_LINEAGE, "set_name", "set_code", "set_rarity", "flat_processed_ts"),
    accepted_values("flat_card_sets", "entorno", ENVIRONMENTS),
    *not_null("flat_card_images", *_FLAT_LINEAGE, "artwork_index", "image_id", "image_url", "image_url_small",
              "image_url_cropped", "flat_processed_ts"),
    accepted_values("flat_card_images", "entorno", ENVIRONMENTS),
]

_STAGE_LINEAGE = ["ingesta_id", "card_id", "ingesta_ts", "es_mock"]
SILVER_RULES: list[Rule] = [
    *not_null("card_type_lookup", "card_type_id"), *unique("card_type_lookup", "card_type_id"),
    *not_null("card_type_lookup", "descripcion", "categoria"),
    accepted_values("card_type_lookup", "categoria", ["Monster", "Spell", "Trap", "Token", "Skill"]),
    *not_null("race_lookup", "race_id"), *unique("race_lookup", "race_id"),
    *not_null("race_lookup", "descripcion", "aplica_a"),
    accepted_values("race_lookup", "aplica_a", ["Monster", "Spell", "Trap", "Skill"]),
    *not_null("attribute_lookup", "attribute_id"), *unique("attribute_lookup", "attribute_id"),
    *not_null("attribute_lookup", "descripcion"),
    *not_null("ban_status_lookup", "ban_status_id"), *unique("ban_status_lookup", "ban_status_id"),
    accepted_values("ban_status_lookup", "ban_status_id", BAN_STATUS_IDS),
    *not_null("ban_status_lookup", "descripcion", "copias_permitidas"),
    accepted_values("ban_status_lookup", "copias_permitidas", [0, 1, 2, 3]),
    *not_null("ref_archetypes", "archetype_id"), *unique("ref_archetypes", "archetype_id"),
    *not_null("ref_archetypes", "descripcion"),
    *not_null("stage_cards", *_STAGE_LINEAGE, "card_name", "card_type_id"),
    relationship("stage_cards", "card_type_id", "card_type_lookup", "card_type_id"),
    relationship("stage_cards", "race_id", "race_lookup", "race_id", where="race_id IS NOT NULL"),
    relationship("stage_cards", "attribute_id", "attribute_lookup", "attribute_id",
                 where="attribute_id IS NOT NULL"),
    relationship("stage_cards", "archetype_id", "ref_archetypes", "archetype_id",
                 where="archetype_id IS NOT NULL"),
    accepted_values("stage_cards", "has_effect", [0, 1], where="has_effect IS NOT NULL"),
    *not_null("stage_cards", "is_monster", "is_spell", "is_trap", "is_extra_deck"),
    *not_null("stage_card_prices", *_STAGE_LINEAGE),
    *not_null("stage_card_banlists", *_STAGE_LINEAGE),
    relationship("stage_card_banlists", "ban_tcg", "ban_status_lookup", "ban_status_id",
                 where="ban_tcg IS NOT NULL"),
    relationship("stage_card_banlists", "ban_ocg", "ban_status_lookup", "ban_status_id",
                 where="ban_ocg IS NOT NULL"),
    *not_null("stage_card_banlists", "is_banned_anywhere", "ban_penalty_tcg"),
    *not_null("stage_card_sets", *_STAGE_LINEAGE, "card_name", "set_name", "set_code", "set_rarity",
              "is_high_rarity"),
    *not_null("stage_card_images", *_STAGE_LINEAGE, "card_name", "artwork_index", "image_id", "image_url",
              "image_url_small", "image_url_cropped", "is_main_artwork"),
]

DIMENSION_RULES: list[Rule] = [
    *not_null("dim_date", "fecha_sk", "fecha_date", "anio", "trimestre", "mes", "mes_nombre", "semana",
              "dia_semana", "dia_nombre", "dia", "es_fin_de_semana"),
    *unique("dim_date", "fecha_sk", "fecha_date"),
    accepted_values("dim_date", "trimestre", [1, 2, 3, 4]),
    *not_null("dim_cards", "card_sk", "card_id", "card_name", "card_type", "is_monster", "is_spell", "is_trap",
              "is_extra_deck"),
    *unique("dim_cards", "card_sk"),
    *not_null("dim_sets", "set_sk", "card_id", "card_name", "set_name", "set_code", "set_rarity",
              "is_high_rarity"),
    *unique("dim_sets", "set_sk"),
    *not_null("dim_archetypes", "archetype_sk", "archetype_name", "total_cartas", "tiene_banned",
              "tiene_limited"),
    *unique("dim_archetypes", "archetype_sk", "archetype_name"),
]

FACT_RULES: list[Rule] = [
    *not_null("fact_price_history", "price_history_sk", "card_sk", "fecha_sk", "card_id", "valid_from",
              "is_current"),
    *unique("fact_price_history", "price_history_sk"),
    relationship("fact_price_history", "card_sk", "dim_cards", "card_sk"),
    relationship("fact_price_history", "fecha_sk", "dim_date", "fecha_sk"),
    *not_null("fact_arbitrage", "arbitrage_sk", "card_sk", "fecha_sk", "card_id", "card_name", "factor_demanda",
              "penalizacion_precio", "ban_penalty_tcg", "iva_score", "iva_semaforo", "plataforma_optima",
              "is_current"),
    *unique("fact_arbitrage", "arbitrage_sk"),
    relationship("fact_arbitrage", "card_sk", "dim_cards", "card_sk"),
    relationship("fact_arbitrage", "fecha_sk", "dim_date", "fecha_sk"),
    accepted_values("fact_arbitrage", "penalizacion_precio", [0.5, 1.0]),
    accepted_values("fact_arbitrage", "iva_semaforo", ["Alta", "Media", "Baja"]),
    *not_null("fact_popularity", "popularity_sk", "card_sk", "fecha_sk", "card_id", "card_name",
              "tendencia_views", "is_banned_anywhere", "ban_penalty_tcg", "is_current"),
    *unique("fact_popularity", "popularity_sk"),
    relationship("fact_popularity", "card_sk", "dim_cards", "card_sk"),
    relationship("fact_popularity", "archetype_sk", "dim_archetypes", "archetype_sk"),
    relationship("fact_popularity", "fecha_sk", "dim_date", "fecha_sk"),
    accepted_values("fact_popularity", "tendencia_views", ["SUBIENDO", "ESTABLE", "BAJANDO"]),
]

ALL_RULES = LANDING_RULES + FLAT_RULES + SILVER_RULES + DIMENSION_RULES + FACT_RULES


def report(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Violation counts of ``rules`` over the named tables."""
    return evaluate(spark, tables, rules)
