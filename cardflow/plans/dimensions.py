"""Gold dimensions: cards, printings, archetypes and the calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.calendar import calendar_attributes
from cardflow.operators.aggregates import group_any, most_frequent
from cardflow.operators.keyed import latest_per_key, number_rows

CALENDAR_START = date(2002, 1, 1)
CALENDAR_END = date(2030, 12, 31)

LATEST_ORDER = ["ingesta_ts", "ingesta_id"]


def latest_card_rows(stage_cards: DataFrame) -> DataFrame:
    """Each card's newest staged row (greatest ingesta_ts, then ingesta_id)."""
    return latest_per_key(stage_cards, ["card_id"], LATEST_ORDER)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day of the inclusive range [start, end]."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("fecha_date"))


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """The calendar dimension, keyed by the ``yyyyMMdd`` integer, in date order."""
    return calendar_attributes(date_spine(spark, start, end)).orderBy("fecha_date")


def calendar_usage(calendar: DataFrame, landing_log: DataFrame) -> DataFrame:
    """The calendar with ``envelopes`` and ``runs``, those landed on each day, in date order."""
    landed = landing_log.groupBy(F.to_date("ingesta_ts").alias("fecha_date")).agg(
        F.count("*").alias("envelopes"), F.count_distinct("ingesta_ts").alias("runs")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("envelopes", "runs")]
    return calendar.join(landed, "fecha_date", "left").select(*calendar.columns, *counts).orderBy("fecha_date")


def dim_cards(stage_cards: DataFrame, stage_sets: DataFrame, stage_images: DataFrame) -> DataFrame:
    """Latest attributes per card, distinct printings and artworks over all history,
    the latest main image, and a gapless key in card id order.

    Every input is reduced to one row per card by an aggregation before the joins,
    so the joins are one-to-one and co-partitioned on card_id.
    """
    latest = latest_card_rows(stage_cards).select(
        "card_id", "card_name", F.col("card_type_id").alias("card_type"), F.col("race_id").alias("race"),
        F.col("attribute_id").alias("attribute"), F.col("archetype_id").alias("archetype"), "atk", "def",
        "level", "has_effect", "is_monster", "is_spell", "is_trap", "is_extra_deck", "tcg_date", "ocg_date",
    )
    sets = stage_sets.groupBy("card_id").agg(F.count_distinct("set_code").alias("total_sets"))
    images = stage_images.groupBy("card_id").agg(
        F.count_distinct("image_id").alias("total_artworks"),
        F.max(F.when(F.col("is_main_artwork"), F.struct("ingesta_ts", "ingesta_id", "image_url"))).alias("_main"),
    )
    joined = (
        latest.join(sets, "card_id", "left")
        .join(images, "card_id", "left")
        .select(
            *latest.columns,
            F.coalesce("total_sets", F.lit(0)).cast("long").alias("total_sets"),
            F.coalesce("total_artworks", F.lit(0)).cast("long").alias("total_artworks"),
            F.col("_main").getField("image_url").alias("image_url"),
        )
    )
    numbered = number_rows(joined, [F.col("card_id").asc_nulls_last()], "card_sk")
    return numbered.select("card_sk", *joined.columns)


DIM_SET_COLUMNS = ["card_id", "card_name", "set_name", "set_code", "set_rarity", "set_rarity_code",
                   "set_price", "is_high_rarity"]


def dim_sets(stage_sets: DataFrame) -> DataFrame:
    """Every distinct printing row (a repricing is a new row), keyed in card, set
    code and rarity order, then the other columns; nulls last."""
    rows = stage_sets.select(*DIM_SET_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_last() for c in
             ["card_id", "set_code", "set_rarity", "card_name", "set_name", "set_rarity_code", "set_price",
              "is_high_rarity"]]
    return number_rows(rows, order, "set_sk").select("set_sk", *DIM_SET_COLUMNS)


def dim_archetypes(stage_cards: DataFrame, stage_bans: DataFrame) -> DataFrame:
    """Per archetype: distinct cards, most common attribute and race over all staged
    rows, and whether any member card was ever Forbidden or Limited in TCG.

    Staged rows are read once: a card has a row for every run, but few different
    attributes and races, so everything else works on the counted combinations.
    Ban flags are reduced to one row per card before meeting the distinct
    (archetype, card) pairs, so no many-to-many join is formed.
    """
    rows = stage_cards.where(F.col("archetype_id").isNotNull()).withColumnRenamed("archetype_id", "archetype_name")
    kinds = rows.groupBy("archetype_name", "card_id", "attribute_id", "race_id").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    members = kinds.select("archetype_name", "card_id").distinct()
    counts = members.groupBy("archetype_name").agg(F.count("card_id").alias("total_cartas"))
    attr = most_frequent(kinds, ["archetype_name"], "attribute_id", "attribute_mas_comun", "n_rows")
    race = most_frequent(kinds, ["archetype_name"], "race_id", "race_mas_comun", "n_rows")
    card_flags = group_any(stage_bans, ["card_id"], {
        "_banned": F.col("ban_tcg") == F.lit("Forbidden"),
        "_limited": F.col("ban_tcg") == F.lit("Limited"),
    })
    flags = group_any(members.join(card_flags, "card_id", "inner"), ["archetype_name"], {
        "tiene_banned": F.col("_banned"),
        "tiene_limited": F.col("_limited"),
    })
    joined = (
        counts.join(attr, "archetype_name", "left")
        .join(race, "archetype_name", "left")
        .join(flags, "archetype_name", "left")
        .select(
            "archetype_name", F.col("total_cartas").cast("long").alias("total_cartas"),
            "attribute_mas_comun", "race_mas_comun",
            F.coalesce("tiene_banned", F.lit(False)).alias("tiene_banned"),
            F.coalesce("tiene_limited", F.lit(False)).alias("tiene_limited"),
        )
    )
    return number_rows(joined, [F.col("archetype_name").asc()], "archetype_sk").select(
        "archetype_sk", *joined.columns
    )
