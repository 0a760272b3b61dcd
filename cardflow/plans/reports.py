"""Operational reports over the landing log and the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.nested import explode_payload
from cardflow.sources.schemas import CARD_ID_PAYLOAD_SCHEMA


def ingestion_run_summary(envelopes: DataFrame) -> DataFrame:
    """Per (environment, run time): envelopes, distinct envelope ids, error
    envelopes, card records and distinct card ids.  Only card ids are parsed."""
    per_envelope = envelopes.groupBy("entorno", "ingesta_ts").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_distinct("ingesta_id").alias("distinct_envelopes"),
        F.count_if(F.col("http_status_code") != F.lit(200)).alias("error_envelopes"),
    )
    records = explode_payload(
        envelopes, "raw_payload", CARD_ID_PAYLOAD_SCHEMA, keep=["entorno", "ingesta_ts"],
        element="card", position=None,
    )
    per_card = records.groupBy("entorno", "ingesta_ts").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct(F.col("card").getField("id")).alias("distinct_cards"),
    )
    return per_envelope.join(per_card, ["entorno", "ingesta_ts"], "left").select(
        "entorno", "ingesta_ts", "envelopes", "distinct_envelopes", "error_envelopes",
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        F.coalesce("distinct_cards", F.lit(0)).cast("long").alias("distinct_cards"),
    )


def duplicate_envelope_ids(envelopes: DataFrame) -> DataFrame:
    """Envelope ids stored more than once, with their row count and distinct payloads.

    Ids are counted first, and only the rows of repeated ids take part in the
    distinct-payload count, so payload text is shuffled for replays alone.
    """
    repeated = (
        envelopes.where(F.col("ingesta_id").isNotNull())
        .groupBy("ingesta_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )
    payloads = (
        envelopes.join(repeated.select("ingesta_id"), "ingesta_id", "left_semi")
        .groupBy("ingesta_id")
        .agg(F.count_distinct("raw_payload").alias("distinct_payloads"))
    )
    return repeated.join(payloads, "ingesta_id").select("ingesta_id", "n_records", "distinct_payloads")


def unknown_ban_status_values(stage_bans: DataFrame, status_ids: list[str]) -> DataFrame:
    """Non-null TCG and OCG statuses that equal no lookup id exactly, with row counts."""
    out = None
    for col in ["ban_tcg", "ban_ocg"]:
        part = (
            stage_bans.where(F.col(col).isNotNull() & ~F.col(col).isin(status_ids))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(col).alias("column_name"), "value", "n_records")
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_archetype_keys(stage_cards: DataFrame, ref_archetypes: DataFrame) -> DataFrame:
    """Staged archetype keys with no exact row in the archetype lookup."""
    used = stage_cards.where(F.col("archetype_id").isNotNull()).groupBy("archetype_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("card_id").alias("n_cards")
    )
    return used.join(ref_archetypes.select("archetype_id"), "archetype_id", "left_anti")


REQUIRED_CARD_FIELDS = ["card_id", "ingesta_id", "ingesta_ts", "card_name", "card_type_id"]


def not_null_violations(stage_cards: DataFrame, required: list[str] = REQUIRED_CARD_FIELDS) -> DataFrame:
    """One row per staged row and required column that is null there."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return stage_cards.select(
        "card_id", "ingesta_id", "ingesta_ts", F.explode(F.array_compact(checks)).alias("column_name")
    )


def lookup_usage(lookup: DataFrame, lookup_key: str, staged: DataFrame, staged_key: str) -> DataFrame:
    """The lookup rows with how many staged rows and distinct cards use each key."""
    used = staged.groupBy(F.col(staged_key).alias(lookup_key)).agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("card_id").alias("cards")
    )
    return lookup.join(used, lookup_key, "left").select(
        *lookup.columns,
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
    )
