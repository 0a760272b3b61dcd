"""Reference SQL of the pipeline's queries, for checking the Spark plans.

Each ``<query>.sql`` file beside this module states in plain SQL (DuckDB
dialect) what one query returns, reading the landing tables and the relations
of other queries by name.  ``composed`` chains a query with everything it reads
into one standalone statement over the landing tables (and, for the value of
collections, those of the collectors).  The SQL uses plain
global windows and self-joins: it is a specification, not a plan for scale.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

LANDING_TABLES = ("card_envelopes", "api_responses", "price_versions", "ban_versions")
COLLECTION_TABLES = ("orders", "lineitem")  # what collectors hold

# What each query reads besides the landing tables.
READS: dict[str, list[str]] = {
    "scan_landing": [],
    "flat_cards": [],
    "flat_card_sets": [],
    "flat_card_images": [],
    "stage_cards": ["flat_cards"],
    "stage_card_prices": ["flat_cards"],
    "stage_card_banlists": ["flat_cards"],
    "stage_card_sets": ["flat_card_sets"],
    "stage_card_images": ["flat_card_images"],
    "ref_archetypes": ["flat_cards"],
    "latest_card_observation": ["stage_cards"],
    "price_snapshot": ["stage_card_prices"],
    "ban_snapshot": ["stage_card_banlists"],
    "price_history_backfill": ["stage_card_prices"],
    "ban_history_backfill": ["stage_card_banlists"],
    "scd2_apply_latest_run": ["stage_card_prices"],
    "current_prices": ["price_snapshot"],
    "current_bans": ["ban_snapshot"],
    "dim_date": [],
    "dim_cards": ["latest_card_observation", "stage_card_sets", "stage_card_images"],
    "dim_sets": ["stage_card_sets"],
    "dim_archetypes": ["stage_cards", "stage_card_banlists"],
    "fact_price_history": ["price_snapshot", "dim_cards", "dim_date"],
    "fact_arbitrage": ["current_prices", "current_bans", "latest_card_observation", "dim_cards", "dim_date"],
    "fact_popularity": ["latest_card_observation", "stage_cards", "current_bans", "dim_cards",
                        "dim_archetypes", "dim_date"],
    "arbitrage_band_summary": ["fact_arbitrage"],
    "set_rarity_valuation": ["stage_card_sets"],
    "ingestion_run_summary": [],
    "duplicate_envelope_ids": [],
    "unknown_ban_status_values": ["stage_card_banlists"],
    "orphan_archetype_keys": ["stage_cards", "ref_archetypes"],
    "not_null_violations": ["stage_cards"],
    "landing_quality_report": [],
    "history_integrity_check": [],
    "flat_quality_report": ["flat_cards", "flat_card_sets", "flat_card_images"],
    "price_volatility_by_card": ["price_snapshot"],
    "arbitrage_by_archetype": ["fact_arbitrage", "dim_cards"],
    "dimension_quality_report": ["dim_date", "dim_cards", "dim_sets", "dim_archetypes"],
    "streaming_price_alerts": ["stage_card_prices"],
    "repair_histories": [],
    "ban_change_impact": ["ban_snapshot", "flat_cards"],
    "monthly_price_evolution": ["price_snapshot"],
    "archetype_price_index": ["flat_cards"],
    "set_price_history": ["stage_card_sets"],
    "collection_valuation": ["dim_sets", "set_price_history"],
    "fact_quality_report": ["fact_price_history", "fact_arbitrage", "fact_popularity", "dim_cards",
                            "dim_archetypes", "dim_date"],
}

# Query names whose relation another query reads under a different name.
QUERY_FILES = {"flatten_cards": "flat_cards", "flatten_card_sets": "flat_card_sets",
               "flatten_card_images": "flat_card_images"}


def sql_text(name: str) -> str:
    return (HERE / f"{QUERY_FILES.get(name, name)}.sql").read_text()


def _order(name: str, seen: list[str]) -> None:
    for dep in READS[name]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def composed(name: str) -> str:
    """One statement computing ``name`` from the landing tables alone."""
    base = QUERY_FILES.get(name, name)
    deps: list[str] = []
    _order(base, deps)
    body = sql_text(base)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(sql_text(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_strip(body)}\n)"


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.strip().splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    names = [n for n in READS if n not in QUERY_FILES.values()] + list(QUERY_FILES)
    return names
