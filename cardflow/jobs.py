"""Runnable queries: each takes ``(spark, source_dir)``, where ``source_dir`` holds
the landing log (``card_envelopes``), saved responses (``api_responses``) and the
stored histories (``price_versions``, ``ban_versions``) as Parquet, and returns a
DataFrame.

Queries that store tables write them under a fresh folder of the shared
checkpoint folder and return the stored rows; the others return lazy plans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.plans import builds, dimensions, facts, flat, history, ingest, market_reports, quarantine, reports, stored_build
from cardflow.plans.flat import MarketMock
from cardflow.plans.pipeline import DEFAULT_AS_OF, Pipeline
from cardflow.sources import landing, lookups
from cardflow.storage import TableStore, new_run_dir
from cardflow.streaming import landing_flatten, price_alerts, response_ingest, snapshot_apply

# The processing time of the single-run history fold, and the run it folds.
LATEST_RUN_TS = datetime(2025, 5, 26, 6, 1, 25)


# Layers read by several later steps of a query, worth storing once.
SHARED_LAYERS = {"card_observations", "flat_cards"}


def _stored(spark: SparkSession, source_dir: str, job: str, keep: set[str] | None = None, **kwargs) -> Pipeline:
    """A pipeline writing under a fresh folder; with ``keep`` only the shared layers
    and the named tables are stored."""
    store = TableStore(spark, new_run_dir(spark, job))
    keep_only = None if keep is None else SHARED_LAYERS | keep
    return Pipeline.from_dir(spark, source_dir, store=store, keep_only=keep_only, **kwargs)


def _lazy(spark: SparkSession, source_dir: str, **kwargs) -> Pipeline:
    return Pipeline.from_dir(spark, source_dir, store=None, **kwargs)


# -- landing and flat ------------------------------------------------------------

def scan_landing(spark: SparkSession, source_dir: str, env: str = "pre") -> DataFrame:
    return landing.scan_landing(landing.read_table(spark, source_dir, landing.ENVELOPES), env)


def flatten_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "flatten_cards", store_observations=False).flat_cards


def flatten_card_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "flatten_card_sets", store_observations=False).flat_card_sets


def flatten_card_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "flatten_card_images", store_observations=False).flat_card_images


def mock_market_noise(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    return _stored(spark, source_dir, "mock_market_noise", store_observations=False,
                   mock=MarketMock(seed=seed)).flat_cards


# -- staging -----------------------------------------------------------------------

def stage_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).stage_cards


def stage_card_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).stage_card_prices


def stage_card_banlists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).stage_card_banlists


def stage_card_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).stage_card_sets


def stage_card_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).stage_card_images


def ref_archetypes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "ref_archetypes", store_observations=False).ref_archetypes.orderBy("archetype_id")


def latest_card_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.latest_card_rows(_lazy(spark, source_dir).stage_cards)


def card_type_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card-type lookup with how many staged rows and cards use each type."""
    p = _lazy(spark, source_dir)
    return reports.lookup_usage(lookups.card_types(spark), "card_type_id", p.stage_cards, "card_type_id")


def race_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The race lookup with how many staged rows and cards use each race."""
    p = _lazy(spark, source_dir)
    return reports.lookup_usage(lookups.races(spark), "race_id", p.stage_cards, "race_id")


# -- histories -----------------------------------------------------------------------

def price_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "price_snapshot", keep={"price_snapshot"}, store_observations=False).price_snapshot


def ban_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "ban_snapshot", keep={"ban_snapshot"}, store_observations=False).ban_snapshot


def price_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "price_history_backfill", store_observations=False)
    return p.keep("price_history", history.price_history_backfill(p.stage_card_prices))


def ban_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "ban_history_backfill", store_observations=False)
    return p.keep("ban_history", history.ban_history_backfill(p.stage_card_banlists))


def scd2_apply_latest_run(spark: SparkSession, source_dir: str, run_ts: datetime = LATEST_RUN_TS,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    p = _stored(spark, source_dir, "scd2_apply_latest_run", store_observations=False)
    return p.keep("price_history", history.apply_price_run(p.price_versions, p.stage_card_prices, run_ts, as_of))


def current_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "current_prices", keep={"price_snapshot"}, store_observations=False).current_prices


def current_bans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "current_bans", keep={"ban_snapshot"}, store_observations=False).current_bans


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history_integrity({
        "price_versions": landing.read_table(spark, source_dir, landing.PRICE_VERSIONS),
        "ban_versions": landing.read_table(spark, source_dir, landing.BAN_VERSIONS),
    })


def repair_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repairs and stores both stored histories; one row per remaining version."""
    store = TableStore(spark, new_run_dir(spark, "repair_histories"))
    names = (landing.PRICE_VERSIONS, landing.BAN_VERSIONS)
    return history.repair_histories({name: landing.read_table(spark, source_dir, name) for name in names}, store.write)


# -- dimensions and facts -------------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension with the landed envelopes and ingestion runs of each day."""
    log = landing.scan_landing(landing.read_table(spark, source_dir, landing.ENVELOPES))
    return dimensions.calendar_usage(dimensions.dim_date(spark), log)


def dim_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "dim_cards", keep={"dim_cards"}).dim_cards


def dim_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "dim_sets", keep={"dim_sets", "flat_card_sets"}, store_observations=False).dim_sets


def dim_archetypes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "dim_archetypes", keep={"dim_archetypes"}, store_observations=False).dim_archetypes


def fact_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "fact_price_history", keep={"fact_price_history"})
    p.flat_cards
    return p.build("price_snapshot", "dim_cards", "dim_date").fact_price_history


def fact_arbitrage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "fact_arbitrage", keep={"fact_arbitrage"})
    p.flat_cards
    return p.build("price_snapshot", "ban_snapshot", "dim_cards", "dim_date").fact_arbitrage


def fact_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "fact_popularity", keep={"fact_popularity"})
    p.flat_cards
    return p.build("ban_snapshot", "dim_cards", "dim_archetypes", "dim_date").fact_popularity


def arbitrage_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.arbitrage_band_summary(_stored(spark, source_dir, "arbitrage_band_summary", keep={"fact_arbitrage"}).fact_arbitrage)


def set_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price history of every printing."""
    p = _stored(spark, source_dir, "set_price_history", keep={"set_price_history"}, store_observations=False)
    return p.keep("set_price_history", history.set_price_history(p.stage_card_sets))


def collection_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collections, as ``orders`` and ``lineitem`` hold them, valued per set and rarity."""
    p = _stored(spark, source_dir, "collection_valuation", keep={"flat_card_sets", "dim_sets", "set_price_history"},
                store_observations=False)
    prices = p.keep("set_price_history", history.set_price_history(p.stage_card_sets))
    orders, items = (landing.read_table(spark, source_dir, t) for t in ("orders", "lineitem"))
    return market_reports.collection_valuation(market_reports.holdings(orders, items, p.dim_sets), p.dim_sets, prices)


def set_rarity_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.set_rarity_valuation(_lazy(spark, source_dir).stage_card_sets)


# -- reports and quality ----------------------------------------------------------------

def ingestion_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ingestion_run_summary(landing.read_table(spark, source_dir, landing.ENVELOPES))


def duplicate_envelope_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_envelope_ids(landing.read_table(spark, source_dir, landing.ENVELOPES))


def unknown_ban_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = [s for s, _ in lookups.BAN_STATUSES]
    return reports.unknown_ban_status_values(_lazy(spark, source_dir).stage_card_banlists, ids)


def orphan_archetype_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "orphan_archetype_keys", store_observations=False)
    return reports.orphan_archetype_keys(p.stage_cards, p.ref_archetypes)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.not_null_violations(_lazy(spark, source_dir).stage_cards)


def landing_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lazy(spark, source_dir).landing_quality()


def flat_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "flat_quality_report").flat_quality()


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "silver_quality_report").silver_quality()


def dimension_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "dimension_quality_report").dimension_quality()


def fact_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, source_dir, "fact_quality_report").fact_quality()


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _stored(spark, source_dir, "quality_report")
    builds.build_all(p, quality=False)
    return p.quality()


# -- ingestion, incremental loads and whole builds ---------------------------------------

FULL_REFRESH_AS_OF = DEFAULT_AS_OF
DAILY_RUN_AS_OF = datetime(2025, 7, 15)


def ingest_saved_responses(spark: SparkSession, source_dir: str, env: str = "pre", size: int = 100,
                           store_dir: str | None = None) -> DataFrame:
    """Packs saved responses into envelopes and appends them to the landing log in
    ``store_dir``; a rerun there appends none twice."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "ingest_saved_responses"))
    responses = landing.read_table(spark, source_dir, landing.RESPONSES)
    return stored_build.append_packed(store, ingest.pack_envelopes(responses, env, size))


def incremental_flat_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flat tables in ``store_dir`` merged with the newly ingested envelopes past their
    high-water mark.  Only touched dates are rewritten, and a rerun changes nothing."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "incremental_flat_load"))
    p = Pipeline.from_dir(spark, source_dir, store=store)
    responses = landing.read_table(spark, source_dir, landing.RESPONSES)
    return stored_build.load_flat_tables(p, stored_build.append_packed(store, ingest.pack_envelopes(responses, p.env)))


def quarantine_landing(spark: SparkSession, source_dir: str, env: str = "pre") -> DataFrame:
    """Stores the envelopes of all environments that cannot be flattened, each with its
    reason, and the flat tables of all others of ``env``; returns the former."""
    store = TableStore(spark, new_run_dir(spark, "quarantine_landing"))
    log = landing.read_table(spark, source_dir, landing.ENVELOPES)
    quarantine.flat_tables(landing.scan_landing(log, env), DEFAULT_AS_OF, store.write)
    return store.write("quarantine", quarantine.faulty_envelopes(log))


def full_refresh_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores every layer; one row per stored table with its row count."""
    p = _stored(spark, source_dir, "full_refresh_build", as_of=FULL_REFRESH_AS_OF, store_staging=True)
    return builds.full_refresh(p)


def incremental_build_run(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The daily run over the saved responses at the daily processing time.

    It extends the build stored in ``store_dir``.  Without one there, or without a
    folder, a full build comes first.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "incremental_build_run"))
    p = Pipeline.from_dir(spark, source_dir, store=store, as_of=FULL_REFRESH_AS_OF, store_staging=True)
    if not builds.is_built(store):
        builds.build_all(p, quality=False)
    responses = landing.read_table(spark, source_dir, landing.RESPONSES)
    return builds.daily_run(p, responses, DAILY_RUN_AS_OF)


# Monthly catch-up of one store: envelopes before the first time count at the second.
CATCH_UP_RUNS = [
    (datetime(2025, 3, 1), datetime(2025, 3, 1)),
    (datetime(2025, 5, 1), datetime(2025, 5, 1)),
    (None, DEFAULT_AS_OF),
]


def resume_stored_build(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keeps one stored build current over four runs, the last with the saved responses.

    Each run loads only what the landing log gained; one row per run and table.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "resume_stored_build"))
    first = Pipeline.from_dir(spark, source_dir, store=store)
    responses = landing.read_table(spark, source_dir, landing.RESPONSES)
    return stored_build.catch_up(first, CATCH_UP_RUNS, responses, DAILY_RUN_AS_OF)


# -- streaming ---------------------------------------------------------------------------

def streaming_landing_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat cards kept current by a checkpointed stream over the landing log."""
    root = new_run_dir(spark, "streaming_landing_flatten")
    landing_flatten.flatten_stream(spark, source_dir, f"{landing.ENVELOPES}.parquet", f"{root}/tables",
                                   f"{root}/checkpoint", processed_at=DEFAULT_AS_OF)
    return landing_flatten.read_merged(spark, f"{root}/tables", "flat_cards").select(*flat.FLAT_CARD_COLUMNS)


def streaming_response_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelopes appended to the landing log by a checkpointed stream of saved responses."""
    root = new_run_dir(spark, "streaming_response_ingest")
    response_ingest.ingest_stream(spark, source_dir, f"{landing.RESPONSES}.parquet", f"{root}/landing",
                                  f"{root}/checkpoint")
    return response_ingest.read_appended(spark, f"{root}/landing")


def streaming_snapshot_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price history after a checkpointed stream of landing envelopes folded into it."""
    root = new_run_dir(spark, "streaming_snapshot_apply")
    seed = landing.read_table(spark, source_dir, landing.PRICE_VERSIONS)
    snapshot_apply.apply_stream(spark, source_dir, f"{landing.ENVELOPES}.parquet", seed, f"{root}/state",
                                f"{root}/checkpoint")
    return snapshot_apply.read_state(spark, f"{root}/state", seed)


def streaming_price_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run in which a card was cheaper than ever before, after a checkpointed stream of
    the landing log."""
    root = new_run_dir(spark, "streaming_price_alerts")
    earlier = landing.read_table(spark, source_dir, landing.PRICE_VERSIONS)
    price_alerts.watch(spark, source_dir, f"{landing.ENVELOPES}.parquet", earlier, f"{root}/state", f"{root}/checkpoint")
    return price_alerts.read_alerts(spark, f"{root}/state")


# -- further reports of the price and arbitrage data ---------------------------------------

def price_volatility_by_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions and the largest buy-price move between consecutive versions, per card."""
    p = _stored(spark, source_dir, "price_volatility_by_card", keep={"price_snapshot"}, store_observations=False)
    return facts.price_volatility_by_card(p.price_snapshot)


def arbitrage_by_archetype(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arbitrage fact rolled up per archetype."""
    p = _stored(spark, source_dir, "arbitrage_by_archetype", keep={"fact_arbitrage"})
    return facts.arbitrage_by_archetype(p.fact_arbitrage, p.dim_cards)


def attribute_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attribute lookup with how many staged rows and cards use each attribute."""
    p = _lazy(spark, source_dir)
    return reports.lookup_usage(lookups.attributes(spark), "attribute_id", p.stage_cards, "attribute_id")


def ban_status_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ban-status lookup with how many staged rows and cards carry each TCG status
    (a missing status counts as Unlimited)."""
    bans = _lazy(spark, source_dir).stage_card_banlists.withColumn(
        "_status", F.coalesce(F.col("ban_tcg"), F.lit("Unlimited"))
    )
    return reports.lookup_usage(lookups.ban_statuses(spark), "ban_status_id", bans, "_status")


def ban_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean weekly views and price of a card before and after each change of its TCG status."""
    p = _stored(spark, source_dir, "ban_change_impact", keep={"ban_snapshot"}, store_observations=False)
    return market_reports.ban_change_impact(p.ban_snapshot, p.flat_cards)


def monthly_price_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, closing, lowest, highest and mean Cardmarket price per card and month."""
    p = _stored(spark, source_dir, "monthly_price_evolution", keep={"price_snapshot"}, store_observations=False)
    return market_reports.monthly_price_evolution(p.price_snapshot, p.as_of)


def archetype_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The median Cardmarket price of every archetype's cards in each ingestion run."""
    return market_reports.archetype_price_index(
        _stored(spark, source_dir, "archetype_price_index", store_observations=False).flat_cards
    )


# Month starts at which the arbitrage ranking is tested; cards are sold one month later.
BACKTEST_DATES = [datetime(2025, month, 1) for month in range(2, 7)]


def arbitrage_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected and realised margins of the arbitrage ranking at past month starts."""
    p = _stored(spark, source_dir, "arbitrage_backtest", store_observations=False)
    is_open = F.col("valid_to").isNull()
    prices = history.price_snapshot(p.price_versions.where(is_open), p.stage_card_prices)
    bans = history.ban_snapshot(p.ban_versions.where(is_open), p.stage_card_banlists)
    return market_reports.arbitrage_backtest(prices, bans, p.stage_cards, BACKTEST_DATES)
