"""The whole pipeline over one landing log and its stored histories.

Tables are built on first use.  With a ``TableStore`` every stored layer (parsed
observations, flat tables, archetype lookup, histories, dimensions, facts) is
written once and read back, so later layers read Parquet instead of recomputing
the JSON parse; staging tables stay lazy projections of the stored flat tables.
Without a store everything stays lazy, which suits one-table queries.  With
``keep_only`` a store keeps just the named tables: a query that needs one table
stores what several later steps read (the parsed observations, the flat cards)
and its own result, and leaves single-use layers lazy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.plans import dimensions, facts, flat, history, staging
from cardflow.plans.flat import MarketMock
from cardflow.plans.quality_rules import (
    DIMENSION_RULES, FACT_RULES, FLAT_RULES, LANDING_RULES, SILVER_RULES, report,
)
from cardflow.sources import landing, lookups, schemas
from cardflow.storage import TableStore

DEFAULT_AS_OF = datetime(2025, 7, 1)


class Pipeline:
    """Every table of the pipeline as a lazily built attribute.

    ``envelopes`` is the landing log, ``price_versions`` and ``ban_versions`` the
    stored histories to extend; ``env`` selects the landing environment, ``as_of``
    is the processing date of the facts, ``processed_at`` the run time stamped on
    flat rows, and ``mock`` turns the market mock on.
    """

    def __init__(
        self,
        spark: SparkSession,
        envelopes: DataFrame,
        price_versions: DataFrame,
        ban_versions: DataFrame,
        store: TableStore | None = None,
        env: str = "pre",
        as_of: datetime = DEFAULT_AS_OF,
        processed_at: datetime | None = None,
        mock: MarketMock | None = None,
        calendar: tuple[date, date] = (dimensions.CALENDAR_START, dimensions.CALENDAR_END),
        store_observations: bool = True,
        store_staging: bool = False,
        keep_only: set[str] | None = None,
    ):
        self.spark = spark
        self.envelopes = envelopes
        self.price_versions = price_versions
        self.ban_versions = ban_versions
        self.store = store
        self.env = env
        self.as_of = as_of
        self.processed_at = processed_at or as_of
        self.mock = mock
        self.calendar = calendar
        self.store_observations = store_observations
        self.store_staging = store_staging
        self.keep_only = keep_only

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Pipeline":
        """A pipeline over the Parquet tables of ``source_dir``."""
        return cls(
            spark,
            landing.read_table(spark, source_dir, landing.ENVELOPES),
            landing.read_table(spark, source_dir, landing.PRICE_VERSIONS),
            landing.read_table(spark, source_dir, landing.BAN_VERSIONS),
            **kwargs,
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Stores ``df`` under ``name`` when the pipeline has a store (and, with
        ``keep_only``, when ``name`` is one of the tables to keep)."""
        if self.store is None or (self.keep_only is not None and name not in self.keep_only):
            return df
        return self.store.write(name, df)

    def use(self, name: str, df: DataFrame) -> "Pipeline":
        """Takes ``df`` as the table ``name`` instead of building it."""
        self.__dict__[name] = df
        return self

    def build(self, *names: str, max_workers: int = 4) -> "Pipeline":
        """Builds independent tables concurrently, as separate Spark jobs.

        The tables must not store a common dependency that is not built yet; build
        shared layers (``flat_cards``) first.
        """
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            for task in [pool.submit(getattr, self, name) for name in names]:
                task.result()
        return self

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        return self.keep(name, df) if self.store_staging else df

    # -- bronze -----------------------------------------------------------------
    @cached_property
    def landing(self) -> DataFrame:
        return landing.scan_landing(self.envelopes, self.env)

    @cached_property
    def observations(self) -> DataFrame:
        obs = flat.card_observations(self.landing)
        return self.keep("card_observations", obs) if self.store_observations else obs

    def _observations_for(self, fields: list[str]) -> DataFrame:
        """Stored observations when kept; otherwise a parse of just ``fields``."""
        if self.store_observations:
            return self.observations
        return flat.card_observations(self.landing, fields)

    @cached_property
    def flat_cards(self) -> DataFrame:
        obs = self._observations_for(schemas.CARD_FIELDS)
        return self.keep("flat_cards", flat.flatten_cards(obs, self.processed_at, self.mock))

    @cached_property
    def flat_card_sets(self) -> DataFrame:
        obs = self._observations_for(schemas.SET_FIELDS)
        return self.keep("flat_card_sets", flat.flatten_card_sets(obs, self.processed_at))

    @cached_property
    def flat_card_images(self) -> DataFrame:
        obs = self._observations_for(schemas.IMAGE_FIELDS)
        return self.keep("flat_card_images", flat.flatten_card_images(obs, self.processed_at))

    # -- silver -----------------------------------------------------------------
    @cached_property
    def stage_cards(self) -> DataFrame:
        return self._staged("stage_cards", staging.stage_cards(self.flat_cards))

    @cached_property
    def stage_card_prices(self) -> DataFrame:
        return self._staged("stage_card_prices", staging.stage_card_prices(self.flat_cards))

    @cached_property
    def stage_card_banlists(self) -> DataFrame:
        return self._staged("stage_card_banlists", staging.stage_card_banlists(self.flat_cards))

    @cached_property
    def stage_card_sets(self) -> DataFrame:
        return self._staged("stage_card_sets", staging.stage_card_sets(self.flat_card_sets))

    @cached_property
    def stage_card_images(self) -> DataFrame:
        return self._staged("stage_card_images", staging.stage_card_images(self.flat_card_images))

    # What dimensions and facts need of three staging tables.  A build that keeps smaller
    # tables with the same newest cards, printings and artworks uses those instead.
    @cached_property
    def newest_cards(self) -> DataFrame:
        return self.stage_cards

    @cached_property
    def printings(self) -> DataFrame:
        return self.stage_card_sets

    @cached_property
    def artworks(self) -> DataFrame:
        return self.stage_card_images

    @cached_property
    def ref_archetypes(self) -> DataFrame:
        return self.keep("ref_archetypes", staging.ref_archetypes(self.flat_cards))

    def lookup(self, name: str) -> DataFrame:
        return lookups.static_lookup(self.spark, name)

    # -- histories --------------------------------------------------------------
    def keep_history(self, name: str, df: DataFrame, staged: DataFrame) -> DataFrame:
        """Stores a history that ``staged`` was folded into, under the conditions of ``keep``."""
        if self.store is None or (self.keep_only is not None and name not in self.keep_only):
            return df
        return history.store_history(self.store, name, df, staged.agg(F.max("ingesta_ts")).scalar())

    @cached_property
    def price_snapshot(self) -> DataFrame:
        staged = self.stage_card_prices
        return self.keep_history("price_snapshot", history.price_snapshot(self.price_versions, staged), staged)

    @cached_property
    def ban_snapshot(self) -> DataFrame:
        staged = self.stage_card_banlists
        return self.keep_history("ban_snapshot", history.ban_snapshot(self.ban_versions, staged), staged)

    @cached_property
    def current_prices(self) -> DataFrame:
        return history.current_prices(self.price_snapshot)

    @cached_property
    def current_bans(self) -> DataFrame:
        return history.current_bans(self.ban_snapshot)

    # -- gold -------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self.keep("dim_date", dimensions.dim_date(self.spark, *self.calendar))

    @cached_property
    def dim_cards(self) -> DataFrame:
        return self.keep("dim_cards", dimensions.dim_cards(self.newest_cards, self.printings, self.artworks))

    @cached_property
    def dim_sets(self) -> DataFrame:
        return self.keep("dim_sets", dimensions.dim_sets(self.printings))

    @cached_property
    def dim_archetypes(self) -> DataFrame:
        return self.keep("dim_archetypes", dimensions.dim_archetypes(self.stage_cards, self.stage_card_banlists))

    @cached_property
    def fact_price_history(self) -> DataFrame:
        return self.keep(
            "fact_price_history", facts.fact_price_history(self.price_snapshot, self.dim_cards, self.dim_date)
        )

    @cached_property
    def fact_arbitrage(self) -> DataFrame:
        return self.keep("fact_arbitrage", facts.fact_arbitrage(
            self.current_prices, self.current_bans, self.newest_cards, self.dim_cards, self.dim_date, self.as_of
        ))

    @cached_property
    def fact_popularity(self) -> DataFrame:
        return self.keep("fact_popularity", facts.fact_popularity(
            self.stage_cards, self.current_bans, self.dim_cards, self.dim_archetypes, self.dim_date, self.as_of,
            self.newest_cards,
        ))

    # -- quality ----------------------------------------------------------------
    def landing_quality(self) -> DataFrame:
        return report(self.spark, {"card_envelopes": self.envelopes}, LANDING_RULES)

    def flat_quality(self) -> DataFrame:
        tables = {"flat_cards": self.flat_cards, "flat_card_sets": self.flat_card_sets,
                  "flat_card_images": self.flat_card_images}
        return report(self.spark, tables, FLAT_RULES)

    def silver_quality(self) -> DataFrame:
        tables = {
            "card_type_lookup": self.lookup("ref_card_types"),
            "race_lookup": self.lookup("ref_races"),
            "attribute_lookup": self.lookup("ref_attributes"),
            "ban_status_lookup": self.lookup("ref_ban_status"),
            "ref_archetypes": self.ref_archetypes,
            "stage_cards": self.stage_cards,
            "stage_card_prices": self.stage_card_prices,
            "stage_card_banlists": self.stage_card_banlists,
            "stage_card_sets": self.stage_card_sets,
            "stage_card_images": self.stage_card_images,
        }
        return report(self.spark, tables, SILVER_RULES)

    def dimension_quality(self) -> DataFrame:
        tables = {"dim_date": self.dim_date, "dim_cards": self.dim_cards, "dim_sets": self.dim_sets,
                  "dim_archetypes": self.dim_archetypes}
        return report(self.spark, tables, DIMENSION_RULES)

    def fact_quality(self) -> DataFrame:
        tables = {
            "fact_price_history": self.fact_price_history, "fact_arbitrage": self.fact_arbitrage,
            "fact_popularity": self.fact_popularity, "dim_cards": self.dim_cards,
            "dim_archetypes": self.dim_archetypes, "dim_date": self.dim_date,
        }
        return report(self.spark, tables, FACT_RULES)

    def quality(self) -> DataFrame:
        """All 197 rules over every layer."""
        return (
            self.landing_quality().unionByName(self.flat_quality()).unionByName(self.silver_quality())
            .unionByName(self.dimension_quality()).unionByName(self.fact_quality())
        )
