"""Whole builds: the full refresh from the landing log and the daily incremental run.

Layers run in dependency order (flat, staging, histories, dimensions, facts) and
the quality rules of each layer run, and are stored, right after it.  A full
build writes every table as a new version in the store, so a build stopped
halfway and started again rebuilds the same tables without touching what other
readers see.  A daily run appends new flat and staged rows and changed history
versions and writes new versions of everything else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.incremental import rows_after_high_water
from cardflow.plans import flat, history, staging
from cardflow.plans.ingest import pack_envelopes
from cardflow.plans.pipeline import Pipeline
from cardflow.sources.landing import scan_landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA
from cardflow.storage import TableStore

# Tables in dependency waves: a wave reads only tables of earlier waves, so the
# tables of one wave are built concurrently (separate Spark jobs sharing the
# cluster), each quality report alongside the wave after its layer.
BUILD_WAVES = [
    ["flat_cards", "flat_card_sets", "flat_card_images"],
    ["ref_archetypes", "stage_cards", "stage_card_prices", "stage_card_banlists", "stage_card_sets",
     "stage_card_images"],
    ["price_snapshot", "ban_snapshot", "dim_date", "dim_sets"],
    ["dim_cards", "dim_archetypes"],
    ["fact_price_history", "fact_arbitrage", "fact_popularity"],
]
BUILD_ORDER = [name for wave in BUILD_WAVES for name in wave]
QUALITY_AFTER_WAVE = {
    0: ("quality_landing_and_flat", lambda p: p.landing_quality().unionByName(p.flat_quality())),
    1: ("quality_silver", lambda p: p.silver_quality()),
    3: ("quality_dimensions", lambda p: p.dimension_quality()),
    4: ("quality_facts", lambda p: p.fact_quality()),
}
MAX_CONCURRENT_JOBS = 4


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted in one job."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def build_all(p: Pipeline, quality: bool = True, max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, DataFrame]:
    """Builds every table of ``p`` wave by wave, storing quality reports after each layer."""
    if not all(name in vars(p) for name in BUILD_WAVES[0]):
        p.observations  # parsed once, before the flat tables that read it
    built: dict[str, DataFrame] = {}
    pending_report = None
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for i, wave in enumerate(BUILD_WAVES):
            tasks = {name: pool.submit(getattr, p, name) for name in wave}
            if pending_report is not None:
                tasks[pending_report[0]] = pool.submit(p.keep, pending_report[0], pending_report[1](p))
            for name, task in tasks.items():
                result = task.result()
                if name in wave:
                    built[name] = result
            if "dim_sets" in wave:  # holds every printing once; staged rows repeat them in each run
                p.use("printings", built["dim_sets"])
            pending_report = QUALITY_AFTER_WAVE.get(i) if quality else None
        if pending_report is not None:
            p.keep(pending_report[0], pending_report[1](p))
    return built


def full_refresh(p: Pipeline, quality: bool = True) -> DataFrame:
    """Stores every layer from the landing log and stored histories; returns row counts."""
    return row_counts(build_all(p, quality))


def is_built(store: TableStore) -> bool:
    """Whether the store holds every table that a daily run extends."""
    return all(map(store.exists, [*BUILD_WAVES[0], "price_snapshot", "ban_snapshot"]))


def load_new_runs(previous: Pipeline, responses: DataFrame, as_of: datetime, size: int = 100) -> tuple[Pipeline, DataFrame]:
    """Steps 1 to 3 of the daily run; returns a pipeline over the extended tables and
    the envelopes skipped as late.

    Each table takes up from its own newest run, and each write is one commit, so a
    run that stopped after any of them is completed by the next one.
    """
    p0, store = previous, previous.store
    packed = pack_envelopes(responses, p0.env, size)
    # the landing log is the source log plus every envelope appended to this store
    log = p0.envelopes.unionByName(store.read_appended("landing_appends", ENVELOPE_SCHEMA))
    landed = scan_landing(log, p0.env)
    mark = landed.agg(F.max("ingesta_ts")).scalar()
    skipped = packed.where(mark.isNotNull() & (F.col("ingesta_ts") <= mark))
    store.save("landing_appends", rows_after_high_water(packed, landed, "ingesta_ts"))
    log = p0.envelopes.unionByName(store.read_appended("landing_appends", ENVELOPE_SCHEMA))

    p = Pipeline(
        p0.spark, log, p0.price_versions, p0.ban_versions, store=store, env=p0.env, as_of=as_of,
        processed_at=as_of, mock=p0.mock, calendar=p0.calendar, store_staging=p0.store_staging,
    )
    flatten = {
        "flat_cards": lambda obs: flat.flatten_cards(obs, as_of, p0.mock),
        "flat_card_sets": lambda obs: flat.flatten_card_sets(obs, as_of),
        "flat_card_images": lambda obs: flat.flatten_card_images(obs, as_of),
    }
    # Staging tables have one row for each flat row, so stored ones grow with the flat tables.
    tables = flatten | {
        staged: lambda obs, stage=stage, rows=flatten[name]: stage(rows(obs))
        for name, stages in staging.STAGED.items() for staged, stage in stages.items()
        if p0.store_staging and store.exists(staged)
    }
    # The newest run of every table is read once, for the parse and all appends.
    newest = [store.read(name).agg(F.max("ingesta_ts")).scalar().cast("string").alias(name) for name in tables]
    marks = p0.spark.range(1).select(*newest).first().asDict()
    is_new = {name: F.lit(True) if m is None else F.col("ingesta_ts") > F.lit(m).cast("timestamp_ntz") for name, m in marks.items()}
    # parsed once for all tables
    observations = store.write(
        "new_observations", flat.card_observations(p.landing.where(reduce(or_, is_new.values())))
    )
    # Every loaded envelope is newer than every stored row, and its id is derived
    # from its own fetch, so no stored row shares a merge key with a loaded row:
    # the keyed merge into the flat tables is an append, and stored files stay put.
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        stored = pool.map(lambda name: store.append(name, tables[name](observations.where(is_new[name]))), tables)
        for name, rows in zip(tables, stored, strict=True):
            p.use(name, rows)
    # Only open versions can change, so the new runs are folded into them alone.
    for name, fold, stage in [
        ("price_snapshot", history.price_snapshot, staging.stage_card_prices),
        ("ban_snapshot", history.ban_snapshot, staging.stage_card_banlists),
    ]:
        before = history.open_versions(store, name)
        mark = before.agg(F.max("folded_until")).scalar()
        staged = stage(p.flat_cards.where(mark.isNull() | (F.col("ingesta_ts") > mark)))
        until = F.greatest(mark, staged.agg(F.max("ingesta_ts")).scalar())
        p.use(name, history.store_history(store, name, fold(before, staged), until, append=True))
    return p, skipped


def daily_run(
    previous: Pipeline,
    responses: DataFrame,
    as_of: datetime,
    size: int = 100,
    quality: bool = True,
) -> DataFrame:
    """The daily incremental run on top of the build in the store of ``previous``.

    1. Pack the saved responses into envelopes and keep only those strictly after
       the newest envelope already landed for the environment; the others are late
       and skipped.  The kept envelopes are appended to the landing log.
    2. Parse the envelopes that a flat or staging table lacks, and append their rows to it.
    3. Fold the new runs into the open versions of both stored histories (they are
       all later than every run applied before, so this equals rebuilding the
       histories).
    4. Rebuild dimensions and facts from the extended tables at ``as_of``.

    Returns the stored tables' row counts plus ``skipped_envelopes``.  Run again on
    the same store with the same responses, it adds no rows; after a stop, it adds
    those still missing.
    """
    p, skipped = load_new_runs(previous, responses, as_of, size)
    skipped_count = skipped.agg(
        F.lit("skipped_envelopes").alias("table_name"), F.count(F.lit(1)).alias("row_count")
    )
    return row_counts(build_all(p, quality)).unionByName(skipped_count)
