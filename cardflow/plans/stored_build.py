"""One stored build kept current over many runs.

Each run opens the tables that the run before stored and loads only what the landing log
gained since.  The log is compared day by day with what was loaded.  The rows of a day that
changed are made anew from all its envelopes and take the place of the day's stored rows, in
the flat tables and in staging; all other days keep their files.  A day's rows depend on the
log alone, so an envelope id that comes back on a later day replaces nothing, and a run that
stopped halfway can simply be repeated.

Newer runs are folded into the open versions of both histories.  If the log gained envelopes
older than that, the histories are built anew from the first stored ones.

Dimensions and facts are written anew each time, since their keys number all rows.  They are
made from the newest rows of each card, the distinct printings and the artworks.  These are
stored too, and newer runs are folded into them, so staged rows are not all read again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.incremental import is_after_high_water, rows_after_high_water, upsert_by_key
from cardflow.operators.keyed import latest_per_key, newest_rows
from cardflow.plans import flat, history, staging
from cardflow.plans.builds import BUILD_ORDER, MAX_CONCURRENT_JOBS, build_all, row_counts
from cardflow.plans.dimensions import DIM_SET_COLUMNS, LATEST_ORDER
from cardflow.plans.ingest import pack_envelopes
from cardflow.plans.pipeline import Pipeline
from cardflow.sources.landing import scan_landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA
from cardflow.storage import TableStore

HISTORIES = {
    "price_snapshot": (history.price_snapshot, "stage_card_prices", "price_versions"),
    "ban_snapshot": (history.ban_snapshot, "stage_card_banlists", "ban_versions"),
}
ARTWORK = ["card_id", "image_id", "is_main_artwork"]
# What dimensions and facts need of a staging table: its columns, and how rows are reduced.
# Reducing reduced rows together with new ones equals reducing all rows.
REDUCED = {
    "newest_cards": ("stage_cards", staging.STAGE_CARD_COLUMNS, lambda rows: newest_rows(rows, ["card_id"], LATEST_ORDER)),
    "printings": ("stage_card_sets", DIM_SET_COLUMNS, DataFrame.distinct),
    "artworks": ("stage_card_images", [*ARTWORK, *LATEST_ORDER, "image_url"],
                 lambda rows: latest_per_key(rows, ARTWORK, [*LATEST_ORDER, "image_url"])),
}


def _day() -> Column:
    return F.to_date("ingesta_ts").cast("string")


def _log_days(log: DataFrame, loaded_until: datetime | None) -> DataFrame:
    """Per day, what tells one state of the log from another: its envelopes, their checksum
    and the newest run.  ``older`` tells the same of the envelopes up to ``loaded_until``
    alone, so the log is read once.  Payloads are not read."""
    checksum = F.xxhash64("ingesta_id", "ingesta_ts", "http_status_code", "endpoint_url")

    def state(counts: Column) -> list[Column]:
        return [F.count_if(counts).alias("envelopes"), F.bit_xor(F.when(counts, checksum)).alias("checksum"),
                F.max(F.when(counts, F.col("ingesta_ts"))).alias("newest")]

    is_older = F.col("ingesta_ts") <= F.lit(loaded_until).cast("timestamp_ntz")
    return log.groupBy(_day().alias("day")).agg(*state(F.lit(True)), F.struct(*state(is_older)).alias("older"))


def _changes(store: TableStore, log: DataFrame) -> tuple[DataFrame, set[str], datetime | None]:
    """The state of the log by day, the days on which it differs from what was loaded and, if it
    only gained runs newer than all loaded ones, the time of the newest loaded one."""
    before = store.read("loaded_days") if store.exists("loaded_days") else None
    newest = None if before is None else before.agg(F.max("newest")).first()[0]
    found = store.write("log_days", _log_days(log, newest))
    now, older = found.drop("older"), found.where("older.envelopes > 0").select("day", "older.*")
    if before is None:
        return now, {row.day for row in now.select("day").collect()}, None
    only_newer = older.exceptAll(before).isEmpty() and before.exceptAll(older).isEmpty()
    differing = now.exceptAll(before).unionByName(before.exceptAll(now))
    return now, {row.day for row in differing.select("day").distinct().collect()}, newest if only_newer else None


def resume(p: Pipeline) -> DataFrame:
    """Brings the build in the store of ``p`` up to its landing log, processed at ``p.as_of``.

    Returns the stored tables' row counts.  Repeated on the same log it changes nothing.
    """
    store = p.store
    now, days, loaded_until = _changes(store, p.landing)
    log = p.landing.where(_day().isin(sorted(days)))
    # gathered by day once, for all the tables below
    by_day = flat.card_observations(log).withColumn("_day", _day()).hint("rebalance", "_day").drop("_day")
    observations = store.write("new_observations", by_day)
    flattened = {
        "flat_cards": flat.flatten_cards(observations, p.processed_at, p.mock),
        "flat_card_sets": flat.flatten_card_sets(observations, p.processed_at),
        "flat_card_images": flat.flatten_card_images(observations, p.processed_at),
    }
    tables = flattened | {
        staged: stage(flattened[name]) for name, stages in staging.STAGED.items() for staged, stage in stages.items()
    }

    def fold_history(name: str) -> DataFrame:
        fold, staged, first = HISTORIES[name]
        rows = getattr(p, staged)
        if loaded_until is None or not store.exists(name):
            until = rows.agg(F.max("ingesta_ts")).scalar()
            return history.store_history(store, name, fold(getattr(p, first), rows), until)
        before = history.open_versions(store, name)
        mark = before.agg(F.max("folded_until")).scalar()
        changed = store.read_days(staged, rows.schema, days)
        until = changed.agg(F.max("ingesta_ts")).scalar()
        fresh = changed.where(mark.isNull() | (F.col("ingesta_ts") > mark))
        return history.store_history(store, name, fold(before, fresh), F.greatest(mark, until), append=True)

    def fold_reduced(name: str) -> DataFrame:
        staged, columns, reduce = REDUCED[name]
        rows = getattr(p, staged)
        if loaded_until is not None and store.exists(name):
            before = store.read(name)
            last = F.lit(loaded_until).cast("timestamp_ntz")
            # rows that a stopped run left may hold more than was loaded
            if before.where(~F.col("folded_until").eqNullSafe(last)).isEmpty():
                fresh = store.read_days(staged, rows.schema, days).where(F.col("ingesta_ts") > last)
                rows = before.select(*columns).unionByName(fresh.select(*columns))
        until = now.agg(F.max("newest")).scalar()
        return store.write(name, reduce(rows.select(*columns)).withColumn("folded_until", until)).drop("folded_until")

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        stored = pool.map(lambda name: store.replace_days(name, tables[name], _day(), days, gathered=True), tables)
        for name, rows in zip(tables, stored, strict=True):
            p.use(name, rows)
        folds = {name: pool.submit(fold_history, name) for name in HISTORIES}
        folds |= {name: pool.submit(fold_reduced, name) for name in REDUCED}
        for name, fold in folds.items():
            p.use(name, fold.result())

    counts = store.write("row_counts", row_counts(build_all(p, quality=False)))
    store.save("loaded_days", now)  # last, so that a run stopped before starts over
    store.remove_replaced([*BUILD_ORDER, *REDUCED, "loaded_days", "log_days", "new_observations", "row_counts"])
    return counts


def merge_days(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merges ``updates`` into a table kept by day on ``keys`` and returns the table.

    Rewritten are the days of the updates and those on which a stored row has the first of
    their keys, the envelope; a row whose key comes back on a later day moves there.
    """
    # one row for each day and envelope is compared, not every stored row
    stored, fresh = (rows.select(_day().alias("day"), keys[0]).distinct() for rows in (store.read_days(name, updates.schema), updates))
    # an inner join, since Spark would move a semi-join below the grouping, to the rows
    returning = stored.join(fresh.select(keys[0]), keys[0]).select("day")
    days = {row.day for row in returning.unionByName(fresh.select("day")).distinct().collect()}
    merged = upsert_by_key(store.read_days(name, updates.schema, days), updates, keys)
    return store.replace_days(name, merged, _day(), days)


def load_flat_tables(p: Pipeline, envelopes: DataFrame) -> DataFrame:
    """Merges ``envelopes`` newer than each stored flat table into it; returns the flat cards.

    The first run on a store fills the tables from the landing log of ``p``.  Every table goes
    on from its own newest run, so a run after a stop completes what is missing.  That run lies
    in the table's newest day, and envelopes that any table lacks are parsed once for all three.
    """
    flatten = {
        "flat_cards": (lambda obs: flat.flatten_cards(obs, p.processed_at, p.mock), flat.FLAT_CARD_KEYS),
        "flat_card_sets": (lambda obs: flat.flatten_card_sets(obs, p.processed_at), flat.FLAT_SET_KEYS),
        "flat_card_images": (lambda obs: flat.flatten_card_images(obs, p.processed_at), flat.FLAT_IMAGE_KEYS),
    }

    def newest_day(name: str) -> DataFrame:
        if not p.store.exists(f"{name}_days"):
            p.store.replace_days(name, flatten[name][0](p.observations), _day())
        return p.store.read_newest_day(name, flatten[name][0](flat.card_observations(envelopes)).schema)

    def merge(name: str) -> DataFrame:
        rows, keys = flatten[name]
        return merge_days(p.store, name, rows(rows_after_high_water(observations, newest[name], "ingesta_ts")), keys)

    if not all(p.store.exists(f"{name}_days") for name in flatten):
        p.observations  # parsed once for all three
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        newest = dict(zip(flatten, pool.map(newest_day, flatten), strict=True))
        lacking = envelopes.where(reduce(or_, [is_after_high_water(rows, "ingesta_ts") for rows in newest.values()]))
        observations = p.store.write("new_observations", flat.card_observations(lacking))
        return list(pool.map(merge, flatten))[0]


def extended_log(store: TableStore, source_log: DataFrame) -> DataFrame:
    """The source's landing log with every envelope appended in this store."""
    return source_log.unionByName(store.read_appended("landing_appends", ENVELOPE_SCHEMA))


def append_packed(store: TableStore, packed: DataFrame) -> DataFrame:
    """Appends those envelopes that the store's landing log lacks; returns all it appended.

    Ids are made from the fetch and the envelope's number, so packing again adds nothing.
    """
    known = store.read_appended("landing_appends", ENVELOPE_SCHEMA).select("ingesta_id")
    store.save("landing_appends", packed.join(known, "ingesta_id", "left_anti").select(*packed.columns))
    return store.read_appended("landing_appends", ENVELOPE_SCHEMA)


def append_responses(store: TableStore, source_log: DataFrame, responses: DataFrame, env: str) -> DataFrame:
    """Appends saved responses newer than the landing log to it, as envelopes; returns the log."""
    landed = scan_landing(extended_log(store, source_log), env)
    store.save("landing_appends", rows_after_high_water(pack_envelopes(responses, env), landed, "ingesta_ts"))
    return extended_log(store, source_log)


def catch_up(first: Pipeline, runs: list[tuple[datetime | None, datetime]], responses: DataFrame, as_of: datetime) -> DataFrame:
    """Loads the log in several runs and the saved responses in a last one, into one store.

    ``runs`` has, for each run, the time before which envelopes count (None: all) and its
    processing time.  Returns ``run_no``, ``table_name``, ``row_count`` and ``added_rows``.
    """
    store, source = first.store, first.envelopes
    logs = [(source if before is None else source.where(F.col("ingesta_ts") < F.lit(before).cast("timestamp_ntz")), at)
            for before, at in runs]
    done = store.spark.createDataFrame([], "run_no int, table_name string, row_count long, added_rows long")
    earlier: dict[str, int] = {}
    for number in range(1, len(runs) + 2):
        log, at = logs[number - 1] if number <= len(runs) else (append_responses(store, source, responses, first.env), as_of)
        p = Pipeline(store.spark, log, first.price_versions, first.ban_versions, store=store, env=first.env, as_of=at,
                     mock=first.mock, calendar=first.calendar, store_staging=True)
        counts = dict(resume(p).collect())  # one row for each of the build's tables
        rows = [(number, name, n, n - earlier.get(name, 0)) for name, n in counts.items()]
        done = done.unionByName(store.spark.createDataFrame(rows, done.schema))
        earlier = counts
    return done
