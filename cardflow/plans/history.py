"""Price and ban-list histories (type 2) of every card."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators import history as scd
from cardflow.operators.keyed import day_bucket, latest_per_key, neighbour_in_key
from cardflow.sources.schemas import BAN_COLUMNS, BAN_HISTORY_SCHEMA, PRICE_COLUMNS, PRICE_HISTORY_SCHEMA
from cardflow.storage import TableStore, path_exists, read_folders

PRICE_COPY = ["card_id", "ingesta_id", "ingesta_ts", "es_mock", *PRICE_COLUMNS, "best_sell_price", "price_margin_pct"]
BAN_COPY = ["card_id", "ingesta_id", "ingesta_ts", "es_mock", *BAN_COLUMNS, "is_banned_anywhere", "ban_penalty_tcg"]
PRICE_HISTORY_COLUMNS = [f.name for f in PRICE_HISTORY_SCHEMA.fields]
BAN_HISTORY_COLUMNS = [f.name for f in BAN_HISTORY_SCHEMA.fields]
HISTORY_SCHEMAS = {"price_snapshot": PRICE_HISTORY_SCHEMA, "ban_snapshot": BAN_HISTORY_SCHEMA}


def price_snapshot(history: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """The stored price history extended by every run of the staged prices; a
    version opens whenever a card's five prices change.

    Of several open versions that a damaged history holds for a card, the latest is the
    current one, and the others stay as they are stored; ``repair_histories`` ends them."""
    return scd.extend_history(history.select(*PRICE_HISTORY_COLUMNS), staged_prices, "card_id",
                              PRICE_COLUMNS, PRICE_COPY)


def ban_snapshot(history: DataFrame, staged_bans: DataFrame) -> DataFrame:
    """The stored ban history extended by every run; a version opens whenever the
    TCG, OCG or GOAT status changes (exact text)."""
    return scd.extend_history(history.select(*BAN_HISTORY_COLUMNS), staged_bans, "card_id",
                              BAN_COLUMNS, BAN_COPY)


def price_history_backfill(staged_prices: DataFrame) -> DataFrame:
    """The whole price history from the observations alone, in one pass."""
    empty = staged_prices.sparkSession.createDataFrame([], PRICE_HISTORY_SCHEMA)
    return price_snapshot(empty, staged_prices)


def ban_history_backfill(staged_bans: DataFrame) -> DataFrame:
    """The whole ban history from the observations alone, in one pass."""
    empty = staged_bans.sparkSession.createDataFrame([], BAN_HISTORY_SCHEMA)
    return ban_snapshot(empty, staged_bans)


PRINTING = ["card_id", "set_code", "set_rarity"]


def set_price_history(stage_sets: DataFrame) -> DataFrame:
    """The type-2 history of every printing's set price, from the staged printings alone.

    A printing is a distinct card, set code and rarity, nulls equal to each other; as one
    struct they compare that way in joins and windows too.  Per printing and run one row
    counts: the greatest envelope id, then the greatest price and set name.  A version opens
    with the first run and whenever the price changes.
    """
    rows = stage_sets.select(F.struct(*PRINTING).alias("printing"), "ingesta_ts", "ingesta_id", "set_price", "set_name")
    runs = latest_per_key(rows, ["printing", "ingesta_ts"], ["ingesta_id", "set_price", "set_name"]).checkpoint()
    day = day_bucket("ingesta_ts")
    runs = neighbour_in_key(runs, ["printing"], ["ingesta_ts"], F.struct("set_price"), "before", day)
    starts = runs.where(F.col("before").isNull() | ~F.col("before.set_price").eqNullSafe(F.col("set_price")))
    versions = neighbour_in_key(starts, ["printing"], ["ingesta_ts"], "ingesta_ts", "valid_to", day, direction="next")
    parts = [F.col("printing")[c].cast("string") for c in PRINTING]
    marked = [F.coalesce(F.concat(F.length(part).cast("string"), F.lit(":"), part), F.lit("null")) for part in parts]
    return versions.select(
        "printing.*", "set_name", "set_price", "ingesta_id", "ingesta_ts",
        F.md5(F.concat_ws("|", *marked, F.col("ingesta_ts").cast("string"))).alias("scd_id"),
        F.col("ingesta_ts").alias("valid_from"), "valid_to",
    )


def apply_price_run(history: DataFrame, staged_prices: DataFrame, run_ts: datetime, as_of: datetime) -> DataFrame:
    """Folds the staged prices of one ingestion run into the price history at ``as_of``."""
    batch = staged_prices.where(F.col("ingesta_ts") == F.lit(run_ts).cast("timestamp_ntz"))
    return scd.apply_batch(history.select(*PRICE_HISTORY_COLUMNS), batch, "card_id", PRICE_COLUMNS,
                           PRICE_COPY, as_of)


def current_prices(price_history: DataFrame) -> DataFrame:
    """The open price version of every card that has one."""
    return scd.current_versions(price_history, "card_id").select(
        "card_id", *PRICE_COLUMNS, "best_sell_price", "price_margin_pct", "valid_from"
    )


def current_bans(ban_history: DataFrame) -> DataFrame:
    """The open ban-list version of every card that has one."""
    return scd.current_versions(ban_history, "card_id").select(
        "card_id", *BAN_COLUMNS, "is_banned_anywhere", "ban_penalty_tcg", "valid_from"
    )


def history_integrity(histories: dict[str, DataFrame]) -> DataFrame:
    """(history, card_id, problem) for every damaged card of each named history."""
    out = None
    for name, hist in histories.items():
        part = scd.integrity_problems(hist, "card_id").select(
            F.lit(name).alias("history"), "card_id", "problem"
        )
        out = part if out is None else out.unionByName(part)
    return out


def repair_histories(histories: dict[str, DataFrame], keep) -> DataFrame:
    """Repairs the intervals of every named history; returns each remaining version with its
    stored and its repaired end.  ``keep(name, rows)`` stores a repaired history with all
    its columns and returns the stored rows."""
    out = None
    for name, hist in histories.items():
        rows = keep(name, scd.repaired_ends(hist, "card_id"))
        part = rows.select(
            F.lit(name).alias("history"), "card_id", "scd_id", "valid_from", "old_valid_to", "valid_to",
            (~F.col("old_valid_to").eqNullSafe(F.col("valid_to"))).alias("repaired"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def store_history(store: TableStore, name: str, versions: DataFrame, folded_until: Column,
                  append: bool = False) -> DataFrame:
    """Stores versions of the history ``name`` and returns the whole history.

    Closed versions never change again, and open ones (at most one per card) are written
    anew each time, so an appended part holds all open versions and those newly closed.
    Both are committed together, with the time of the newest run folded in.
    """
    rows = versions.withColumns({"folded_until": folded_until, "is_open": F.col("valid_to").isNull()})
    store.save(name, rows, append, partition_by=("is_open",))
    return stored_history(store, name)


def _stored_part(store: TableStore, name: str, folders: list[str], is_open: bool) -> DataFrame:
    paths = [f"{folder}/is_open={str(is_open).lower()}" for folder in folders]
    schema = T.StructType([*HISTORY_SCHEMAS[name], T.StructField("folded_until", T.TimestampNTZType())])
    return read_folders(store.spark, [p for p in paths if path_exists(store.spark, p)], schema)


def open_versions(store: TableStore, name: str) -> DataFrame:
    """The open versions of a stored history, with ``folded_until``."""
    return _stored_part(store, name, store.current_paths(name)[-1:], True)


def stored_history(store: TableStore, name: str) -> DataFrame:
    """A stored history, read whole."""
    closed = _stored_part(store, name, store.current_paths(name), False)
    return closed.unionByName(open_versions(store, name)).drop("folded_until")


def compact_history(store: TableStore, name: str) -> DataFrame:
    """Rewrites a history grown by daily runs as one new version."""
    mark = open_versions(store, name).agg(F.max("folded_until")).scalar()
    return store_history(store, name, stored_history(store, name), mark)
