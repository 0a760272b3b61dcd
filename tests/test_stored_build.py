"""A stored build that grows: equal to building anew, untouched days stay, stops do no harm."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.plans import builds, dimensions, stored_build
from cardflow.plans.pipeline import Pipeline
from cardflow.sources import landing
from cardflow.sources.schemas import BAN_HISTORY_SCHEMA, ENVELOPE_SCHEMA, PRICE_HISTORY_SCHEMA
from cardflow.storage import TableStore

AT = datetime(2025, 6, 1)


def _envelope(envelope_id, day, *cards):
    """A made-up envelope of (card id, price, set price) records."""
    data = [{"id": i, "name": f"Card {i}", "type": "Spell Card", "frameType": "spell", "archetype": "A",
             "card_prices": [{"cardmarket_price": price, "ebay_price": "9.00"}],
             "card_sets": [{"set_name": "S", "set_code": f"S-{i}", "set_rarity": "Common", "set_price": price}],
             "card_images": [{"id": i, "image_url": "u"}], "misc_info": [{"views": i, "viewsweek": i}]} for i, price in cards]
    return (envelope_id, "pre", "url", 200, json.dumps({"data": data}), datetime(2025, 5, day, 6), False)


FIRST = [_envelope("a", 1, (1, "1.00"), (2, "2.00")), _envelope("b", 2, (1, "1.50"))]
LATER = [_envelope("a", 4, (1, "1.75")), ("e", "pre", "url", 500, '{"error": "x"}', datetime(2025, 5, 4, 7), False)]  # id "a" comes back
LATE = [_envelope("c", 2, (1, "1.25"), (2, "3.00"))]


def _resume(spark, folder, rows):
    empty = [spark.createDataFrame([], s) for s in (PRICE_HISTORY_SCHEMA, BAN_HISTORY_SCHEMA)]
    p = Pipeline(spark, spark.createDataFrame(rows, ENVELOPE_SCHEMA), *empty, store=TableStore(spark, folder), as_of=AT,
                 store_staging=True)
    counts = dict(stored_build.resume(p).collect())
    return p, counts


def _contents(p):
    return {name: sorted(map(repr, getattr(p, name).collect())) for name in builds.BUILD_ORDER if name != "dim_date"}


def _files(folder, table, day):
    return {os.path.join(at, f) for at, _, names in os.walk(f"{folder}/{table}") for f in names
            if f"_day={day}" in at and f.endswith(".parquet")}


def test_growing_log_equals_a_new_build(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "store")
    _resume(spark, folder, FIRST)
    kept = _files(folder, "flat_cards", "2025-05-01")
    assert kept

    # stopped before a write in the middle, then repeated
    save, left = TableStore.save, iter(range(9))

    def save_or_stop(*args, **kwargs):
        if next(left, None) is None:
            raise InterruptedError
        save(*args, **kwargs)

    monkeypatch.setattr(TableStore, "save", save_or_stop)
    with pytest.raises(InterruptedError):
        _resume(spark, folder, FIRST + LATER)
    monkeypatch.setattr(TableStore, "save", save)
    p, counts = _resume(spark, folder, FIRST + LATER)
    expected = _contents(_resume(spark, str(tmp_path / "new"), FIRST + LATER)[0])
    assert _contents(p) == expected
    assert counts["flat_cards"] == 4 and counts["price_snapshot"] == 4
    assert _files(folder, "flat_cards", "2025-05-01") == kept

    # an envelope older than the newest loaded run takes its place in time
    p, _ = _resume(spark, folder, FIRST + LATER + LATE)
    assert _contents(p) == _contents(_resume(spark, str(tmp_path / "late"), FIRST + LATER + LATE)[0])
    assert _files(folder, "flat_cards", "2025-05-01") == kept
    same, counts = _resume(spark, folder, FIRST + LATER + LATE)
    assert _contents(same) == _contents(p)


def test_dimensions_are_made_from_reduced_rows(spark, tmp_path, monkeypatch):
    read = []
    for name in ("dim_sets", "dim_cards"):
        make = getattr(dimensions, name)
        monkeypatch.setattr(dimensions, name, lambda *rows, make=make: read.extend(f for r in rows for f in r.inputFiles()) or make(*rows))
    p, counts = _resume(spark, str(tmp_path), FIRST)
    assert counts["dim_sets"] == 3 and counts["dim_cards"] == 2
    assert read and not [f for f in read if "/stage_" in f]
    plain = Pipeline(spark, p.envelopes, p.price_versions, p.ban_versions, as_of=AT)  # reads whole staging tables
    for name in ("dim_sets", "dim_cards", "fact_arbitrage", "fact_popularity"):
        assert sorted(map(repr, getattr(p, name).collect())) == sorted(map(repr, getattr(plain, name).collect()))


def test_replaced_days_and_versions_are_removed_only_if_written_here(spark, tmp_path):
    store, day = TableStore(spark, str(tmp_path)), F.col("d")
    rows = lambda n: spark.createDataFrame([(f"2025-01-0{i}", n) for i in (1, 2, 3)], "d string, n int")
    store.replace_days("t", rows(1), day, {"2025-01-01", "2025-01-02", "2025-01-03"})
    TableStore(spark, str(tmp_path)).save("whole", rows(0))
    store.replace_days("t", rows(2).where("d > '2025-01-01'"), day, {"2025-01-02", "2025-01-03"})
    found = store.replace_days("t", rows(3).where("d = '2025-01-02'"), day, {"2025-01-02", "2025-01-03"})
    assert sorted(map(tuple, found.collect())) == [("2025-01-01", 1), ("2025-01-02", 3)]
    store.save("whole", rows(1))
    removed = store.remove_replaced(["t", "whole"])
    assert len([r for r in removed if "/t/" in r]) == 1  # the second write; the first still holds a day
    assert not any("/whole/" in r for r in removed)  # another object wrote that version
    assert sorted(map(tuple, store.read_days("t", found.schema).collect())) == sorted(map(tuple, found.collect()))


def test_flat_load_moves_returning_keys_and_can_be_repeated(spark, data_dir, tmp_path):
    source, folder = f"{data_dir}/odd", str(tmp_path / "store")
    loaded = [sorted(map(repr, jobs.incremental_flat_load(spark, source, folder).drop("flat_processed_ts").collect())) for _ in range(2)]
    assert loaded[0] == loaded[1]
    log = landing.read_table(spark, source, landing.ENVELOPES).where("entorno = 'pre'")
    packed = jobs.ingest_saved_responses(spark, source, store_dir=folder)
    assert packed.count() == packed.select("ingesta_id").distinct().count() == jobs.ingest_saved_responses(spark, source).count()
    newer = packed.where(F.col("ingesta_ts") > log.agg(F.max("ingesta_ts")).scalar())
    before = jobs.flatten_cards(spark, source)
    assert len(loaded[0]) == before.count() + Pipeline(spark, newer, None, None).flat_cards.count()

    store = TableStore(spark, str(tmp_path / "merge"))
    schema = "ingesta_id string, card_id long, ingesta_ts timestamp_ntz"
    old = spark.createDataFrame([("a", 1, datetime(2025, 1, 1)), ("b", 1, datetime(2025, 1, 2))], schema)
    store.replace_days("t", old, F.to_date("ingesta_ts"), {"2025-01-01", "2025-01-02"})
    back = spark.createDataFrame([("a", 1, datetime(2025, 1, 3))], schema)
    found = stored_build.merge_days(store, "t", back, ["ingesta_id", "card_id"])
    assert sorted((r.ingesta_id, r.ingesta_ts.day) for r in found.collect()) == [("a", 3), ("b", 2)]


def test_flat_load_parses_new_envelopes_once(spark, tmp_path, monkeypatch):
    log = lambda rows: spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    p = Pipeline(spark, log(FIRST), None, None, store=TableStore(spark, str(tmp_path / "store")), as_of=AT)
    log(FIRST[1:] + LATER).write.parquet(f"{tmp_path}/new_envelopes")
    merge, read = stored_build.merge_days, []
    monkeypatch.setattr(stored_build, "merge_days", lambda store, name, updates, keys: read.extend(updates.inputFiles()) or merge(store, name, updates, keys))
    found = stored_build.load_flat_tables(p, spark.read.parquet(f"{tmp_path}/new_envelopes"))
    assert read and not [f for f in read if "/new_envelopes/" in f]
    # the envelope of the newest stored day is not newer, and card 1 of envelope "a" moves to its new day
    assert sorted((r.ingesta_id, r.card_id, r.ingesta_ts.day) for r in found.collect()) == [("a", 1, 4), ("a", 2, 1), ("b", 1, 2)]
    assert p.store.read_days("flat_card_sets", p.flat_card_sets.schema).count() == 3


def test_newest_day_and_days_found_in_the_rows(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), "d date, n int"
    rows = lambda *found: spark.createDataFrame(found, schema)
    assert store.replace_days("t", rows(), F.col("d")).isEmpty() and not store.exists("t_days")  # no rows, nothing stored
    assert store.read_newest_day("t", rows().schema).isEmpty()
    store.replace_days("t", rows((date(2025, 1, 1), 1), (date(2025, 1, 2), 2), (date(2025, 1, 2), 2), (None, 9)), F.col("d"))
    store.replace_days("t", rows((date(2025, 1, 1), 3)), F.col("d"))
    assert [r.n for r in store.read_newest_day("t", rows().schema).collect()] == [2, 2]
    assert sorted(r.n for r in store.read_days("t", rows().schema).collect()) == [2, 2, 3]


def test_changed_days_are_found_in_one_reading_of_the_log(spark, tmp_path, monkeypatch):
    store, make, readings = TableStore(spark, str(tmp_path)), stored_build._log_days, []
    monkeypatch.setattr(stored_build, "_log_days", lambda *args: readings.append(args) or make(*args))

    def changes(rows):
        now, days, loaded_until = stored_build._changes(store, spark.createDataFrame(rows, ENVELOPE_SCHEMA))
        store.save("loaded_days", now)
        return sorted(days), loaded_until

    evening = [("d", "pre", "url", 200, "{}", datetime(2025, 5, 2, 20), False)]  # on the newest loaded day
    assert changes(FIRST) == (["2025-05-01", "2025-05-02"], None)
    assert changes(FIRST + evening) == (["2025-05-02"], datetime(2025, 5, 2, 6))
    assert changes(FIRST + evening) == ([], datetime(2025, 5, 2, 20))
    assert changes(FIRST + evening + LATE) == (["2025-05-02"], None)
    assert len(readings) == 4
