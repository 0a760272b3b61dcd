"""Whole builds: table counts agree with the single queries, a second daily run on the
same store adds nothing, and one after a stop completes it."""

import os
import tempfile
from datetime import datetime

import pytest

from cardflow import jobs
from cardflow.plans import builds, dimensions, history, staging
from cardflow.plans.pipeline import Pipeline
from cardflow.sources import landing
from cardflow.storage import TableStore


EXTENDED = ["flat_cards", "flat_card_sets", "flat_card_images", "price_snapshot", "ban_snapshot"]


def _contents(p):
    """The rows of the tables that a daily run extends, in a fixed order."""
    return {name: sorted(map(repr, getattr(p, name).collect())) for name in EXTENDED}


def test_daily_run_twice_adds_nothing(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="build-", dir="/tmp")
    first, second = (
        {r.table_name: r.row_count for r in jobs.incremental_build_run(spark, src, folder).collect()} for _ in range(2)
    )
    assert second.pop("skipped_envelopes") == jobs.ingest_saved_responses(spark, src).count()
    first.pop("skipped_envelopes")
    assert second == first
    # the log was parsed whole once, by the full build
    store = TableStore(spark, folder)
    assert len(store._folders("card_observations")) == 1
    # and staged once; each daily run only added its new rows
    for flat_table, stages in staging.STAGED.items():
        for name, stage in stages.items():
            assert {version for version, _ in store._folders(name)} == {0}
            assert sorted(map(repr, store.read(name).collect())) == sorted(map(repr, stage(store.read(flat_table)).collect()))


def test_daily_run_stopped_before_each_write_loses_nothing(spark, data_dir, monkeypatch):
    src = os.path.join(data_dir, "sf0.001")
    responses = landing.read_table(spark, src, landing.RESPONSES)
    day = datetime(2025, 7, 15)

    def build():
        p = Pipeline.from_dir(spark, src, store=TableStore(spark, tempfile.mkdtemp(prefix="build-", dir="/tmp")))
        before = _contents(p)
        return p, before

    whole, before = build()
    expected = _contents(builds.load_new_runs(whole, responses, day)[0])
    assert all(len(expected[name]) > len(before[name]) for name in EXTENDED[:4])

    stopped, _ = build()
    save = TableStore.save
    for allowed in range(1, 7):  # of the seven writes: log, parsed cards, three flat tables, two histories
        left = iter(range(allowed))

        def save_or_stop(*args, **kwargs):
            if next(left, None) is None:
                raise InterruptedError
            save(*args, **kwargs)

        monkeypatch.setattr(TableStore, "save", save_or_stop)
        with pytest.raises(InterruptedError):
            builds.load_new_runs(stopped, responses, day)
    monkeypatch.setattr(TableStore, "save", save)
    assert _contents(builds.load_new_runs(stopped, responses, day)[0]) == expected


def test_compacted_history_keeps_its_rows(spark, data_dir):
    p = Pipeline.from_dir(spark, os.path.join(data_dir, "sf0.001"),
                          store=TableStore(spark, tempfile.mkdtemp(prefix="build-", dir="/tmp")))
    before = sorted(map(repr, p.price_snapshot.collect()))
    assert sorted(map(repr, history.compact_history(p.store, "price_snapshot").collect())) == before


def test_full_build_counts_match_single_queries(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.full_refresh_build(spark, src).collect()}
    assert len(counts) == 18
    for name, query in [("flat_cards", jobs.flatten_cards), ("price_snapshot", jobs.price_snapshot),
                        ("fact_arbitrage", jobs.fact_arbitrage), ("dim_sets", jobs.dim_sets),
                        ("stage_card_images", jobs.stage_card_images)]:
        assert counts[name] == query(spark, src).count()


def test_card_dimension_counts_distinct_printings(spark, data_dir, monkeypatch):
    read, make = [], dimensions.dim_cards
    monkeypatch.setattr(dimensions, "dim_cards", lambda cards, sets, images: read.extend(sets.inputFiles()) or make(cards, sets, images))
    p = Pipeline.from_dir(spark, os.path.join(data_dir, "sf0.001"), store_staging=True,
                          store=TableStore(spark, tempfile.mkdtemp(prefix="build-", dir="/tmp")))
    found = builds.build_all(p, quality=False)["dim_cards"]
    assert read and all("/dim_sets/" in file for file in read)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, make(p.stage_cards, p.stage_card_sets, p.stage_card_images).collect()))
