"""Properties: histories never overlap, results do not depend on partitioning,
an incremental run equals a rebuild, and the keyed operators agree with plain
windows on random input."""

import os
import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators.history import integrity_problems
from cardflow.operators.keyed import day_bucket, neighbour_in_key, number_rows
from cardflow.plans import builds, history, staging
from cardflow.plans.pipeline import Pipeline
from cardflow.sources import landing
from cardflow.storage import TableStore


def test_built_histories_have_no_damaged_cards(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    for hist in (jobs.price_snapshot(spark, src), jobs.ban_snapshot(spark, src),
                 jobs.price_history_backfill(spark, src)):
        assert integrity_problems(hist, "card_id").count() == 0


def test_arbitrage_does_not_depend_on_partitioning(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.fact_arbitrage(spark, src).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = jobs.fact_arbitrage(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)


def test_daily_history_equals_a_rebuild_over_the_extended_log(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-", dir="/tmp"))
    base = Pipeline.from_dir(spark, src, store=store, store_staging=True)
    builds.build_all(base, quality=False)
    responses = landing.read_table(spark, src, landing.RESPONSES)
    builds.daily_run(base, responses, datetime(2025, 7, 15), quality=False).collect()
    incremental = history.stored_history(store, "price_snapshot")
    extended = landing.read_table(spark, src, landing.ENVELOPES).unionByName(
        store.read_appended("landing_appends", landing.ENVELOPE_SCHEMA))
    rebuilt_p = Pipeline(spark, extended, landing.read_table(spark, src, landing.PRICE_VERSIONS),
                         landing.read_table(spark, src, landing.BAN_VERSIONS))
    rebuilt = history.price_snapshot(rebuilt_p.price_versions, staging.stage_card_prices(rebuilt_p.flat_cards))
    assert incremental.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(incremental).count() == 0


_events = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 60 * 24 * 6), st.integers(0, 2)), min_size=1, max_size=60,
    unique_by=lambda e: (e[0], e[1]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(_events)
def test_neighbours_match_plain_windows_on_random_input(spark, events):
    base = datetime(2025, 1, 1)
    rows = [(k, base + timedelta(minutes=m), v) for k, m, v in events]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v long")
    w = Window.partitionBy("k").orderBy("t")
    expected = sorted(df.select("k", "t", F.lag("v").over(w), F.lead("v").over(w)).collect())
    got = neighbour_in_key(df, ["k"], ["t"], "v", "p", day_bucket("t"))
    got = neighbour_in_key(got, ["k"], ["t"], "v", "n", day_bucket("t"), direction="next")
    assert sorted(got.select("k", "t", "p", "n").collect()) == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=0, max_size=80))
def test_numbering_matches_a_sort_on_random_input(spark, values):
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.n for r in number_rows(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "n").collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {rid: i + 1 for i, (rid, _) in enumerate(order)}
