"""Physical plans: built-in expressions only, one JSON parse, pushed filters,
pruned columns, and numbering that never funnels all rows into one partition."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardflow.operators.keyed import number_rows
from cardflow.plans import flat, ingest, reports
from cardflow.plans.pipeline import Pipeline
from cardflow.sources import landing

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy(spark, data_dir):
    return Pipeline.from_dir(spark, os.path.join(data_dir, "sf0.001"))


def test_no_python_in_any_plan(lazy, spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    frames = [
        lazy.flat_cards, lazy.flat_card_sets, lazy.stage_cards, lazy.stage_card_prices,
        lazy.stage_card_banlists, lazy.stage_card_sets, lazy.stage_card_images,
        reports.ingestion_run_summary(lazy.envelopes),
        ingest.pack_envelopes(landing.read_table(spark, src, landing.RESPONSES)),
        lazy.landing_quality(),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_flat_tables_parse_the_payload_once(lazy):
    for df in (lazy.flat_cards, lazy.flat_card_sets, lazy.flat_card_images):
        assert _plan(df).count("from_json(") == 1


def test_environment_filter_and_columns_reach_the_scan(spark, data_dir):
    envelopes = landing.read_table(spark, os.path.join(data_dir, "sf0.001"), landing.ENVELOPES)
    plan = _plan(flat.flatten_cards(flat.card_observations(landing.scan_landing(envelopes, "pre")),
                                    datetime(2025, 7, 1)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(entorno), EqualTo(entorno,pre)]" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "endpoint_url" not in read_schema and "http_status_code" not in read_schema


def test_numbering_keeps_rows_spread(spark):
    # adaptive execution merges small partitions; switch that off so the range
    # partitioning itself is what the test sees
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.range(0, 20000).select((F.col("id") % 7).alias("hot"), F.col("id")).repartition(8)
        numbered = number_rows(df, [F.col("hot").asc(), F.col("id").asc()], "n")
        sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(sizes) > 1 and max(r["count"] for r in sizes) < 20000 / 2
        assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 20000, 20000)
    finally:
        spark.conf.set(key, before)


def test_saved_pages_are_parsed_once(spark, data_dir):
    responses = landing.read_table(spark, os.path.join(data_dir, "sf0.001"), landing.RESPONSES)
    # the pages are parsed before the plan that counts and packs their records
    assert "from_json" not in _plan(ingest.pack_envelopes(responses))


def test_run_date_needs_no_join(lazy):
    from cardflow.plans import dimensions, facts

    cards = lazy.stage_cards.limit(0)
    calendar = dimensions.dim_date(lazy.spark)
    dated = cards.withColumn("fecha_sk", facts._run_date_key(calendar, datetime(2025, 7, 1)))
    assert "NestedLoop" not in _plan(dated)


def test_archetypes_read_staged_rows_once(spark, tmp_path, monkeypatch):
    from cardflow.plans import dimensions

    # made-up rows: repeated ones, missing values, and a tie of two attributes
    schema = "archetype_id string, card_id long, attribute_id string, race_id string"
    rows = [("A", 1, "WIND", None), ("A", 1, "WIND", None), ("A", 2, "FIRE", "Fish"), ("A", 2, "FIRE", "Aqua"), ("A", 2, None, "Fish"),
            ("A", None, None, "Aqua"), ("A", 3, None, "Fish"), ("B", None, None, None), (None, 4, "WIND", "Fish")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/stage_cards")
    bans = spark.createDataFrame([(1, "Limited"), (1, None), (2, "Forbidden"), (4, "Limited"), (None, "Forbidden")], "card_id long, ban_tcg string")

    numbered = []
    monkeypatch.setattr(dimensions, "number_rows", lambda df, *args: numbered.append(df) or number_rows(df, *args))
    found = dimensions.dim_archetypes(spark.read.parquet(f"{tmp_path}/stage_cards"), bans)
    assert sorted(map(tuple, found.collect())) == [(1, "A", 3, "FIRE", "Fish", True, True), (2, "B", 0, None, None, False, False)]
    assert not numbered[0].inputFiles()  # all joined parts come from the counted rows
