"""Laws the queries promise."""

import os

from cardflow import jobs
from cardflow.operators.incremental import rows_after_high_water, upsert_by_key
from cardflow.plans import flat, ingest
from cardflow.sources import landing


def test_environments_partition_the_landing_log(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    whole = landing.read_table(spark, src, landing.ENVELOPES)
    parts = jobs.scan_landing(spark, src, "pre").unionByName(jobs.scan_landing(spark, src, "pro")).unionByName(
        jobs.scan_landing(spark, src, "dev"))
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0


def test_incremental_flat_load_twice_changes_nothing(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    target = jobs.flatten_cards(spark, src)
    new = ingest.pack_envelopes(landing.read_table(spark, src, landing.RESPONSES))

    def load(table):
        fresh = rows_after_high_water(new, table, "ingesta_ts")
        rows = flat.flatten_cards(flat.card_observations(fresh), flat_processed(table))
        return spark.createDataFrame(upsert_by_key(table, rows, flat.FLAT_CARD_KEYS).collect(), table.schema)

    def flat_processed(table):
        return table.first().flat_processed_ts

    once = load(target)
    twice = load(once)
    assert once.count() > target.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_silver_report_agrees_with_the_fault_reports(spark, data_dir):
    from pyspark.sql import functions as F

    src = os.path.join(data_dir, "odd")
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in jobs.silver_quality_report(spark, src).collect()}
    unknown = {r.column_name: r.n for r in jobs.unknown_ban_status_values(spark, src)
               .groupBy("column_name").agg(F.sum("n_records").alias("n")).collect()}
    orphans = jobs.orphan_archetype_keys(spark, src).agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    assert report[("stage_card_banlists", "ban_tcg", "relationships")] == unknown.get("ban_tcg", 0)
    assert report[("stage_card_banlists", "ban_ocg", "relationships")] == unknown.get("ban_ocg", 0)
    assert report[("stage_cards", "archetype_id", "relationships")] == orphans
    assert len(report) == 69
