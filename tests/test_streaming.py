"""Streams: the result equals the batch query, and a restart adds nothing."""

import os
import tempfile
from datetime import datetime

from cardflow import jobs
from cardflow.sources import landing
from cardflow.streaming import landing_flatten, response_ingest, snapshot_apply


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_flatten_stream_equals_batch_and_restart_adds_nothing(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = _fresh("stream-flat-")
    for _ in range(2):
        landing_flatten.flatten_stream(spark, src, "card_envelopes.parquet", f"{root}/t", f"{root}/c")
    got = landing_flatten.read_merged(spark, f"{root}/t", "flat_cards").drop("flat_processed_ts")
    expected = jobs.flatten_cards(spark, src).drop("flat_processed_ts")
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_snapshot_stream_equals_batch_snapshot(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = _fresh("stream-snap-")
    seed = landing.read_table(spark, src, landing.PRICE_VERSIONS)
    for _ in range(2):
        snapshot_apply.apply_stream(spark, src, "card_envelopes.parquet", seed, f"{root}/s", f"{root}/c")
    got = snapshot_apply.read_state(spark, f"{root}/s", seed)
    expected = jobs.price_snapshot(spark, src)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_response_stream_appends_each_envelope_once(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = _fresh("stream-resp-")
    for _ in range(2):
        response_ingest.ingest_stream(spark, src, "api_responses.parquet", f"{root}/l", f"{root}/c")
    got = response_ingest.read_appended(spark, f"{root}/l")
    expected = jobs.ingest_saved_responses(spark, src)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_snapshot_stream_over_several_batches_skips_only_late_runs(spark, data_dir, tmp_path):
    """Envelopes arriving as two files, newest first: the second batch's runs are all
    late, so the history equals the snapshot of the first file's runs alone."""
    from pyspark.sql import functions as F

    from cardflow.plans import history, staging
    from cardflow.plans.pipeline import Pipeline

    src = os.path.join(data_dir, "odd")
    envelopes = landing.read_table(spark, src, landing.ENVELOPES)
    cut = datetime(2025, 4, 1)
    inbox = tmp_path / "inbox"
    envelopes.where(F.col("ingesta_ts") >= F.lit(cut)).write.mode("append").parquet(str(inbox))
    seed = landing.read_table(spark, src, landing.PRICE_VERSIONS)
    root = _fresh("stream-late-")
    snapshot_apply.apply_stream(spark, str(inbox), "*.parquet", seed, f"{root}/s", f"{root}/c")
    envelopes.where(F.col("ingesta_ts") < F.lit(cut)).write.mode("append").parquet(str(inbox))
    snapshot_apply.apply_stream(spark, str(inbox), "*.parquet", seed, f"{root}/s", f"{root}/c")
    got = snapshot_apply.read_state(spark, f"{root}/s", seed)
    newer = envelopes.where(F.col("ingesta_ts") >= F.lit(cut))
    p = Pipeline(spark, newer, seed, seed)
    expected = history.price_snapshot(seed, staging.stage_card_prices(p.flat_cards))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_fetch_split_across_batches_is_packed_whole(spark, data_dir, tmp_path):
    """Every fetch's odd pages arrive in one file and its even pages in a later one:
    the envelopes equal packing the whole table at once."""
    from pyspark.sql import functions as F

    src = os.path.join(data_dir, "odd")
    responses = landing.read_table(spark, src, landing.RESPONSES)
    inbox = tmp_path / "responses"
    responses.where(F.col("page_no") % 2 == 1).write.mode("append").parquet(str(inbox))
    root = _fresh("stream-split-")
    response_ingest.ingest_stream(spark, str(inbox), "*.parquet", f"{root}/l", f"{root}/c")
    responses.where(F.col("page_no") % 2 == 0).write.mode("append").parquet(str(inbox))
    response_ingest.ingest_stream(spark, str(inbox), "*.parquet", f"{root}/l", f"{root}/c")
    got = response_ingest.read_appended(spark, f"{root}/l")
    expected = jobs.ingest_saved_responses(spark, src)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    for name in (landing.ENVELOPES, landing.RESPONSES):
        landing.read_table(spark, src, name).repartition(3).write.parquet(landing.table_path(str(tmp_path), name))
    for query in (jobs.streaming_landing_flatten, jobs.streaming_response_ingest):
        got, expected = query(spark, str(tmp_path)), query(spark, src)
        assert expected.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
