"""Packing saved responses into envelopes, incremental marks and keyed merges."""

import json
from datetime import datetime

import pytest

from cardflow.operators.incremental import SchemaDriftError, rows_after_high_water, sync_columns, upsert_by_key
from cardflow.plans.ingest import pack_envelopes
from cardflow.sources import landing

FETCH = datetime(2025, 7, 1, 6, 0)
URL = "https://api.example.test/cards?misc=yes"


def _page(resp_id, page_no, ids, status=200, fetched=FETCH):
    # a made-up saved response page: records are invented cards with an id and a name
    body = json.dumps({"data": [{"id": i, "name": f"card {i}"} for i in ids]}) if ids is not None else \
        json.dumps({"error": "rate limited"})
    return (resp_id, fetched, page_no, URL, status, body)


def test_250_records_give_100_100_50(spark):
    pages = [_page(1, 1, range(0, 120)), _page(2, 2, range(120, 250)), _page(3, 3, None, 429),
             _page(4, 2, range(120, 250)), _page(5, 4, [])]
    df = spark.createDataFrame(pages, "response_id long, fetched_at timestamp_ntz, page_no long, "
                                      "endpoint_url string, http_status_code long, body string")
    rows = pack_envelopes(df, "pre", 100).collect()
    payloads = sorted((json.loads(r.raw_payload)["data"] for r in rows), key=lambda d: d[0]["id"])
    assert [len(p) for p in payloads] == [100, 100, 50]
    assert [c["id"] for p in payloads for c in p] == list(range(250))
    assert {(r.entorno, r.http_status_code, r.ingesta_ts, r.es_mock, r.endpoint_url) for r in rows} == {
        ("pre", 200, FETCH, False, URL)}
    assert len({r.ingesta_id for r in rows}) == 3


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    src = spark.createDataFrame([(1, datetime(2025, 1, d)) for d in (1, 2, 3)], "k long, ts timestamp_ntz")
    target = spark.createDataFrame([(9, datetime(2025, 1, 2))], "k long, ts timestamp_ntz")
    empty = spark.createDataFrame([], "k long, ts timestamp_ntz")
    assert [r.ts.day for r in rows_after_high_water(src, target, "ts").collect()] == [3]
    assert rows_after_high_water(src, empty, "ts").count() == 3


def test_upsert_replaces_matching_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old"), ("b", None, "keep"), ("c", 2, "keep")],
                                   "id string, k long, v string")
    updates = spark.createDataFrame([("a", 1, "new"), ("a", 1, "new2"), ("b", None, "added")],
                                    "id string, k long, v string")
    once = upsert_by_key(target, updates, ["id", "k"])
    twice = upsert_by_key(spark.createDataFrame(once.collect(), once.schema), updates, ["id", "k"])
    assert sorted(r.v for r in once.collect()) == ["added", "keep", "keep", "new", "new2"]
    # a null key part never matches, so the replayed null-key row is added again
    assert sorted(r.v for r in twice.collect()) == ["added", "added", "keep", "keep", "new", "new2"]


def test_sync_columns_policies(spark):
    old = spark.createDataFrame([(1, "x", 5)], "id long, gone string, level long")
    new = spark.createDataFrame([(2, 7, "n")], "id long, level int, extra string")
    t, u = sync_columns(old, new, "sync_all_columns")
    assert t.schema == u.schema and t.columns == ["id", "level", "extra"]
    assert t.first().asDict() == {"id": 1, "level": 5, "extra": None}
    t, u = sync_columns(old, new, "append_new_columns")
    assert t.columns == ["id", "gone", "level", "extra"] and dict(u.dtypes)["level"] == "bigint"
    t, u = sync_columns(old, new, "ignore")
    assert u.columns == ["id", "gone", "level"]
    with pytest.raises(SchemaDriftError):
        sync_columns(old, new, "fail")
    same, _ = sync_columns(old, old, "fail")
    assert same.columns == old.columns


def test_response_files_give_their_records(spark, tmp_path):
    # made-up saved responses: one page with two records, one error body
    (tmp_path / "page1.json").write_text('{"data": [{"id": 1, "extra": {"k": null}}, {"id": 2}]}')
    (tmp_path / "page2.json").write_text('{"error": "rate limited"}')
    from cardflow.sources.responses import read_response_files

    rows = read_response_files(spark, str(tmp_path)).collect()
    assert sorted((r.pos, json.loads(r.record)["id"]) for r in rows) == [(0, 1), (1, 2)]
    assert json.loads(sorted(rows, key=lambda r: r.pos)[0].record)["extra"] == {"k": None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_packed_envelopes_match_a_plain_numbering(spark, data_dir, scale):
    import os

    import duckdb

    from cardflow import jobs

    src = os.path.join(data_dir, scale)
    con = duckdb.connect()
    expected = con.execute(f"""
        WITH pages AS (
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY fetched_at, page_no ORDER BY response_id) AS k
                FROM read_parquet('{src}/api_responses.parquet')) WHERE k = 1
        ), recs AS (
            SELECT fetched_at, page_no, endpoint_url,
                   unnest(json_extract(body, '$.data[*]')) AS rec,
                   unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
            FROM pages WHERE json_array_length(body, '$.data') > 0
        ), numbered AS (
            SELECT *, row_number() OVER (PARTITION BY fetched_at ORDER BY page_no, pos) AS n FROM recs
        )
        SELECT fetched_at, endpoint_url, (n - 1) // 100 AS env, list(rec::VARCHAR ORDER BY n) AS recs
        FROM numbered GROUP BY ALL
    """).fetchall()
    want = sorted((ts, url, json.dumps([json.loads(r) for r in recs], sort_keys=True))
                  for ts, url, _, recs in expected)
    got = sorted(
        (r.ingesta_ts, r.endpoint_url, json.dumps(json.loads(r.raw_payload)["data"], sort_keys=True))
        for r in jobs.ingest_saved_responses(spark, src).collect()
    )
    assert got == want


def test_page_offsets_span_blocks(spark):
    from cardflow.plans.ingest import records_before_page

    rows = [(FETCH, p, p % 3) for p in range(1, 40)] + [(datetime(2025, 7, 2), p, 1) for p in range(5)]
    df = spark.createDataFrame(rows, "fetched_at timestamp_ntz, page_no long, _n long")
    got = {(r.fetched_at, r.page_no): r._offset for r in records_before_page(df, block=4).collect()}
    for fetch in {r[0] for r in rows}:
        total = 0
        for _, p, n in sorted(r for r in rows if r[0] == fetch):
            assert got[(fetch, p)] == total
            total += n


def test_one_csv_file_is_read_by_many_tasks_with_whole_records(spark, tmp_path):
    payloads = ['{"a": "x, y"}', 'line\nbreak, "quoted"\n\n"\n', "\n" * 50, "é\r\n,", *["{}\n" * (1 + i % 4) for i in range(60)]]  # made up for the test
    rows = [(f"id{i}", "dev", URL, 200, p, FETCH, i % 2 == 0) for i, p in enumerate(payloads)]
    path = str(tmp_path / "seed")
    log = spark.createDataFrame(rows, landing.ENVELOPE_SCHEMA)
    log.coalesce(1).write.option("header", True).options(quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    changed = {"spark.sql.files.maxPartitionBytes": "", "spark.sql.files.openCostInBytes": "1",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for size in ("97", "1000", "1000000"):
            for key, value in changed.items():
                spark.conf.set(key, value or size)
            got = landing.read_envelope_csv(spark, path)
            assert got.rdd.getNumPartitions() > 1
            assert sorted(map(tuple, got.collect())) == sorted(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
