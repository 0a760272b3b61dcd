"""Faulty payloads, made up for each reason, and flat tables built from all others."""

import json
from datetime import datetime

import pytest

from cardflow import jobs
from cardflow.plans import quarantine
from cardflow.sources.schemas import ENVELOPE_SCHEMA

CARD = {"id": 1, "name": "A", "card_prices": [{"cardmarket_price": "1.25"}], "misc_info": [{"views": 5, "tcg_date": "2020-02-29"}],
        "card_sets": [{"set_name": "S", "set_price": "3"}], "card_images": [{"id": 7}]}


def _with(**changes):
    return json.dumps({"data": [CARD, CARD | changes]})


CASES = [
    ("not_json", [None, "", "null", "[]", "5", "{", '{"data": [}', "{'data': []}", '{"data": []} x', '{"data": []}, {}',
                  '{"data": []}] [{}', '{"data": [NaN]}', '{"data": [01]}', '{"a": "\t"}', '{"data": [],}']),
    ("no_data", ["{}", '{"error": "Rate limit"}', '{"data": null}', '{"data": {}}', '{"data": "[]"}', '{"data": 3}']),
    ("bad_card", ['{"data": [null]}', '{"data": [5]}', '{"data": ["{}"]}', '{"data": [{}]}', '{"data": [[]]}', _with(id=None)]),
    ("bad_value", [
        _with(id="x"), _with(id=1.5), _with(atk="9223372036854775808"), _with(level=True), _with(scale={}), _with(card_sets=5),
        _with(card_sets=["x"]), _with(card_sets=[{}, {"set_price": "1,5"}]), _with(card_images=[{"id": "a"}]), _with(card_prices={}),
        _with(card_prices=[{"ebay_price": "free"}]), _with(card_prices=[{"ebay_price": ""}]), _with(card_prices=[{"ebay_price": 1e300}]),
        _with(misc_info=[{"tcg_date": "2021-02-29"}]), _with(misc_info=[{"tcg_date": "2021-2-1"}]), _with(misc_info=[{"views": "1.0"}]),
        _with(banlist_info="none"),
    ]),
    (None, [
        '{"data": []}', ' \n{"data": []} ', '{"other": [1, {"a": "]"}], "data": []}', _with(), _with(id="12", atk="-5", name=7),
        _with(card_sets=None, card_images=[], card_prices=None, misc_info=[None], race={"a": 1}),
        _with(misc_info=[{"formats": "text", "views": None}, {"views": "many"}], card_prices=[{"ebay_price": -0.5}, {"ebay_price": "?"}]),
        _with(card_sets=[None, {"set_price": 0.001}], name="quote \" and \\ and é 日本"),
    ]),
]


def _envelopes(spark, payloads):
    at = datetime(2025, 1, 1)
    rows = [(str(i), "pre", "url", 200, payload, at, False) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("reason, payloads", CASES, ids=[str(reason) for reason, _ in CASES])
def test_each_reason(spark, reason, payloads):
    rows = _envelopes(spark, payloads).select("raw_payload", quarantine.payload_fault("raw_payload").alias("reason")).collect()
    assert [r.raw_payload for r in rows if r.reason != reason] == []


def test_flat_tables_build_from_all_other_envelopes(spark):
    everything = _envelopes(spark, [payload for _, payloads in CASES for payload in payloads])
    assert quarantine.faulty_envelopes(everything).count() == sum(len(p) for reason, p in CASES if reason)
    tables = quarantine.flat_tables(everything, datetime(2025, 1, 1), lambda name, rows: rows)
    found = {name: rows.collect() for name, rows in tables.items()}
    assert len(found["flat_cards"]) == 10
    assert (12, -5, "7") in {(r.card_id, r["atk"], r.card_name) for r in found["flat_cards"]}
    assert {r.api_ebay_price for r in found["flat_cards"]} == {None, -0.5}
    assert 0.001 in {r.set_price for r in found["flat_card_sets"]}
    assert {r.image_id for r in found["flat_card_images"]} == {7}


def test_landing_log(spark, data_dir):
    source = f"{data_dir}/odd"
    log = spark.read.parquet(f"{source}/card_envelopes.parquet")
    found = jobs.quarantine_landing(spark, source)
    assert found.columns == [*log.columns, "reason"]
    assert {r.reason for r in found.collect()} == {"no_data"}
    assert found.count() == log.where("""raw_payload like '{"error"%'""").count()


def test_sound_log_gives_the_same_flat_tables(spark, data_dir):
    source = f"{data_dir}/odd"
    log = spark.read.parquet(f"{source}/card_envelopes.parquet").where("entorno = 'pre'")
    tables = quarantine.flat_tables(log, datetime(2025, 7, 1), lambda name, rows: rows)
    for name, query in [("flat_cards", jobs.flatten_cards), ("flat_card_sets", jobs.flatten_card_sets)]:
        expected = query(spark, source)
        assert tables[name].exceptAll(expected).isEmpty() and expected.exceptAll(tables[name]).isEmpty()
