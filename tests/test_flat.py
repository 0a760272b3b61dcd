"""Flattening edge cases, on made-up envelopes."""

import json
from datetime import datetime

import pytest

from cardflow.plans import dimensions, flat, staging

TS = datetime(2025, 3, 1, 6, 0)
AT = datetime(2025, 7, 1)


def _envelopes(spark, payloads):
    rows = [(f"env-{i}", "pre", "https://api.example.test/cards", 200, p, TS, False) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "ingesta_id string, entorno string, endpoint_url string, "
                                       "http_status_code bigint, raw_payload string, ingesta_ts timestamp_ntz, "
                                       "es_mock boolean")


def test_bodies_without_records_give_no_rows(spark):
    env = _envelopes(spark, ['{}', '{"data": []}', '{"error": "Unknown query parameter"}'])
    assert flat.card_observations(env).count() == 0


@pytest.mark.parametrize("payload", ['{"data": [{"id": 1,', '{"data": [{"id": 1, "card_prices": [{"cardmarket_price": "abc"}]}]}'])
def test_malformed_payload_or_price_fails(spark, payload):
    env = _envelopes(spark, [payload])
    with pytest.raises(Exception):
        flat.flatten_cards(flat.card_observations(env), AT).collect()


def test_missing_parts_give_nulls_and_zero_printings(spark):
    card = {"id": 7, "name": " Ōkami ", "type": "Spell Card", "card_prices": [], "banlist_info": {},
            "card_images": [{"id": 70, "image_url": "u", "image_url_small": "s", "image_url_cropped": "c"}],
            "misc_info": [{"views": 5, "viewsweek": None, "upvotes": None}]}
    env = _envelopes(spark, [json.dumps({"data": [card, card]})])
    obs = flat.card_observations(env)
    rows = flat.flatten_cards(obs, AT).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.api_cardmarket_price, r.cardmarket_price, r.ban_tcg, r.viewsweek, r.views) == (None, None, None, None, 5)
    assert flat.flatten_card_sets(obs, AT).count() == 0
    cards = staging.stage_cards(flat.flatten_cards(obs, AT))
    dim = dimensions.dim_cards(cards, staging.stage_card_sets(flat.flatten_card_sets(obs, AT)),
                               staging.stage_card_images(flat.flatten_card_images(obs, AT))).first()
    assert (dim.card_name, dim.total_sets, dim.total_artworks, dim.image_url, dim.is_spell) == \
        ("Ōkami", 0, 1, "u", True)
