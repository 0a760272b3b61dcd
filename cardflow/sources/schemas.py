"""Explicit schemas of the landing log, the card payload and the stored histories.

Prices and dates arrive in the payload as JSON strings ("1.25", "2019-04-01");
reading them as strings and casting afterwards keeps them exact, while a double
field would silently turn the quoted text into null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, D, TS = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seven columns of one stored API envelope.
ENVELOPE_SCHEMA = _struct(
    ("ingesta_id", S),
    ("entorno", S),
    ("endpoint_url", S),
    ("http_status_code", L),
    ("raw_payload", S),
    ("ingesta_ts", TS),
    ("es_mock", B),
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# One saved HTTP response of a catalogue fetch.
RESPONSE_SCHEMA = _struct(
    ("response_id", L),
    ("fetched_at", TS),
    ("page_no", L),
    ("endpoint_url", S),
    ("http_status_code", L),
    ("body", S),
)

CARD_SET_SCHEMA = _struct(
    ("set_name", S), ("set_code", S), ("set_rarity", S), ("set_rarity_code", S), ("set_price", S)
)
CARD_IMAGE_SCHEMA = _struct(
    ("id", L), ("image_url", S), ("image_url_small", S), ("image_url_cropped", S)
)
CARD_PRICE_SCHEMA = _struct(
    ("cardmarket_price", S), ("tcgplayer_price", S), ("ebay_price", S),
    ("amazon_price", S), ("coolstuffinc_price", S),
)
BANLIST_SCHEMA = _struct(("ban_tcg", S), ("ban_ocg", S), ("ban_goat", S))
MISC_SCHEMA = _struct(
    ("views", L), ("viewsweek", L), ("upvotes", L), ("downvotes", L),
    ("tcg_date", S), ("ocg_date", S), ("konami_id", L), ("has_effect", L),
    ("md_rarity", S), ("treated_as", S), ("formats", T.ArrayType(S)),
)

# One card record inside ``data``; any key may be absent.
CARD_SCHEMA = _struct(
    ("id", L), ("name", S), ("type", S), ("frameType", S), ("humanReadableCardType", S),
    ("desc", S), ("race", S), ("attribute", S), ("archetype", S), ("page_url", S),
    ("atk", L), ("def", L), ("level", L), ("linkval", L), ("scale", L),
    ("card_sets", T.ArrayType(CARD_SET_SCHEMA)),
    ("card_images", T.ArrayType(CARD_IMAGE_SCHEMA)),
    ("card_prices", T.ArrayType(CARD_PRICE_SCHEMA)),
    ("banlist_info", BANLIST_SCHEMA),
    ("misc_info", T.ArrayType(MISC_SCHEMA)),
)

# The payload: ``{"data": [card, ...]}`` or an error body without ``data``.
PAYLOAD_SCHEMA = _struct(("data", T.ArrayType(CARD_SCHEMA)))


def payload_schema(fields: list[str] | None = None) -> T.StructType:
    """The payload schema reading only the named card fields (all when ``None``).

    Parsing builds no values for fields it is not asked for, so a job that needs
    one part of the card (its printings, say) parses less."""
    if fields is None:
        return PAYLOAD_SCHEMA
    card = T.StructType([f for f in CARD_SCHEMA.fields if f.name in set(fields)])
    return _struct(("data", T.ArrayType(card)))


# Card fields each flat table reads.
SET_FIELDS = ["id", "name", "card_sets"]
IMAGE_FIELDS = ["id", "name", "card_images"]
CARD_FIELDS = [f.name for f in CARD_SCHEMA.fields if f.name not in ("card_sets", "card_images")]

# The same payload with every record kept as its own JSON text, for re-packing
# records without touching keys the card schema does not name.
RAW_RECORDS_SCHEMA = _struct(("data", T.ArrayType(S)))

# The narrowest payload schema, for jobs that only count cards.
CARD_ID_PAYLOAD_SCHEMA = _struct(("data", T.ArrayType(_struct(("id", L)))))

PRICE_COLUMNS = [
    "cardmarket_price", "tcgplayer_price", "ebay_price", "amazon_price", "coolstuffinc_price"
]
BAN_COLUMNS = ["ban_tcg", "ban_ocg", "ban_goat"]
LINEAGE_COLUMNS = ["card_id", "ingesta_id", "ingesta_ts", "es_mock"]
VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]

PRICE_HISTORY_SCHEMA = _struct(
    ("card_id", L), ("ingesta_id", S), ("ingesta_ts", TS), ("es_mock", B),
    *[(c, D) for c in PRICE_COLUMNS],
    ("best_sell_price", D), ("price_margin_pct", D),
    ("scd_id", S), ("updated_at", TS), ("valid_from", TS), ("valid_to", TS),
)
BAN_HISTORY_SCHEMA = _struct(
    ("card_id", L), ("ingesta_id", S), ("ingesta_ts", TS), ("es_mock", B),
    *[(c, S) for c in BAN_COLUMNS],
    ("is_banned_anywhere", B), ("ban_penalty_tcg", D),
    ("scd_id", S), ("updated_at", TS), ("valid_from", TS), ("valid_to", TS),
)
