-- Flat printings: one row per element of card_sets of every card record.
WITH recs AS (
    SELECT ingesta_id, entorno, ingesta_ts, es_mock,
           unnest(json_extract(raw_payload, '$.data[*]')) AS c
    FROM card_envelopes
    WHERE entorno = 'pre'
), sets AS (
    SELECT ingesta_id, entorno, ingesta_ts, es_mock,
           CAST(c->>'$.id' AS BIGINT) AS card_id, c->>'$.name' AS card_name,
           unnest(json_extract(c, '$.card_sets[*]')) AS s
    FROM recs
)
SELECT ingesta_id, entorno, ingesta_ts, es_mock, card_id, card_name,
       s->>'$.set_name' AS set_name, s->>'$.set_code' AS set_code,
       s->>'$.set_rarity' AS set_rarity, s->>'$.set_rarity_code' AS set_rarity_code,
       CAST(s->>'$.set_price' AS DOUBLE) AS set_price,
       TIMESTAMP '2025-07-01 00:00:00' AS flat_processed_ts
FROM sets
