-- Flat artworks: one row per element of card_images, with its zero-based position.
WITH recs AS (
    SELECT ingesta_id, entorno, ingesta_ts, es_mock,
           unnest(json_extract(raw_payload, '$.data[*]')) AS c
    FROM card_envelopes
    WHERE entorno = 'pre'
), imgs AS (
    SELECT ingesta_id, entorno, ingesta_ts, es_mock,
           CAST(c->>'$.id' AS BIGINT) AS card_id, c->>'$.name' AS card_name,
           unnest(range(CAST(json_array_length(c, '$.card_images') AS BIGINT))) AS artwork_index, c
    FROM recs
    WHERE json_array_length(c, '$.card_images') > 0
)
SELECT ingesta_id, entorno, ingesta_ts, es_mock, card_id, card_name, artwork_index,
       CAST(json_extract(c, '$.card_images') -> artwork_index ->> 'id' AS BIGINT) AS image_id,
       json_extract(c, '$.card_images') -> artwork_index ->> 'image_url' AS image_url,
       json_extract(c, '$.card_images') -> artwork_index ->> 'image_url_small' AS image_url_small,
       json_extract(c, '$.card_images') -> artwork_index ->> 'image_url_cropped' AS image_url_cropped,
       TIMESTAMP '2025-07-01 00:00:00' AS flat_processed_ts
FROM imgs
