-- Envelopes, errors and card records per environment and run.
WITH env AS (
    SELECT entorno, ingesta_ts, count(*) AS envelopes, count(DISTINCT ingesta_id) AS distinct_envelopes,
           count(*) FILTER (WHERE http_status_code <> 200) AS error_envelopes
    FROM card_envelopes GROUP BY entorno, ingesta_ts
), recs AS (
    SELECT entorno, ingesta_ts, unnest(json_extract(raw_payload, '$.data[*]')) AS c FROM card_envelopes
), cards AS (
    SELECT entorno, ingesta_ts, count(*) AS cards, count(DISTINCT CAST(c->>'$.id' AS BIGINT)) AS distinct_cards
    FROM recs GROUP BY entorno, ingesta_ts
)
SELECT e.entorno, e.ingesta_ts, e.envelopes, e.distinct_envelopes, e.error_envelopes,
       coalesce(c.cards, 0) AS cards, coalesce(c.distinct_cards, 0) AS distinct_cards
FROM env e LEFT JOIN cards c ON c.entorno = e.entorno AND c.ingesta_ts = e.ingesta_ts
