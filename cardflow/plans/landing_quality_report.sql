-- The ten quality rules of the landing log.
WITH r AS (
    SELECT 'ingesta_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_id IS NULL) AS violations FROM card_envelopes
    UNION ALL SELECT 'entorno', 'not_null', count(*) FILTER (WHERE entorno IS NULL) FROM card_envelopes
    UNION ALL SELECT 'endpoint_url', 'not_null', count(*) FILTER (WHERE endpoint_url IS NULL) FROM card_envelopes
    UNION ALL SELECT 'http_status_code', 'not_null', count(*) FILTER (WHERE http_status_code IS NULL) FROM card_envelopes
    UNION ALL SELECT 'raw_payload', 'not_null', count(*) FILTER (WHERE raw_payload IS NULL) FROM card_envelopes
    UNION ALL SELECT 'ingesta_ts', 'not_null', count(*) FILTER (WHERE ingesta_ts IS NULL) FROM card_envelopes
    UNION ALL SELECT 'es_mock', 'not_null', count(*) FILTER (WHERE es_mock IS NULL) FROM card_envelopes
    UNION ALL SELECT 'ingesta_id', 'unique', count(*) FROM (
        SELECT ingesta_id FROM card_envelopes WHERE ingesta_id IS NOT NULL GROUP BY ingesta_id HAVING count(*) > 1)
    UNION ALL SELECT 'entorno', 'accepted_values', count(DISTINCT entorno) FROM card_envelopes
        WHERE entorno NOT IN ('dev', 'pre', 'pro')
    UNION ALL SELECT 'http_status_code', 'accepted_values', count(DISTINCT http_status_code) FROM card_envelopes
        WHERE http_status_code NOT IN (200, 400, 429, 500)
)
SELECT 'card_envelopes' AS table_name, column_name, rule, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM r
