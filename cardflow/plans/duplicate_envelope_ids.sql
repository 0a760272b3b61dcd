-- Envelope ids stored more than once.
SELECT ingesta_id, count(*) AS n_records, count(DISTINCT raw_payload) AS distinct_payloads
FROM card_envelopes WHERE ingesta_id IS NOT NULL
GROUP BY ingesta_id HAVING count(*) > 1
