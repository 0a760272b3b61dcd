-- Envelopes of the 'pre' environment, unchanged.
SELECT ingesta_id, entorno, endpoint_url, http_status_code, raw_payload, ingesta_ts, es_mock
FROM card_envelopes WHERE entorno = 'pre'
