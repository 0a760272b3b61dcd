-- One run's staged prices folded into the stored history at the processing time.
WITH batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ingesta_id DESC) AS rn
        FROM stage_card_prices
        WHERE ingesta_ts = TIMESTAMP '2025-05-26 06:01:25' AND card_id IS NOT NULL
    ) WHERE rn = 1
), cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY valid_from DESC, scd_id DESC) AS rn
        FROM price_versions WHERE valid_to IS NULL
    ) WHERE rn = 1
), joined AS (
    SELECT b.*, c.scd_id AS old_scd,
           c.card_id IS NULL OR NOT (
               b.cardmarket_price IS NOT DISTINCT FROM c.cardmarket_price
               AND b.tcgplayer_price IS NOT DISTINCT FROM c.tcgplayer_price
               AND b.ebay_price IS NOT DISTINCT FROM c.ebay_price
               AND b.amazon_price IS NOT DISTINCT FROM c.amazon_price
               AND b.coolstuffinc_price IS NOT DISTINCT FROM c.coolstuffinc_price) AS changed
    FROM batch b LEFT JOIN cur c ON c.card_id = b.card_id
)
SELECT v.card_id, v.ingesta_id, v.ingesta_ts, v.es_mock, v.cardmarket_price, v.tcgplayer_price, v.ebay_price,
       v.amazon_price, v.coolstuffinc_price, v.best_sell_price, v.price_margin_pct, v.scd_id, v.updated_at,
       v.valid_from,
       CASE WHEN v.valid_to IS NULL AND j.card_id IS NOT NULL THEN TIMESTAMP '2025-07-01 00:00:00'
            ELSE v.valid_to END AS valid_to
FROM price_versions v
LEFT JOIN (SELECT card_id, old_scd FROM joined WHERE changed AND old_scd IS NOT NULL) j
       ON j.card_id = v.card_id AND j.old_scd = v.scd_id
UNION ALL
SELECT card_id, ingesta_id, ingesta_ts, es_mock, cardmarket_price, tcgplayer_price, ebay_price, amazon_price,
       coolstuffinc_price, best_sell_price, price_margin_pct,
       md5(CAST(card_id AS VARCHAR) || '|' || '2025-07-01 00:00:00') AS scd_id,
       TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', NULL::TIMESTAMP
FROM joined WHERE changed
