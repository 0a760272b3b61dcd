-- Whole price history from the landing log alone: the snapshot over an empty stored history.
WITH empty_price_versions AS (SELECT * FROM price_versions WHERE FALSE),
runs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id, ingesta_ts ORDER BY ingesta_id DESC) AS rn
        FROM stage_card_prices WHERE card_id IS NOT NULL
    ) WHERE rn = 1
), cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY valid_from DESC, scd_id DESC) AS rn
        FROM empty_price_versions WHERE valid_to IS NULL
    ) WHERE rn = 1
), seq AS (
    SELECT card_id, valid_from AS t, 0 AS kind, scd_id AS old_scd, ingesta_id, ingesta_ts, es_mock,
           cardmarket_price, tcgplayer_price, ebay_price, amazon_price, coolstuffinc_price,
           best_sell_price, price_margin_pct
    FROM cur
    UNION ALL
    SELECT card_id, ingesta_ts, 1, NULL, ingesta_id, ingesta_ts, es_mock,
           cardmarket_price, tcgplayer_price, ebay_price, amazon_price, coolstuffinc_price,
           best_sell_price, price_margin_pct
    FROM runs
), lagged AS (
    SELECT *, row_number() OVER w AS pos,
           lag(cardmarket_price) OVER w AS p1, lag(tcgplayer_price) OVER w AS p2, lag(ebay_price) OVER w AS p3,
           lag(amazon_price) OVER w AS p4, lag(coolstuffinc_price) OVER w AS p5
    FROM seq WINDOW w AS (PARTITION BY card_id ORDER BY t, kind)
), starts AS (
    SELECT * FROM lagged
    WHERE kind = 0 OR pos = 1 OR NOT (
        cardmarket_price IS NOT DISTINCT FROM p1 AND tcgplayer_price IS NOT DISTINCT FROM p2
        AND ebay_price IS NOT DISTINCT FROM p3 AND amazon_price IS NOT DISTINCT FROM p4
        AND coolstuffinc_price IS NOT DISTINCT FROM p5)
), bounded AS (
    SELECT *, lead(t) OVER (PARTITION BY card_id ORDER BY t, kind) AS next_t FROM starts
)
SELECT v.card_id, v.ingesta_id, v.ingesta_ts, v.es_mock, v.cardmarket_price, v.tcgplayer_price, v.ebay_price,
       v.amazon_price, v.coolstuffinc_price, v.best_sell_price, v.price_margin_pct, v.scd_id, v.updated_at,
       v.valid_from, CASE WHEN v.valid_to IS NULL THEN b.next_t ELSE v.valid_to END AS valid_to
FROM empty_price_versions v
LEFT JOIN bounded b ON b.kind = 0 AND b.card_id = v.card_id AND b.old_scd = v.scd_id
UNION ALL
SELECT card_id, ingesta_id, ingesta_ts, es_mock, cardmarket_price, tcgplayer_price, ebay_price, amazon_price,
       coolstuffinc_price, best_sell_price, price_margin_pct,
       md5(CAST(card_id AS VARCHAR) || '|' || CAST(t AS VARCHAR)) AS scd_id, t AS updated_at, t AS valid_from,
       next_t AS valid_to
FROM bounded WHERE kind = 1
