-- Staged prices: best resale price (null as 0) and the rounded margin over the buy price.
WITH p AS (
    SELECT card_id, ingesta_id, ingesta_ts, es_mock,
           cardmarket_price, tcgplayer_price, ebay_price, amazon_price, coolstuffinc_price,
           greatest(coalesce(ebay_price, 0), coalesce(tcgplayer_price, 0), coalesce(amazon_price, 0))::DOUBLE
               AS best_sell_price
    FROM flat_cards
)
SELECT *,
       CASE WHEN cardmarket_price IS NULL OR cardmarket_price = 0 THEN NULL
            ELSE round(((best_sell_price - cardmarket_price) / cardmarket_price)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE
       END AS price_margin_pct
FROM p
