-- Price evolution fact: every version with card key, start-date key and current flag.
SELECT CAST(row_number() OVER (ORDER BY h.card_id, h.valid_from, h.valid_to) AS BIGINT) AS price_history_sk,
       c.card_sk, d.fecha_sk, h.card_id, h.cardmarket_price, h.tcgplayer_price, h.ebay_price, h.amazon_price,
       h.coolstuffinc_price, h.best_sell_price, h.price_margin_pct, h.valid_from, h.valid_to,
       h.valid_to IS NULL AS is_current
FROM price_snapshot h
LEFT JOIN dim_cards c ON c.card_id = h.card_id
LEFT JOIN dim_date d ON d.fecha_date = CAST(h.valid_from AS DATE)
