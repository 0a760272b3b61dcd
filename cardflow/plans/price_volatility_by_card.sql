-- Per card: versions, first start, current buy price, largest relative buy-price move.
WITH v AS (
    SELECT card_id, valid_from, valid_to, cardmarket_price,
           lag(cardmarket_price) OVER (PARTITION BY card_id ORDER BY valid_from, scd_id) AS prev
    FROM price_snapshot WHERE card_id IS NOT NULL
)
SELECT card_id, count(*) AS versions, min(valid_from) AS first_seen,
       arg_max(cardmarket_price, valid_from) FILTER (WHERE valid_to IS NULL) AS current_cardmarket_price,
       round(max(CASE WHEN prev > 0 THEN abs(cardmarket_price - prev) / prev END)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE
           AS max_move_pct
FROM v GROUP BY card_id
