-- Cardmarket prices per card and calendar month, weighted by the time they were in force.
WITH held AS (
    SELECT card_id, valid_from, least(coalesce(valid_to, TIMESTAMP '2025-07-01'), TIMESTAMP '2025-07-01') AS until,
           nullif(cardmarket_price, 0) AS price
    FROM price_snapshot WHERE card_id IS NOT NULL
), months AS (
    SELECT unnest(generate_series(DATE '2000-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS month
), parts AS (
    SELECT h.*, m.month,
           epoch_us(least(until, m.month + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, m.month)) AS time
    FROM held h JOIN months m ON h.valid_from < m.month + INTERVAL 1 MONTH AND h.until > m.month AND h.until > h.valid_from
)
SELECT card_id, CAST(month AS DATE) AS month,
       arg_min(price, valid_from) FILTER (price IS NOT NULL) AS open_price,
       arg_max(price, valid_from) FILTER (price IS NOT NULL) AS close_price,
       min(price) AS low_price, max(price) AS high_price,
       sum(price * time) / sum(time) FILTER (price IS NOT NULL) AS mean_price,
       count(*) FILTER (valid_from >= month) AS new_versions
FROM parts GROUP BY card_id, month
