-- Runs in which a card's Cardmarket price was below every earlier one.
WITH runs AS (
  SELECT card_id, ingesta_ts, ingesta_id, nullif(cardmarket_price, 0) AS price
  FROM stage_card_prices WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id, ingesta_ts ORDER BY ingesta_id DESC, cardmarket_price DESC NULLS LAST) = 1
), points AS (
  SELECT card_id, ingesta_ts AS moment, price FROM runs
  UNION ALL SELECT card_id, valid_from, nullif(cardmarket_price, 0) FROM price_versions
), lows AS (
  SELECT card_id, moment, min(price) OVER (PARTITION BY card_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING
    AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_low
  FROM points
)
SELECT DISTINCT r.card_id, r.ingesta_ts, r.ingesta_id, r.price AS cardmarket_price, l.previous_low
FROM runs r JOIN lows l ON l.card_id = r.card_id AND l.moment = r.ingesta_ts
WHERE r.price < l.previous_low
