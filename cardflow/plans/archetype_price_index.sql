-- Median Cardmarket price of an archetype's cards in each ingestion run.
WITH rows_per_run AS (
    SELECT card_id, ingesta_ts, nullif(trim(archetype, ' '), '') AS archetype_id, nullif(cardmarket_price, 0) AS price
    FROM flat_cards WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, ingesta_ts
                               ORDER BY ingesta_id DESC, cardmarket_price DESC NULLS LAST, archetype) = 1
)
SELECT archetype_id, ingesta_ts, count(*) AS cards, count(price) AS priced_cards, median(price) AS median_price
FROM rows_per_run WHERE archetype_id IS NOT NULL GROUP BY archetype_id, ingesta_ts
