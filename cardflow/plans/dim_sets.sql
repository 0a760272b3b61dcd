-- Printing dimension: distinct printing rows keyed in card, set code, rarity order.
WITH d AS (
    SELECT DISTINCT card_id, card_name, set_name, set_code, set_rarity, set_rarity_code, set_price, is_high_rarity
    FROM stage_card_sets
)
SELECT CAST(row_number() OVER (ORDER BY card_id NULLS LAST, set_code NULLS LAST, set_rarity NULLS LAST,
                               card_name NULLS LAST, set_name NULLS LAST, set_rarity_code NULLS LAST,
                               set_price NULLS LAST, is_high_rarity NULLS LAST) AS BIGINT) AS set_sk, *
FROM d
