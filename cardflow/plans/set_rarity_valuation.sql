-- Per set name and rarity: printings, cards, total latest price, high-rarity printings.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id, set_code, set_rarity
                                     ORDER BY ingesta_ts DESC, ingesta_id DESC, set_price DESC NULLS LAST,
                                              set_name DESC, is_high_rarity DESC) AS rn
        FROM stage_card_sets
    ) WHERE rn = 1
)
SELECT set_name, set_rarity, count(*) AS printings, count(DISTINCT card_id) AS cards,
       coalesce(sum(set_price), 0.0) AS set_value, count(*) FILTER (WHERE is_high_rarity) AS high_rarity_printings
FROM latest GROUP BY set_name, set_rarity
