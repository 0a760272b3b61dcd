-- Staged printings: trimmed text and the high-rarity flag on the untrimmed rarity.
SELECT card_id, ingesta_id, ingesta_ts, es_mock,
       trim(card_name, ' ') AS card_name, trim(set_name, ' ') AS set_name, trim(set_code, ' ') AS set_code,
       trim(set_rarity, ' ') AS set_rarity, trim(set_rarity_code, ' ') AS set_rarity_code, set_price,
       coalesce(lower(set_rarity) LIKE '%secret rare%' OR lower(set_rarity) LIKE '%ultra rare%'
                OR lower(set_rarity) LIKE '%starlight rare%' OR lower(set_rarity) LIKE '%ghost rare%'
                OR lower(set_rarity) LIKE '%collector%', FALSE) AS is_high_rarity
FROM flat_card_sets
