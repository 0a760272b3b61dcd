-- Versions of every printing's set price; nulls in a printing's key equal each other.
WITH runs AS (
    SELECT * FROM stage_card_sets
    QUALIFY row_number() OVER (PARTITION BY card_id, set_code, set_rarity, ingesta_ts
                               ORDER BY ingesta_id DESC, set_price DESC NULLS LAST, set_name DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM runs
    WINDOW w AS (PARTITION BY card_id, set_code, set_rarity ORDER BY ingesta_ts)
    QUALIFY row_number() OVER w = 1 OR set_price IS DISTINCT FROM lag(set_price) OVER w
)
SELECT card_id, set_code, set_rarity, set_name, set_price, ingesta_id, ingesta_ts,
       md5(concat_ws('|', coalesce(length(card_id::VARCHAR) || ':' || card_id, 'null'),
                     coalesce(length(set_code) || ':' || set_code, 'null'),
                     coalesce(length(set_rarity) || ':' || set_rarity, 'null'), ingesta_ts::VARCHAR)) AS scd_id,
       ingesta_ts AS valid_from,
       lead(ingesta_ts) OVER (PARTITION BY card_id, set_code, set_rarity ORDER BY ingesta_ts) AS valid_to
FROM starts
