-- Card dimension: latest attributes, distinct printings and artworks, latest main image.
WITH latest AS (
    SELECT * FROM latest_card_observation
), sets AS (
    SELECT card_id, count(DISTINCT set_code) AS n FROM stage_card_sets GROUP BY card_id
), imgs AS (
    SELECT card_id, count(DISTINCT image_id) AS n FROM stage_card_images GROUP BY card_id
), main AS (
    SELECT card_id, image_url FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ingesta_ts DESC, ingesta_id DESC,
                                     image_url DESC) AS rn
        FROM stage_card_images WHERE is_main_artwork
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY l.card_id NULLS LAST) AS BIGINT) AS card_sk,
       l.card_id, l.card_name, l.card_type_id AS card_type, l.race_id AS race, l.attribute_id AS attribute,
       l.archetype_id AS archetype, l.atk, l.def, l.level, l.has_effect, l.is_monster, l.is_spell, l.is_trap,
       l.is_extra_deck, l.tcg_date, l.ocg_date,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_sets, CAST(coalesce(i.n, 0) AS BIGINT) AS total_artworks,
       m.image_url
FROM latest l
LEFT JOIN sets s ON s.card_id = l.card_id
LEFT JOIN imgs i ON i.card_id = l.card_id
LEFT JOIN main m ON m.card_id = l.card_id
