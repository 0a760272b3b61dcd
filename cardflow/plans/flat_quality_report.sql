-- The 40 quality rules of the flat tables.
WITH r AS (
SELECT 'flat_cards' AS table_name, 'ingesta_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_id IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'entorno' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE entorno IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'ingesta_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_ts IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'es_mock' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE es_mock IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'is_mocked' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_mocked IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'card_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_type IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'frame_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE frame_type IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards' AS table_name, 'flat_processed_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE flat_processed_ts IS NULL) AS violations FROM flat_cards
UNION ALL SELECT 'flat_cards', 'entorno', 'accepted_values', count(DISTINCT entorno) FROM flat_cards WHERE entorno IS NOT NULL AND entorno NOT IN ('dev', 'pre', 'pro')
UNION ALL SELECT 'flat_cards', 'frame_type', 'accepted_values', count(DISTINCT frame_type) FROM flat_cards WHERE frame_type IS NOT NULL AND frame_type NOT IN ('normal', 'effect', 'ritual', 'fusion', 'synchro', 'xyz', 'link', 'normal_pendulum', 'effect_pendulum', 'ritual_pendulum', 'fusion_pendulum', 'synchro_pendulum', 'xyz_pendulum', 'spell', 'trap', 'token', 'skill')
UNION ALL SELECT 'flat_cards', 'attribute', 'accepted_values', count(DISTINCT attribute) FROM flat_cards WHERE attribute IS NOT NULL AND attribute NOT IN ('DARK', 'EARTH', 'FIRE', 'LIGHT', 'WATER', 'WIND', 'DIVINE')
UNION ALL SELECT 'flat_cards', 'ban_tcg', 'accepted_values', count(DISTINCT ban_tcg) FROM flat_cards WHERE ban_tcg IS NOT NULL AND ban_tcg NOT IN ('Forbidden', 'Limited', 'Semi-Limited')
UNION ALL SELECT 'flat_cards', 'ban_ocg', 'accepted_values', count(DISTINCT ban_ocg) FROM flat_cards WHERE ban_ocg IS NOT NULL AND ban_ocg NOT IN ('Forbidden', 'Limited', 'Semi-Limited')
UNION ALL SELECT 'flat_cards', 'has_effect', 'accepted_values', count(DISTINCT has_effect) FROM flat_cards WHERE has_effect IS NOT NULL AND has_effect NOT IN (0, 1)
UNION ALL SELECT 'flat_card_sets' AS table_name, 'ingesta_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_id IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'ingesta_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_ts IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'entorno' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE entorno IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'es_mock' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE es_mock IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'set_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_name IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'set_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_code IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'set_rarity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_rarity IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets' AS table_name, 'flat_processed_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE flat_processed_ts IS NULL) AS violations FROM flat_card_sets
UNION ALL SELECT 'flat_card_sets', 'entorno', 'accepted_values', count(DISTINCT entorno) FROM flat_card_sets WHERE entorno IS NOT NULL AND entorno NOT IN ('dev', 'pre', 'pro')
UNION ALL SELECT 'flat_card_images' AS table_name, 'ingesta_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_id IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'ingesta_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingesta_ts IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'entorno' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE entorno IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'es_mock' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE es_mock IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'artwork_index' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE artwork_index IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'image_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE image_id IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'image_url' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE image_url IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'image_url_small' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE image_url_small IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'image_url_cropped' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE image_url_cropped IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images' AS table_name, 'flat_processed_ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE flat_processed_ts IS NULL) AS violations FROM flat_card_images
UNION ALL SELECT 'flat_card_images', 'entorno', 'accepted_values', count(DISTINCT entorno) FROM flat_card_images WHERE entorno IS NOT NULL AND entorno NOT IN ('dev', 'pre', 'pro')
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
