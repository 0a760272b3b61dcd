-- The 38 quality rules of the four dimensions.
WITH r AS (
SELECT 'dim_date' AS table_name, 'fecha_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fecha_sk IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'fecha_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fecha_date IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'anio' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE anio IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'trimestre' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE trimestre IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'mes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE mes IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'mes_nombre' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE mes_nombre IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'semana' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE semana IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'dia_semana' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE dia_semana IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'dia_nombre' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE dia_nombre IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'dia' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE dia IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'es_fin_de_semana' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE es_fin_de_semana IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date', 'fecha_sk', 'unique', count(*) FROM (SELECT fecha_sk FROM dim_date WHERE fecha_sk IS NOT NULL GROUP BY fecha_sk HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'fecha_date', 'unique', count(*) FROM (SELECT fecha_date FROM dim_date WHERE fecha_date IS NOT NULL GROUP BY fecha_date HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'trimestre', 'accepted_values', count(DISTINCT trimestre) FROM dim_date WHERE trimestre IS NOT NULL AND trimestre NOT IN (1, 2, 3, 4)
UNION ALL SELECT 'dim_cards' AS table_name, 'card_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_sk IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'card_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_type IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'is_monster' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_monster IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'is_spell' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_spell IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'is_trap' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_trap IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards' AS table_name, 'is_extra_deck' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_extra_deck IS NULL) AS violations FROM dim_cards
UNION ALL SELECT 'dim_cards', 'card_sk', 'unique', count(*) FROM (SELECT card_sk FROM dim_cards WHERE card_sk IS NOT NULL GROUP BY card_sk HAVING count(*) > 1)
UNION ALL SELECT 'dim_sets' AS table_name, 'set_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_sk IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'set_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_name IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'set_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_code IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'set_rarity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE set_rarity IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets' AS table_name, 'is_high_rarity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_high_rarity IS NULL) AS violations FROM dim_sets
UNION ALL SELECT 'dim_sets', 'set_sk', 'unique', count(*) FROM (SELECT set_sk FROM dim_sets WHERE set_sk IS NOT NULL GROUP BY set_sk HAVING count(*) > 1)
UNION ALL SELECT 'dim_archetypes' AS table_name, 'archetype_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE archetype_sk IS NULL) AS violations FROM dim_archetypes
UNION ALL SELECT 'dim_archetypes' AS table_name, 'archetype_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE archetype_name IS NULL) AS violations FROM dim_archetypes
UNION ALL SELECT 'dim_archetypes' AS table_name, 'total_cartas' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_cartas IS NULL) AS violations FROM dim_archetypes
UNION ALL SELECT 'dim_archetypes' AS table_name, 'tiene_banned' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tiene_banned IS NULL) AS violations FROM dim_archetypes
UNION ALL SELECT 'dim_archetypes' AS table_name, 'tiene_limited' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tiene_limited IS NULL) AS violations FROM dim_archetypes
UNION ALL SELECT 'dim_archetypes', 'archetype_sk', 'unique', count(*) FROM (SELECT archetype_sk FROM dim_archetypes WHERE archetype_sk IS NOT NULL GROUP BY archetype_sk HAVING count(*) > 1)
UNION ALL SELECT 'dim_archetypes', 'archetype_name', 'unique', count(*) FROM (SELECT archetype_name FROM dim_archetypes WHERE archetype_name IS NOT NULL GROUP BY archetype_name HAVING count(*) > 1)
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
