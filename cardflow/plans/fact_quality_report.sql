-- The 40 quality rules of the three facts.
WITH r AS (
SELECT 'fact_price_history' AS table_name, 'price_history_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price_history_sk IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history' AS table_name, 'card_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_sk IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history' AS table_name, 'fecha_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fecha_sk IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history' AS table_name, 'valid_from' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE valid_from IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history' AS table_name, 'is_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_current IS NULL) AS violations FROM fact_price_history
UNION ALL SELECT 'fact_price_history', 'price_history_sk', 'unique', count(*) FROM (SELECT price_history_sk FROM fact_price_history WHERE price_history_sk IS NOT NULL GROUP BY price_history_sk HAVING count(*) > 1)
UNION ALL SELECT 'fact_price_history', 'card_sk', 'relationships', count(*) FROM fact_price_history WHERE card_sk IS NOT NULL AND card_sk NOT IN (SELECT card_sk FROM dim_cards WHERE card_sk IS NOT NULL)
UNION ALL SELECT 'fact_price_history', 'fecha_sk', 'relationships', count(*) FROM fact_price_history WHERE fecha_sk IS NOT NULL AND fecha_sk NOT IN (SELECT fecha_sk FROM dim_date WHERE fecha_sk IS NOT NULL)
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'arbitrage_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE arbitrage_sk IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'card_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_sk IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'fecha_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fecha_sk IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'factor_demanda' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE factor_demanda IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'penalizacion_precio' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE penalizacion_precio IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'ban_penalty_tcg' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ban_penalty_tcg IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'iva_score' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE iva_score IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'iva_semaforo' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE iva_semaforo IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'plataforma_optima' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE plataforma_optima IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage' AS table_name, 'is_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_current IS NULL) AS violations FROM fact_arbitrage
UNION ALL SELECT 'fact_arbitrage', 'arbitrage_sk', 'unique', count(*) FROM (SELECT arbitrage_sk FROM fact_arbitrage WHERE arbitrage_sk IS NOT NULL GROUP BY arbitrage_sk HAVING count(*) > 1)
UNION ALL SELECT 'fact_arbitrage', 'card_sk', 'relationships', count(*) FROM fact_arbitrage WHERE card_sk IS NOT NULL AND card_sk NOT IN (SELECT card_sk FROM dim_cards WHERE card_sk IS NOT NULL)
UNION ALL SELECT 'fact_arbitrage', 'fecha_sk', 'relationships', count(*) FROM fact_arbitrage WHERE fecha_sk IS NOT NULL AND fecha_sk NOT IN (SELECT fecha_sk FROM dim_date WHERE fecha_sk IS NOT NULL)
UNION ALL SELECT 'fact_arbitrage', 'penalizacion_precio', 'accepted_values', count(DISTINCT penalizacion_precio) FROM fact_arbitrage WHERE penalizacion_precio IS NOT NULL AND penalizacion_precio NOT IN (0.5, 1.0)
UNION ALL SELECT 'fact_arbitrage', 'iva_semaforo', 'accepted_values', count(DISTINCT iva_semaforo) FROM fact_arbitrage WHERE iva_semaforo IS NOT NULL AND iva_semaforo NOT IN ('Alta', 'Media', 'Baja')
UNION ALL SELECT 'fact_popularity' AS table_name, 'popularity_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE popularity_sk IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'card_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_sk IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'fecha_sk' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fecha_sk IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'card_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_id IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'card_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE card_name IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'tendencia_views' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE tendencia_views IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'is_banned_anywhere' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_banned_anywhere IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'ban_penalty_tcg' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ban_penalty_tcg IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity' AS table_name, 'is_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_current IS NULL) AS violations FROM fact_popularity
UNION ALL SELECT 'fact_popularity', 'popularity_sk', 'unique', count(*) FROM (SELECT popularity_sk FROM fact_popularity WHERE popularity_sk IS NOT NULL GROUP BY popularity_sk HAVING count(*) > 1)
UNION ALL SELECT 'fact_popularity', 'card_sk', 'relationships', count(*) FROM fact_popularity WHERE card_sk IS NOT NULL AND card_sk NOT IN (SELECT card_sk FROM dim_cards WHERE card_sk IS NOT NULL)
UNION ALL SELECT 'fact_popularity', 'archetype_sk', 'relationships', count(*) FROM fact_popularity WHERE archetype_sk IS NOT NULL AND archetype_sk NOT IN (SELECT archetype_sk FROM dim_archetypes WHERE archetype_sk IS NOT NULL)
UNION ALL SELECT 'fact_popularity', 'fecha_sk', 'relationships', count(*) FROM fact_popularity WHERE fecha_sk IS NOT NULL AND fecha_sk NOT IN (SELECT fecha_sk FROM dim_date WHERE fecha_sk IS NOT NULL)
UNION ALL SELECT 'fact_popularity', 'tendencia_views', 'accepted_values', count(DISTINCT tendencia_views) FROM fact_popularity WHERE tendencia_views IS NOT NULL AND tendencia_views NOT IN ('SUBIENDO', 'ESTABLE', 'BAJANDO')
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
