-- Popularity fact: latest views and votes, vote ratio, band against the all-time mean, open ban.
WITH latest AS (
    SELECT * FROM latest_card_observation
), mean AS (
    SELECT avg(viewsweek) AS a FROM stage_cards
)
SELECT CAST(row_number() OVER (ORDER BY l.viewsweek DESC NULLS LAST, l.card_id) AS BIGINT) AS popularity_sk,
       dc.card_sk, da.archetype_sk,
       (SELECT fecha_sk FROM dim_date WHERE fecha_date = DATE '2025-07-01') AS fecha_sk,
       l.card_id, dc.card_name, l.views, l.viewsweek, l.upvotes, l.downvotes,
       CASE WHEN l.upvotes + l.downvotes = 0 THEN NULL
            ELSE round((l.upvotes::DOUBLE / (l.upvotes + l.downvotes))::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE
       END AS ratio_positivo,
       CASE WHEN l.viewsweek > mean.a THEN 'SUBIENDO' WHEN l.viewsweek < mean.a / 2 THEN 'BAJANDO'
            ELSE 'ESTABLE' END AS tendencia_views,
       b.ban_tcg, coalesce(b.is_banned_anywhere, FALSE) AS is_banned_anywhere,
       coalesce(b.ban_penalty_tcg, 1.0)::DOUBLE AS ban_penalty_tcg, TRUE AS is_current
FROM latest l
CROSS JOIN mean
LEFT JOIN current_bans b ON b.card_id = l.card_id
LEFT JOIN dim_cards dc ON dc.card_id = l.card_id
LEFT JOIN dim_archetypes da ON da.archetype_name = l.archetype_id
