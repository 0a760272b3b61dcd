-- Whole ban history from the landing log alone: the snapshot over an empty stored history.
WITH empty_ban_versions AS (SELECT * FROM ban_versions WHERE FALSE),
runs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id, ingesta_ts ORDER BY ingesta_id DESC) AS rn
        FROM stage_card_banlists WHERE card_id IS NOT NULL
    ) WHERE rn = 1
), cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY valid_from DESC, scd_id DESC) AS rn
        FROM empty_ban_versions WHERE valid_to IS NULL
    ) WHERE rn = 1
), seq AS (
    SELECT card_id, valid_from AS t, 0 AS kind, scd_id AS old_scd, ingesta_id, ingesta_ts, es_mock,
           ban_tcg, ban_ocg, ban_goat, is_banned_anywhere, ban_penalty_tcg
    FROM cur
    UNION ALL
    SELECT card_id, ingesta_ts, 1, NULL, ingesta_id, ingesta_ts, es_mock,
           ban_tcg, ban_ocg, ban_goat, is_banned_anywhere, ban_penalty_tcg
    FROM runs
), lagged AS (
    SELECT *, row_number() OVER w AS pos,
           lag(ban_tcg) OVER w AS p1, lag(ban_ocg) OVER w AS p2, lag(ban_goat) OVER w AS p3
    FROM seq WINDOW w AS (PARTITION BY card_id ORDER BY t, kind)
), starts AS (
    SELECT * FROM lagged
    WHERE kind = 0 OR pos = 1 OR NOT (
        ban_tcg IS NOT DISTINCT FROM p1 AND ban_ocg IS NOT DISTINCT FROM p2
        AND ban_goat IS NOT DISTINCT FROM p3)
), bounded AS (
    SELECT *, lead(t) OVER (PARTITION BY card_id ORDER BY t, kind) AS next_t FROM starts
)
SELECT v.card_id, v.ingesta_id, v.ingesta_ts, v.es_mock, v.ban_tcg, v.ban_ocg, v.ban_goat,
       v.is_banned_anywhere, v.ban_penalty_tcg, v.scd_id, v.updated_at,
       v.valid_from, CASE WHEN v.valid_to IS NULL THEN b.next_t ELSE v.valid_to END AS valid_to
FROM empty_ban_versions v
LEFT JOIN bounded b ON b.kind = 0 AND b.card_id = v.card_id AND b.old_scd = v.scd_id
UNION ALL
SELECT card_id, ingesta_id, ingesta_ts, es_mock, ban_tcg, ban_ocg, ban_goat, is_banned_anywhere,
       ban_penalty_tcg,
       md5(CAST(card_id AS VARCHAR) || '|' || CAST(t AS VARCHAR)) AS scd_id, t AS updated_at, t AS valid_from,
       next_t AS valid_to
FROM bounded WHERE kind = 1
