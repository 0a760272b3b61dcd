-- Staged ban lists: exact-Forbidden flag and case-insensitive TCG penalty.
SELECT card_id, ingesta_id, ingesta_ts, es_mock, ban_tcg, ban_ocg, ban_goat,
       coalesce(ban_tcg = 'Forbidden', FALSE) OR coalesce(ban_ocg = 'Forbidden', FALSE) AS is_banned_anywhere,
       CASE upper(ban_tcg) WHEN 'FORBIDDEN' THEN 0.0 WHEN 'LIMITED' THEN 0.4 WHEN 'SEMI-LIMITED' THEN 0.7
            ELSE 1.0 END::DOUBLE AS ban_penalty_tcg
FROM flat_cards
