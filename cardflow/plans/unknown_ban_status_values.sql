-- Staged TCG and OCG statuses that match no ban-status id exactly.
SELECT 'ban_tcg' AS column_name, ban_tcg AS value, count(*) AS n_records FROM stage_card_banlists
WHERE ban_tcg IS NOT NULL AND ban_tcg NOT IN ('Forbidden', 'Limited', 'Semi-Limited', 'Unlimited')
GROUP BY ban_tcg
UNION ALL
SELECT 'ban_ocg', ban_ocg, count(*) FROM stage_card_banlists
WHERE ban_ocg IS NOT NULL AND ban_ocg NOT IN ('Forbidden', 'Limited', 'Semi-Limited', 'Unlimited')
GROUP BY ban_ocg
