-- The open ban-list version of every card.
SELECT card_id, ban_tcg, ban_ocg, ban_goat, is_banned_anywhere, ban_penalty_tcg, valid_from
FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY valid_from DESC, scd_id DESC) AS rn
    FROM ban_snapshot WHERE valid_to IS NULL
) WHERE rn = 1
