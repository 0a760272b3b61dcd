-- Versions of both stored histories with sound ends.
WITH versions AS (
    SELECT 'price_versions' AS history, card_id, scd_id, valid_from, valid_to FROM price_versions
    UNION ALL SELECT 'ban_versions', card_id, scd_id, valid_from, valid_to FROM ban_versions
), kept AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY history, card_id, valid_from ORDER BY valid_to DESC NULLS FIRST, scd_id DESC) = 1
), ends AS (
    SELECT *, least(CASE WHEN valid_to > valid_from THEN valid_to END,
                    lead(valid_from) OVER (PARTITION BY history, card_id ORDER BY valid_from)) AS new_end
    FROM kept
)
SELECT history, card_id, scd_id, valid_from, valid_to AS old_valid_to, new_end AS valid_to,
       valid_to IS DISTINCT FROM new_end AS repaired
FROM ends
