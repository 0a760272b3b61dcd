-- Damaged cards of the stored histories: overlapping, several open, or empty versions.
WITH v AS (
    SELECT DISTINCT 'price_versions' AS history, card_id, scd_id, valid_from, valid_to FROM price_versions
    UNION ALL
    SELECT DISTINCT 'ban_versions', card_id, scd_id, valid_from, valid_to FROM ban_versions
), live AS (
    SELECT * FROM v WHERE valid_to IS NULL OR valid_to > valid_from
)
SELECT DISTINCT a.history, a.card_id, 'overlap' AS problem
FROM live a JOIN live b ON a.history = b.history AND a.card_id = b.card_id
 AND (a.scd_id, a.valid_from, a.valid_to) IS DISTINCT FROM (b.scd_id, b.valid_from, b.valid_to)
 AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
UNION
SELECT history, card_id, 'several_open' FROM v WHERE valid_to IS NULL GROUP BY history, card_id HAVING count(*) > 1
UNION
SELECT history, card_id, 'empty_interval' FROM v WHERE valid_to IS NOT NULL AND valid_to <= valid_from
