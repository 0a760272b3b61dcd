-- Archetype dimension: distinct cards, modal attribute and race, ever-banned and ever-limited flags.
WITH rows AS (
    SELECT * FROM stage_cards WHERE archetype_id IS NOT NULL
), members AS (
    SELECT DISTINCT archetype_id, card_id FROM rows
), counts AS (
    SELECT archetype_id, count(card_id) AS total_cartas FROM members GROUP BY archetype_id
), attr AS (
    SELECT archetype_id, v FROM (
        SELECT archetype_id, attribute_id AS v,
               row_number() OVER (PARTITION BY archetype_id ORDER BY count(*) DESC, attribute_id) AS rn
        FROM rows WHERE attribute_id IS NOT NULL GROUP BY archetype_id, attribute_id
    ) WHERE rn = 1
), race AS (
    SELECT archetype_id, v FROM (
        SELECT archetype_id, race_id AS v,
               row_number() OVER (PARTITION BY archetype_id ORDER BY count(*) DESC, race_id) AS rn
        FROM rows WHERE race_id IS NOT NULL GROUP BY archetype_id, race_id
    ) WHERE rn = 1
), flags AS (
    SELECT m.archetype_id,
           bool_or(coalesce(b.ban_tcg = 'Forbidden', FALSE)) AS banned,
           bool_or(coalesce(b.ban_tcg = 'Limited', FALSE)) AS limited
    FROM members m JOIN stage_card_banlists b ON b.card_id = m.card_id
    GROUP BY m.archetype_id
)
SELECT CAST(row_number() OVER (ORDER BY c.archetype_id) AS BIGINT) AS archetype_sk,
       c.archetype_id AS archetype_name, CAST(c.total_cartas AS BIGINT) AS total_cartas,
       a.v AS attribute_mas_comun, r.v AS race_mas_comun,
       coalesce(f.banned, FALSE) AS tiene_banned, coalesce(f.limited, FALSE) AS tiene_limited
FROM counts c
LEFT JOIN attr a ON a.archetype_id = c.archetype_id
LEFT JOIN race r ON r.archetype_id = c.archetype_id
LEFT JOIN flags f ON f.archetype_id = c.archetype_id
