-- Each card's newest staged row.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ingesta_ts DESC, ingesta_id DESC) AS rn
    FROM stage_cards
) WHERE rn = 1
