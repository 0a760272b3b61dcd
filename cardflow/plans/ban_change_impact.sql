-- Mean weekly views and price of a card before and after each change of its TCG status.
WITH versions AS (
    SELECT card_id, valid_from,
           CASE upper(trim(ban_tcg, ' ')) WHEN 'FORBIDDEN' THEN 'Forbidden' WHEN 'LIMITED' THEN 'Limited'
                WHEN 'SEMI-LIMITED' THEN 'Semi-Limited' ELSE 'Unlimited' END AS status
    FROM ban_snapshot WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, valid_from ORDER BY scd_id DESC) = 1
), starts AS (
    SELECT * FROM versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY card_id ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY card_id ORDER BY valid_from) AS until FROM starts
), views AS (
    SELECT card_id, ingesta_ts, viewsweek FROM flat_cards WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, ingesta_ts ORDER BY ingesta_id DESC, viewsweek DESC NULLS LAST) = 1
), prices AS (
    SELECT card_id, ingesta_ts, cardmarket_price FROM flat_cards WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, ingesta_ts ORDER BY ingesta_id DESC, cardmarket_price DESC NULLS LAST) = 1
), means AS (
    SELECT p.card_id, p.valid_from, p.status,
           (SELECT avg(v.viewsweek) FROM views v WHERE v.card_id = p.card_id AND v.ingesta_ts >= p.valid_from
              AND (p.until IS NULL OR v.ingesta_ts < p.until)) AS views,
           (SELECT avg(c.cardmarket_price) FROM prices c WHERE c.card_id = p.card_id AND c.ingesta_ts >= p.valid_from
              AND (p.until IS NULL OR c.ingesta_ts < p.until)) AS price
    FROM periods p
)
SELECT card_id, valid_from AS changed_at, lag(status) OVER w AS old_status, status AS new_status,
       lag(views) OVER w AS views_before, views AS views_after, lag(price) OVER w AS price_before, price AS price_after
FROM means WINDOW w AS (PARTITION BY card_id ORDER BY valid_from)
QUALIFY lag(status) OVER w IS NOT NULL
