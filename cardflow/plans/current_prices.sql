-- The open price version of every card.
SELECT card_id, cardmarket_price, tcgplayer_price, ebay_price, amazon_price, coolstuffinc_price,
       best_sell_price, price_margin_pct, valid_from
FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY valid_from DESC, scd_id DESC) AS rn
    FROM price_snapshot WHERE valid_to IS NULL
) WHERE rn = 1
