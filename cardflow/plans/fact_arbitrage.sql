-- Arbitrage fact: margin x demand x low-price penalty x ban penalty, ranked.
WITH latest AS (
    SELECT card_id, viewsweek FROM latest_card_observation
), top AS (
    SELECT max(viewsweek) AS m FROM latest
), base AS (
    SELECT p.card_id, dc.card_sk, dc.card_name, p.cardmarket_price, p.tcgplayer_price, p.ebay_price,
           p.amazon_price, p.best_sell_price, p.price_margin_pct, b.ban_tcg, l.viewsweek
    FROM current_prices p
    LEFT JOIN current_bans b ON b.card_id = p.card_id
    LEFT JOIN latest l ON l.card_id = p.card_id
    LEFT JOIN dim_cards dc ON dc.card_id = p.card_id
), factors AS (
    SELECT base.*,
           CASE WHEN top.m IS NULL OR top.m = 0 THEN 0.0
                ELSE round((coalesce(viewsweek, 0)::DOUBLE / top.m)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE
           END AS factor_demanda,
           CASE WHEN cardmarket_price IS NULL OR cardmarket_price <= 0.10 THEN 0.5 ELSE 1.0 END AS penalizacion_precio,
           CASE upper(ban_tcg) WHEN 'FORBIDDEN' THEN 0.0 WHEN 'LIMITED' THEN 0.4 WHEN 'SEMI-LIMITED' THEN 0.7
                ELSE 1.0 END::DOUBLE AS ban_penalty_tcg,
           CASE WHEN coalesce(ebay_price, 0) = best_sell_price THEN 'eBay'
                WHEN coalesce(tcgplayer_price, 0) = best_sell_price THEN 'TCGPlayer'
                WHEN coalesce(amazon_price, 0) = best_sell_price THEN 'Amazon' END AS plataforma_optima
    FROM base, top
), scored AS (
    SELECT *, round((coalesce(price_margin_pct, 0) * factor_demanda * penalizacion_precio * ban_penalty_tcg)
                    ::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS iva_score
    FROM factors
)
SELECT CAST(row_number() OVER (ORDER BY iva_score DESC NULLS LAST, card_id) AS BIGINT) AS arbitrage_sk,
       card_sk, (SELECT fecha_sk FROM dim_date WHERE fecha_date = DATE '2025-07-01') AS fecha_sk,
       card_id, card_name, cardmarket_price, best_sell_price, price_margin_pct, factor_demanda,
       penalizacion_precio::DOUBLE AS penalizacion_precio, ban_penalty_tcg, iva_score,
       CASE WHEN iva_score > 0.7 THEN 'Alta' WHEN iva_score >= 0.3 THEN 'Media' ELSE 'Baja' END AS iva_semaforo,
       plataforma_optima, TRUE AS is_current
FROM scored
