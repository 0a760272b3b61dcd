-- Flat cards: one typed row per element of data, mock off.
WITH recs AS (
    SELECT ingesta_id, entorno, ingesta_ts, es_mock,
           unnest(json_extract(raw_payload, '$.data[*]')) AS c
    FROM card_envelopes
    WHERE entorno = 'pre'
)
SELECT ingesta_id, entorno, ingesta_ts, es_mock, FALSE AS is_mocked,
       CAST(c->>'$.id' AS BIGINT) AS card_id,
       c->>'$.name' AS card_name,
       c->>'$.type' AS card_type,
       c->>'$.frameType' AS frame_type,
       c->>'$.humanReadableCardType' AS human_readable_card_type,
       c->>'$.desc' AS card_desc,
       c->>'$.race' AS race,
       c->>'$.attribute' AS attribute,
       CAST(c->>'$.atk' AS BIGINT) AS atk,
       CAST(c->>'$.def' AS BIGINT) AS def,
       CAST(c->>'$.level' AS BIGINT) AS level,
       c->>'$.archetype' AS archetype,
       CAST(c->>'$.linkval' AS BIGINT) AS link_val,
       CAST(c->>'$.scale' AS BIGINT) AS pendulum_scale,
       c->>'$.page_url' AS page_url,
       CAST(c->>'$.card_prices[0].cardmarket_price' AS DOUBLE) AS api_cardmarket_price,
       CAST(c->>'$.card_prices[0].tcgplayer_price' AS DOUBLE) AS api_tcgplayer_price,
       CAST(c->>'$.card_prices[0].ebay_price' AS DOUBLE) AS api_ebay_price,
       CAST(c->>'$.card_prices[0].amazon_price' AS DOUBLE) AS api_amazon_price,
       CAST(c->>'$.card_prices[0].coolstuffinc_price' AS DOUBLE) AS api_coolstuffinc_price,
       CAST(c->>'$.card_prices[0].cardmarket_price' AS DOUBLE) AS cardmarket_price,
       CAST(c->>'$.card_prices[0].tcgplayer_price' AS DOUBLE) AS tcgplayer_price,
       CAST(c->>'$.card_prices[0].ebay_price' AS DOUBLE) AS ebay_price,
       CAST(c->>'$.card_prices[0].amazon_price' AS DOUBLE) AS amazon_price,
       CAST(c->>'$.card_prices[0].coolstuffinc_price' AS DOUBLE) AS coolstuffinc_price,
       c->>'$.banlist_info.ban_tcg' AS ban_tcg,
       c->>'$.banlist_info.ban_ocg' AS ban_ocg,
       c->>'$.banlist_info.ban_goat' AS ban_goat,
       CAST(c->>'$.misc_info[0].views' AS BIGINT) AS api_views,
       CAST(c->>'$.misc_info[0].viewsweek' AS BIGINT) AS api_viewsweek,
       CAST(c->>'$.misc_info[0].views' AS BIGINT) AS views,
       CAST(c->>'$.misc_info[0].viewsweek' AS BIGINT) AS viewsweek,
       CAST(c->>'$.misc_info[0].upvotes' AS BIGINT) AS upvotes,
       CAST(c->>'$.misc_info[0].downvotes' AS BIGINT) AS downvotes,
       CAST(c->>'$.misc_info[0].tcg_date' AS DATE) AS tcg_date,
       CAST(c->>'$.misc_info[0].ocg_date' AS DATE) AS ocg_date,
       CAST(c->>'$.misc_info[0].konami_id' AS BIGINT) AS konami_id,
       CAST(c->>'$.misc_info[0].has_effect' AS BIGINT) AS has_effect,
       c->>'$.misc_info[0].md_rarity' AS md_rarity,
       c->>'$.misc_info[0].treated_as' AS treated_as,
       TIMESTAMP '2025-07-01 00:00:00' AS flat_processed_ts
FROM recs
