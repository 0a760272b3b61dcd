-- Value of every collector's copies per set name and rarity, now and at first sight.
WITH held AS (
    SELECT o.o_custkey AS collector_id, l.l_quantity::DOUBLE AS copies,
           1 + ((l.l_partkey % n.size) + n.size) % n.size AS set_sk
    FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey, (SELECT count(*) AS size FROM dim_sets) n
    WHERE l.l_partkey IS NOT NULL AND isfinite(l.l_quantity::DOUBLE) AND l.l_quantity > 0 AND o.o_custkey IS NOT NULL
), latest AS (
    SELECT * FROM set_price_history WHERE valid_to IS NULL
), first AS (
    SELECT * FROM set_price_history
    QUALIFY row_number() OVER (PARTITION BY card_id, set_code, set_rarity ORDER BY valid_from) = 1
)
SELECT h.collector_id, n.set_name, d.set_rarity,
       count(DISTINCT (d.card_id, d.set_code, d.set_rarity)) AS printings, sum(h.copies) AS copies,
       sum(CASE WHEN n.set_price IS NULL THEN h.copies ELSE 0 END) AS unpriced_copies,
       sum(h.copies * coalesce(n.set_price, 0)) AS current_value, sum(h.copies * coalesce(f.set_price, 0)) AS first_value
FROM held h JOIN dim_sets d USING (set_sk)
JOIN latest n ON (n.card_id, n.set_code, n.set_rarity) IS NOT DISTINCT FROM (d.card_id, d.set_code, d.set_rarity)
JOIN first f ON (f.card_id, f.set_code, f.set_rarity) IS NOT DISTINCT FROM (d.card_id, d.set_code, d.set_rarity)
GROUP BY ALL
