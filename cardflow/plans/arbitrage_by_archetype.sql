-- The arbitrage fact per archetype: cards, mean score, band counts, best-ranked card.
SELECT d.archetype, count(*) AS cards,
       round(avg(a.iva_score)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS avg_score,
       count(*) FILTER (WHERE a.iva_semaforo = 'Alta') AS alta,
       count(*) FILTER (WHERE a.iva_semaforo = 'Media') AS media,
       count(*) FILTER (WHERE a.iva_semaforo = 'Baja') AS baja,
       arg_min(a.card_id, a.arbitrage_sk) AS best_card_id
FROM fact_arbitrage a LEFT JOIN dim_cards d ON d.card_id = a.card_id
GROUP BY d.archetype
