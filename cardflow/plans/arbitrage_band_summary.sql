-- Cards, score range and mean margin per band and best venue.
SELECT iva_semaforo, plataforma_optima, count(*) AS cards, min(iva_score) AS min_score,
       max(iva_score) AS max_score, avg(price_margin_pct) AS avg_margin
FROM fact_arbitrage GROUP BY iva_semaforo, plataforma_optima
