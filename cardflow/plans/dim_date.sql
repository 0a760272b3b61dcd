-- Calendar 2002-01-01 .. 2030-12-31 with short month and day names, ISO weeks, and what landed each day.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS fecha_sk, d AS fecha_date,
       CAST(year(d) AS INTEGER) AS anio, CAST(quarter(d) AS INTEGER) AS trimestre, CAST(month(d) AS INTEGER) AS mes,
       strftime(d, '%b') AS mes_nombre, CAST(weekofyear(d) AS INTEGER) AS semana,
       CAST(dayofweek(d) AS INTEGER) AS dia_semana, strftime(d, '%a') AS dia_nombre,
       CAST(day(d) AS INTEGER) AS dia, dayofweek(d) IN (0, 6) AS es_fin_de_semana,
       coalesce(envelopes, 0) AS envelopes, coalesce(runs, 0) AS runs
FROM (SELECT CAST(unnest(generate_series(DATE '2002-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
LEFT JOIN (
    SELECT CAST(ingesta_ts AS DATE) AS landed, count(*) AS envelopes, count(DISTINCT ingesta_ts) AS runs
    FROM card_envelopes WHERE entorno = 'pre' GROUP BY landed
) ON landed = d
ORDER BY fecha_date
