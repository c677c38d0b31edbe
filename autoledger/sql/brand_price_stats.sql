SELECT marca, count(*) AS num_modelos,
       CAST(round(min(precio_usd), 0) AS DECIMAL(12,0)) AS precio_min,
       CAST(round(max(precio_usd), 0) AS DECIMAL(12,0)) AS precio_max,
       CAST((2 * CAST(sum(precio_usd) * 100 AS HUGEINT) + 100 * count(precio_usd)) // (200 * count(precio_usd)) AS DECIMAL(38,0)) AS precio_medio
FROM cars
WHERE precio_usd > 0
GROUP BY marca
