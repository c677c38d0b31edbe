SELECT segmento, count(*) AS num_modelos,
       CAST((20 * CAST(sum(velocidad_max_kmh) AS HUGEINT) + count(velocidad_max_kmh)) // (2 * count(velocidad_max_kmh)) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS velocidad_media,
       CAST((20 * CAST(sum(aceleracion_0_100) * 10 AS HUGEINT) + count(aceleracion_0_100)) // (2 * count(aceleracion_0_100)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS aceleracion_media
FROM (
    SELECT *,
        CASE WHEN precio_usd < 20000 THEN 'Económico (<20k)'
             WHEN precio_usd BETWEEN 20000 AND 60000 THEN 'Medio (20k-60k)'
             WHEN precio_usd BETWEEN 60001 AND 150000 THEN 'Premium (60k-150k)'
             WHEN precio_usd > 150000 THEN 'Lujo (>150k)'
             ELSE 'Sin precio' END AS segmento
    FROM cars WHERE precio_usd > 0
)
GROUP BY segmento
