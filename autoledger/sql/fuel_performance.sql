SELECT combustible, count(*) AS num_modelos,
       CAST((20 * CAST(sum(velocidad_max_kmh) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS velocidad_media,
       max(velocidad_max_kmh) AS velocidad_max,
       CAST((20 * CAST(sum(aceleracion_0_100) * 10 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS aceleracion_media_seg
FROM cars
WHERE combustible IS NOT NULL AND velocidad_max_kmh IS NOT NULL AND aceleracion_0_100 IS NOT NULL
GROUP BY combustible
