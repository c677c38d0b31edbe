SELECT count(*) AS total_coches,
       count(*) FILTER (WHERE velocidad_max_kmh IS NULL) AS nulos_velocidad,
       count(*) FILTER (WHERE aceleracion_0_100 IS NULL) AS nulos_aceleracion,
       count(*) FILTER (WHERE precio_usd IS NULL OR precio_usd = 0) AS nulos_precio,
       count(*) FILTER (WHERE combustible IS NULL) AS nulos_combustible
FROM cars
