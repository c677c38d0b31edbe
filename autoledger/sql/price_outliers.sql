SELECT coche_id, marca, modelo, precio_usd
FROM cars
WHERE precio_usd > 1000000
ORDER BY precio_usd DESC, coche_id
