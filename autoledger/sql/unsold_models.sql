SELECT coche_id, marca, modelo, precio_usd, combustible
FROM cars
WHERE coche_id NOT IN (SELECT coche_id FROM sales)
ORDER BY marca, modelo, coche_id
LIMIT 30
