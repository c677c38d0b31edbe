SELECT marca, upper(trim(modelo)) AS modelo, count(*) AS veces
FROM cars
GROUP BY marca, upper(trim(modelo))
HAVING count(*) > 1
ORDER BY veces DESC, marca, modelo
LIMIT 20
