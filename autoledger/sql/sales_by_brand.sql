SELECT c.marca,
       count(*) AS num_ventas,
       CAST(sum(s.quantity) AS BIGINT) AS unidades_vendidas,
       CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos_totales,
       CAST((2 * CAST(sum(s.unit_price) * 100 AS HUGEINT) + count(s.unit_price)) // (2 * count(s.unit_price)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS precio_medio
FROM sales s JOIN cars c ON s.coche_id = c.coche_id
GROUP BY c.marca
