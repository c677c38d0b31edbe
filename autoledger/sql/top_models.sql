SELECT c.marca, c.modelo, CAST(sum(s.quantity) AS BIGINT) AS unidades_vendidas, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos_totales
FROM sales s JOIN cars c ON s.coche_id = c.coche_id
GROUP BY c.marca, c.modelo
ORDER BY unidades_vendidas DESC, c.marca, c.modelo
LIMIT 10
