SELECT marca, ingresos_totales, num_ventas,
       CAST(rank() OVER (ORDER BY ingresos_totales DESC) AS INTEGER) AS ranking_ingresos,
       CAST(dense_rank() OVER (ORDER BY num_ventas DESC) AS INTEGER) AS ranking_ventas
FROM (
    SELECT c.marca, count(*) AS num_ventas, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos_totales
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id GROUP BY c.marca
)
ORDER BY ranking_ingresos, marca
LIMIT 15
