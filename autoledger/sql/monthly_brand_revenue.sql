SELECT c.marca, CAST(date_trunc('month', s.sale_date) AS DATE) AS mes, count(*) AS num_ventas,
       CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos_mes
FROM sales s JOIN cars c ON s.coche_id = c.coche_id
GROUP BY c.marca, date_trunc('month', s.sale_date)
