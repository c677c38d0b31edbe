SELECT payment_method, num_ventas, ingresos,
       CAST((2000 * num_ventas + sum(num_ventas) OVER ()) // (2 * sum(num_ventas) OVER ()) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS pct_ventas
FROM (SELECT payment_method, count(*) AS num_ventas, CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos FROM sales GROUP BY payment_method)
