SELECT country, count(*) AS num_ventas,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos_totales,
       CAST((2 * CAST(sum(total_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS ticket_medio
FROM sales
GROUP BY country
