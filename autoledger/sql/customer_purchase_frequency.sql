SELECT compras, num_clientes, ingresos,
       CAST((2000 * num_clientes + sum(num_clientes) OVER ()) // (2 * sum(num_clientes) OVER ()) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS pct_clientes
FROM (
    SELECT compras, count(*) AS num_clientes, CAST(sum(revenue) AS DECIMAL(38,2)) AS ingresos
    FROM (SELECT customer_id, count(*) AS compras, sum(total_price) AS revenue FROM sales GROUP BY customer_id)
    GROUP BY compras
)
