SELECT cohorte, anio, clientes, ingresos,
       CAST((20000 * clientes + max(CASE WHEN anio = cohorte THEN clientes END) OVER (PARTITION BY cohorte))
            // (2 * max(CASE WHEN anio = cohorte THEN clientes END) OVER (PARTITION BY cohorte)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS pct_activos
FROM (
    SELECT CAST(year(f.first_date) AS INTEGER) AS cohorte, CAST(year(s.sale_date) AS INTEGER) AS anio,
           count(DISTINCT s.customer_id) AS clientes, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos
    FROM sales s JOIN (SELECT customer_id, min(sale_date) AS first_date FROM sales GROUP BY customer_id) f USING (customer_id)
    GROUP BY ALL
)
