SELECT combustible, num_ventas, ingresos,
       CAST((20000 * CAST(ingresos * 100 AS HUGEINT) + CAST(sum(ingresos) OVER () * 100 AS HUGEINT)) // (2 * CAST(sum(ingresos) OVER () * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS pct_ingresos
FROM (
    SELECT c.combustible, count(*) AS num_ventas, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id
    WHERE c.combustible IS NOT NULL
    GROUP BY c.combustible
)
