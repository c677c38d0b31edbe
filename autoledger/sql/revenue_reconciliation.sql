WITH total AS (SELECT CAST(sum(total_price) AS DECIMAL(38,2)) AS total_hechos FROM sales),
splits AS (
    SELECT 'brand' AS division, count(*) AS grupos, CAST(sum(r) AS DECIMAL(38,2)) AS ingresos_suma
    FROM (SELECT c.marca, sum(s.total_price) AS r FROM sales s JOIN cars c ON s.coche_id = c.coche_id GROUP BY c.marca)
    UNION ALL
    SELECT 'country', count(*), CAST(sum(r) AS DECIMAL(38,2)) FROM (SELECT country, sum(total_price) AS r FROM sales GROUP BY country)
    UNION ALL
    SELECT 'year', count(*), CAST(sum(r) AS DECIMAL(38,2)) FROM (SELECT year(sale_date), sum(total_price) AS r FROM sales GROUP BY year(sale_date))
    UNION ALL
    SELECT 'quarter', count(*), CAST(sum(r) AS DECIMAL(38,2)) FROM (SELECT year(sale_date), quarter(sale_date), sum(total_price) AS r FROM sales GROUP BY year(sale_date), quarter(sale_date))
    UNION ALL
    SELECT 'payment_method', count(*), CAST(sum(r) AS DECIMAL(38,2)) FROM (SELECT payment_method, sum(total_price) AS r FROM sales GROUP BY payment_method)
)
SELECT division, grupos, ingresos_suma, total_hechos, ingresos_suma = total_hechos AS cuadra
FROM splits, total
