SELECT marca, anio, num_ventas, ingresos, ingresos_anio_anterior,
       CASE WHEN ingresos_anio_anterior <> 0 THEN
           CAST(sign(num) * sign(den) * ((2000 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1))
       END AS crecimiento_pct
FROM (
    SELECT y.marca, y.anio, y.num_ventas, y.ingresos, p.ingresos AS ingresos_anio_anterior,
           CAST((y.ingresos - p.ingresos) * 100 AS HUGEINT) AS num,
           CAST(p.ingresos * 100 AS HUGEINT) AS den
    FROM (
        SELECT c.marca, CAST(year(s.sale_date) AS INTEGER) AS anio, count(*) AS num_ventas,
               CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos
        FROM sales s JOIN cars c ON s.coche_id = c.coche_id
        GROUP BY c.marca, year(s.sale_date)
    ) y
    LEFT JOIN (
        SELECT c.marca, CAST(year(s.sale_date) AS INTEGER) AS anio, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos
        FROM sales s JOIN cars c ON s.coche_id = c.coche_id
        GROUP BY c.marca, year(s.sale_date)
    ) p ON p.marca = y.marca AND p.anio = y.anio - 1
)
