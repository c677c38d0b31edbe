WITH brand_year AS (
    SELECT c.marca, CAST(year(s.sale_date) AS INTEGER) AS anio, count(*) AS num_ventas,
           CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos, sum(s.quantity) AS units
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id
    GROUP BY c.marca, year(s.sale_date)
),
leaders AS (
    SELECT marca FROM brand_year GROUP BY marca ORDER BY sum(units) DESC, marca LIMIT 5
)
SELECT marca, anio, num_ventas, ingresos FROM brand_year WHERE marca IN (SELECT marca FROM leaders)
ORDER BY marca, anio
