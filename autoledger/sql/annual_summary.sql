SELECT CAST(year(sale_date) AS INTEGER) AS anio,
       count(*) AS num_ventas,
       CAST(sum(quantity) AS BIGINT) AS unidades_vendidas,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos_totales,
       CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) + count(unit_price)) // (2 * count(unit_price)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS precio_medio
FROM sales
GROUP BY year(sale_date)
