WITH brand_month AS (
    SELECT c.marca, CAST(date_trunc('month', s.sale_date) AS DATE) AS mes,
           CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos_mes, sum(s.quantity) AS units
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id
    GROUP BY c.marca, date_trunc('month', s.sale_date)
),
leaders AS (
    SELECT marca FROM brand_month GROUP BY marca ORDER BY sum(units) DESC, marca LIMIT 3
)
SELECT marca, mes, ingresos_mes,
       CAST(sum(ingresos_mes) OVER (PARTITION BY marca ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ingresos_acumulados
FROM brand_month WHERE marca IN (SELECT marca FROM leaders)
ORDER BY marca, mes
