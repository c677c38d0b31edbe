SELECT country, dealer_id, num_ventas,
       CAST((2 * cents + num_ventas) // (2 * num_ventas) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS ticket_medio,
       CAST(rank() OVER (PARTITION BY country ORDER BY cents // num_ventas DESC,
                         (cents % num_ventas) * CAST('1000000000000000000000000' AS HUGEINT) // num_ventas DESC) AS INTEGER) AS ranking_en_pais
FROM (
    SELECT country, dealer_id, count(*) AS num_ventas, CAST(sum(total_price) * 100 AS HUGEINT) AS cents
    FROM sales GROUP BY country, dealer_id
)
