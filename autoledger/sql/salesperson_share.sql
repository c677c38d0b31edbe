SELECT dealer_id, salesperson_id, num_ventas, ingresos,
       CAST((20000 * CAST(ingresos * 100 AS HUGEINT) + CAST(sum(ingresos) OVER (PARTITION BY dealer_id) * 100 AS HUGEINT))
            // (2 * CAST(sum(ingresos) OVER (PARTITION BY dealer_id) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS pct_sobre_dealer
FROM (
    SELECT dealer_id, salesperson_id, count(*) AS num_ventas, CAST(sum(total_price) AS DECIMAL(38,2)) AS ingresos
    FROM sales GROUP BY dealer_id, salesperson_id
)
