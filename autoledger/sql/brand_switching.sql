SELECT marca_anterior, marca_siguiente, cambios,
       CAST((20000 * CAST(cambios AS HUGEINT) + sum(cambios) OVER (PARTITION BY marca_anterior))
            // (2 * sum(cambios) OVER (PARTITION BY marca_anterior)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS pct
FROM (
    SELECT marca_anterior, marca_siguiente, count(*) AS cambios
    FROM (
        SELECT lag(c.marca) OVER (PARTITION BY s.customer_id ORDER BY s.sale_date, s.txn_ref) AS marca_anterior, c.marca AS marca_siguiente
        FROM sales s JOIN cars c ON s.coche_id = c.coche_id
    )
    WHERE marca_anterior IS NOT NULL
    GROUP BY ALL
)
