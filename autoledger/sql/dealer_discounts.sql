SELECT dealer_id, num_ventas, valor_catalogo, ingresos,
       sign(valor_catalogo - ingresos) * CAST((CAST(20000 * abs(valor_catalogo - ingresos) * 100 AS HUGEINT) + CAST(valor_catalogo * 100 AS HUGEINT))
            // (2 * CAST(valor_catalogo * 100 AS HUGEINT)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS descuento_pct
FROM (
    SELECT s.dealer_id, count(*) AS num_ventas, CAST(sum(c.precio_usd * s.quantity) AS DECIMAL(30,2)) AS valor_catalogo,
           CAST(sum(s.total_price) AS DECIMAL(30,2)) AS ingresos
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id
    WHERE c.precio_usd IS NOT NULL
    GROUP BY s.dealer_id
)
