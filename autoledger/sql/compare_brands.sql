SELECT n.marca, coalesce(r.revenue, CAST(0 AS DECIMAL(38,2))) AS ingresos_totales
FROM (VALUES (1, 'VALCOR'), (2, 'ferrox')) AS n(pos, marca)
LEFT JOIN (
    SELECT upper(c.marca) AS name_key, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id GROUP BY upper(c.marca)
) r ON upper(n.marca) = r.name_key
ORDER BY n.pos
