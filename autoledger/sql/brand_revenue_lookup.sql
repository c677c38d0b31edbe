SELECT p.probe_id, p.brand_name, coalesce(r.revenue, CAST(0 AS DECIMAL(38,2))) AS ingresos_totales
FROM brand_probes p
LEFT JOIN (
    SELECT upper(c.marca) AS name_key, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue
    FROM sales s JOIN cars c ON s.coche_id = c.coche_id GROUP BY upper(c.marca)
) r ON upper(p.brand_name) = r.name_key
ORDER BY p.probe_id
