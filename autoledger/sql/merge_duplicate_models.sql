SELECT coche_id, coche_final, CASE WHEN coche_id = coche_final THEN total ELSE 0 END AS num_ventas
FROM (
    SELECT coche_id, min(coche_id) OVER same AS coche_final, CAST(sum(n) OVER same AS BIGINT) AS total
    FROM (SELECT coche_id, marca, modelo, (SELECT count(*) FROM sales WHERE sales.coche_id = cars.coche_id) AS n FROM cars)
    WINDOW same AS (PARTITION BY marca, upper(trim(modelo, ' ')))
)
