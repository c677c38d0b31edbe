SELECT country, marca, ingresos,
       CAST(sign(num) * sign(den) * ((2000 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS pct_pais,
       ranking_en_pais
FROM (
    SELECT country, marca, ingresos,
           CAST(ingresos * 100 AS HUGEINT) AS num,
           CAST(sum(ingresos) OVER (PARTITION BY country) * 100 AS HUGEINT) AS den,
           CAST(row_number() OVER (PARTITION BY country ORDER BY ingresos DESC, marca ASC) AS INTEGER) AS ranking_en_pais
    FROM (
        SELECT s.country, c.marca, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS ingresos
        FROM sales s JOIN cars c ON s.coche_id = c.coche_id
        GROUP BY s.country, c.marca
    )
)
WHERE ranking_en_pais <= 5
