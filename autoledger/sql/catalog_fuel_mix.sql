SELECT combustible, num_modelos,
       CAST((2000 * num_modelos + sum(num_modelos) OVER ()) // (2 * sum(num_modelos) OVER ()) AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS pct
FROM (SELECT combustible, count(*) AS num_modelos FROM cars WHERE combustible IS NOT NULL GROUP BY combustible)
