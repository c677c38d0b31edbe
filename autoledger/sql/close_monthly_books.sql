SELECT mes, CAST(sum(booked) AS DECIMAL(38,2)) AS ingresos_contables, CAST(sum(dated) AS DECIMAL(38,2)) AS ingresos_fecha, CAST(sum(late) AS BIGINT) AS ventas_atrasadas
FROM (
    SELECT booked_to AS mes, total_price AS booked, 0 AS dated, CAST(date_trunc('month', sale_date) < booked_to AS INTEGER) AS late
    FROM (
        SELECT *, CAST(greatest(date_trunc('month', sale_date), date_trunc('month', received_at - INTERVAL 5 DAY)) AS DATE) AS booked_to
        FROM sales JOIN copies USING (txn_ref)
    )
    UNION ALL
    SELECT CAST(date_trunc('month', sale_date) AS DATE), 0, total_price, 0 FROM sales
)
GROUP BY mes
